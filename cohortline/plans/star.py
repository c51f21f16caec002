"""Star-schema jobs: dimensions with integer keys, the fact table and their checks."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators import star
from cohortline.operators.joins import materialize
from cohortline.operators.keys import POSITION_COLUMNS, with_positions, with_sequential_ids
from cohortline.operators.marts import mart_income_avg, sort_mart
from cohortline.operators.enrich import add_age_group, add_paid_worker
from cohortline.plans.common import CLEANED_ROWS_CTE, clean_table, load, now
from cohortline.schema import (
    CLEAN_COLUMNS,
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_TABLE,
    dimension_table,
    dimension_text_column,
    fact_key_column,
)
from cohortline.session import published_folder, run_folder
from cohortline.sources.tables import Warehouse


class IntegrityError(RuntimeError):
    """Raised when keys repeat or a fact key has no dimension row; nothing is written."""


@dataclass
class StarResult:
    fact: DataFrame
    keys: DataFrame
    counts: dict = field(default_factory=dict)


def build_star(clean: DataFrame, warehouse: Warehouse | None, run_time) -> StarResult:
    """Dimensions and the fact table from the clean rows, checked before writing.

    The dimension keys (one row per distinct category value) are
    checkpointed and counted once; the six lookups then broadcast them. The
    looked-up rows are checkpointed too: the integrity check and the id
    assignment both read that copy, so the clean table is scanned once.
    """
    keys = materialize(star.dimension_keys(star.dimension_values(clean)))
    keys_rows = keys.count()
    problems = star.check_unique_keys(keys).count()
    if problems:
        raise IntegrityError(f"{problems} repeated dimension keys or values")

    looked = materialize(with_positions(star.lookup_dimension_keys(clean, keys, keys_rows=keys_rows)))
    orphan = None
    for dimension, column in DIMENSIONS:
        test = F.col(column).isNotNull() & F.col(fact_key_column(dimension)).isNull()
        orphan = test if orphan is None else orphan | test
    orphans = looked.where(orphan).count()
    if orphans:
        raise IntegrityError(f"{orphans} fact rows with a category that has no dimension row")

    facts = looked.select(
        *[F.col(fact_key_column(d)).cast("int") for d, _ in DIMENSIONS],
        "income", "hrs_work", F.col("age").try_cast("int").alias("age"),
        "time_to_work", "citizen", "married", "disability", *POSITION_COLUMNS,
    )
    fact = star.stamp_load_time(with_sequential_ids(facts), run_time)
    counts = {}
    if warehouse is not None:
        for dimension, _ in DIMENSIONS:
            counts[dimension_table(dimension)] = warehouse.write(
                star.dimension_table(keys, dimension), dimension_table(dimension)
            )
        counts[FACT_TABLE] = warehouse.write(fact, FACT_TABLE)
        fact = warehouse.read(clean.sparkSession, FACT_TABLE)
    return StarResult(fact=fact, keys=keys, counts=counts)


def read_dimensions(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """All six dimension tables read back as (dimension, id, value_text)."""
    parts = []
    for dimension, _ in DIMENSIONS:
        table = warehouse.read(spark, dimension_table(dimension))
        parts.append(
            table.select(
                F.lit(dimension).alias("dimension"),
                F.col("id").cast("int").alias("id"),
                F.col(dimension_text_column(dimension)).alias("value_text"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of the six category dimensions."""
    return star.dimension_values(clean_table(spark, data_dir))


def dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension values numbered 1.. per dimension in code-point order; also written per dimension."""
    keys = materialize(star.dimension_keys(star.dimension_values(clean_table(spark, data_dir))))
    warehouse = Warehouse(root=published_folder(spark, data_dir))
    for dimension, _ in DIMENSIONS:
        warehouse.write(star.dimension_table(keys, dimension), dimension_table(dimension))
    return read_dimensions(spark, warehouse)


def fact_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with category text replaced by dimension keys."""
    clean = clean_table(spark, data_dir, durable=True)
    keys = materialize(star.dimension_keys(star.dimension_values(clean)))
    return star.fact_rows(clean, keys)


def fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with unique ids 1..n, assigned without a single-task sort."""
    return with_sequential_ids(fact_population(spark, data_dir))


def fact_load_stamp(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Fact rows with ids and the run's load time, in the fact table's layout."""
    return star.stamp_load_time(fact_keys(spark, data_dir), run_time or now())


def build_star_schema(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Six dimensions and the fact table, checked and written; returns the fact.

    The clean rows are derived once and checkpointed, since both the
    dimension values and the lookups read them.
    """
    warehouse = Warehouse(root=published_folder(spark, data_dir))
    return build_star(clean_table(spark, data_dir, durable=True), warehouse, run_time or now()).fact


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or null keys and repeated values in the existing dimension registry."""
    return star.check_unique_keys(load(spark, data_dir, "dimension_registry"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean category values with no row in the existing dimension registry."""
    return star.check_foreign_keys(clean_table(spark, data_dir), load(spark, data_dir, "dimension_registry"))


def star_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined back to its dimensions: the clean rows again."""
    warehouse = Warehouse(root=run_folder(spark, "star"))
    result = build_star(clean_table(spark, data_dir, durable=True), warehouse, now())
    dims = read_dimensions(spark, warehouse)
    return star.restore_from_star(result.fact, dims)


def marts_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The income mart computed from the star schema as a database user would."""
    warehouse = Warehouse(root=run_folder(spark, "star"))
    result = build_star(clean_table(spark, data_dir, durable=True), warehouse, now())
    restored = star.restore_from_star(result.fact, read_dimensions(spark, warehouse))
    enriched = restored.transform(add_age_group).transform(add_paid_worker)
    return sort_mart(mart_income_avg(enriched), "dmart_income_avg")


def dimension_upsert(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """The existing registry with new clean category values added under new keys; written back."""
    registry = load(spark, data_dir, "dimension_registry")
    merged = star.dimension_upsert(registry, star.dimension_values(clean_table(spark, data_dir)), run_time or now())
    warehouse = Warehouse(root=published_folder(spark, data_dir))
    warehouse.write(merged, "dimension_registry")
    return warehouse.read(spark, "dimension_registry")


def database_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole dimension tables read back from the store after a star build."""
    warehouse = Warehouse(root=run_folder(spark, "star"))
    build_star(clean_table(spark, data_dir, durable=True), warehouse, now())
    return read_dimensions(spark, warehouse)


# Reference SQL (DuckDB) for the star schema.
_DIM_UNION = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {c} AS value_text FROM clean WHERE {c} IS NOT NULL" for d, c in DIMENSIONS
)
DIMENSION_VALUES_SQL = CLEANED_ROWS_CTE + f"SELECT DISTINCT dimension, value_text FROM ({_DIM_UNION})"
_KEYS_CTE = CLEANED_ROWS_CTE + f""",
dim_keys AS (
  SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value_text) AS INTEGER) AS id, value_text
  FROM (SELECT DISTINCT dimension, value_text FROM ({_DIM_UNION}))
)
"""
DIMENSION_KEYS_SQL = _KEYS_CTE + "SELECT dimension, id, value_text FROM dim_keys"
DATABASE_SCAN_SQL = DIMENSION_KEYS_SQL
_JOINS = " ".join(
    f"LEFT JOIN dim_keys k_{d} ON k_{d}.dimension = '{d}' AND k_{d}.value_text = clean.{c}" for d, c in DIMENSIONS
)
FACT_POPULATION_SQL = _KEYS_CTE + (
    "SELECT "
    + ", ".join(f"k_{d}.id AS {fact_key_column(d)}" for d, _ in DIMENSIONS)
    + ", income, hrs_work, CAST(age AS INTEGER) AS age, time_to_work, citizen, married, disability "
    + f"FROM clean {_JOINS}"
)
STAR_ROUNDTRIP_SQL = CLEANED_ROWS_CTE + "SELECT " + ", ".join(CLEAN_COLUMNS) + " FROM clean"
CHECK_UNIQUE_KEYS_SQL = """
SELECT dimension, 'null_id' AS kind, CAST(NULL AS VARCHAR) AS item, count(*) AS occurrences
FROM dimension_registry WHERE id IS NULL GROUP BY dimension
UNION ALL
SELECT dimension, 'repeated_id', CAST(id AS VARCHAR), count(*) FROM dimension_registry
WHERE id IS NOT NULL GROUP BY dimension, id HAVING count(*) > 1
UNION ALL
SELECT dimension, 'repeated_value', value_text, count(*) FROM dimension_registry
WHERE value_text IS NOT NULL GROUP BY dimension, value_text HAVING count(*) > 1
"""
CHECK_FOREIGN_KEYS_SQL = CLEANED_ROWS_CTE + f"""
SELECT v.dimension, v.value_text, count(*) AS "rows"
FROM ({_DIM_UNION.replace("SELECT DISTINCT", "SELECT")}) v
WHERE NOT EXISTS (SELECT 1 FROM dimension_registry r WHERE r.dimension = v.dimension AND r.value_text = v.value_text)
GROUP BY v.dimension, v.value_text
"""


def load_star(clean: DataFrame, store: Warehouse) -> DataFrame:
    """Append clean rows to a star schema whose store assigns keys and load times; the dimension keys.

    Category texts the store lacks are appended first. Their keys are only
    known once the store has them, so all dimensions are read back before the
    fact rows are looked up and appended.
    """
    spark = clean.sparkSession
    values = materialize(star.dimension_values(clean))
    for dimension, _ in DIMENSIONS:
        table, text = dimension_table(dimension), dimension_text_column(dimension)
        new = values.where(F.col("dimension") == dimension).select(F.col("value_text").alias(text))
        if store.exists(spark, table):
            new = new.join(store.read(spark, table).select(text), text, "left_anti")
        # A store that numbers rows as they come then gives keys in the order of the texts.
        store.append_keyed(new.orderBy(text), table)
    keys = materialize(star.text_keys(read_dimensions(spark, store)))
    store.append_keyed(star.fact_rows(clean, keys), FACT_TABLE)
    return keys


def database_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimensions, then fact rows appended to a store that assigns key and load time; read back."""
    warehouse = Warehouse(root=run_folder(spark, "append"))
    load_star(clean_table(spark, data_dir, durable=True), warehouse)
    return warehouse.read(spark, FACT_TABLE).select(*FACT_SCHEMA.fieldNames())


def merge_dimension_variants(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Fact rows after registry entries that spell one value differently are merged; both tables are written.

    ``dimension_registry`` keeps the surviving entries, ``retired_keys`` names
    the surviving id of every retired one.
    """
    clean = clean_table(spark, data_dir, durable=True)
    delivered = load(spark, data_dir, "dimension_registry")
    registry = materialize(star.dimension_upsert(delivered, star.dimension_values(clean), run_time or now()))
    facts = star.lookup_dimension_keys(clean, materialize(star.text_keys(registry)))
    warehouse = Warehouse(root=published_folder(spark, data_dir))
    warehouse.write(star.retired_keys(registry), "retired_keys")
    retired = warehouse.read(spark, "retired_keys")
    warehouse.write(star.without_retired(registry, retired), "dimension_registry")
    keys = [fact_key_column(d) for d, _ in DIMENSIONS]
    return star.point_to_survivors(facts.select(*keys, *star.FACT_MEASURES), retired).select(
        *keys, "income", "hrs_work", "age", "time_to_work", "citizen", "married", "disability"
    )


def database_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The income mart written twice in replace mode and read back: its rows once."""
    from cohortline.plans.marts import mart_income_avg as income_mart

    warehouse = Warehouse(root=run_folder(spark, "overwrite"))
    mart = materialize(income_mart(spark, data_dir))
    warehouse.write(mart, "dmart_income_avg", mode="overwrite")
    warehouse.write(mart, "dmart_income_avg", mode="overwrite")
    return warehouse.read(spark, "dmart_income_avg")


_MERGE_CTE = CLEANED_ROWS_CTE + f""",
dim_texts AS (SELECT DISTINCT dimension, value_text FROM ({_DIM_UNION})),
added AS (
  SELECT dimension, value_text, row_number() OVER (PARTITION BY dimension ORDER BY value_text)
    + coalesce((SELECT max(id) FROM dimension_registry r WHERE r.dimension = t.dimension), 0) AS id
  FROM dim_texts t WHERE NOT EXISTS (
    SELECT 1 FROM dimension_registry r WHERE r.dimension = t.dimension AND r.value_text = t.value_text)
),
entries AS (
  SELECT dimension, value_text, id FROM dimension_registry UNION ALL SELECT dimension, value_text, id FROM added
),
survivors AS (
  SELECT DISTINCT dimension, value_text, min(id) OVER (
    PARTITION BY dimension, lower(regexp_replace(value_text, '^\\s+|\\s+$', '', 'g'))) AS id
  FROM entries
)
"""
MERGE_DIMENSION_VARIANTS_SQL = _MERGE_CTE + (
    "SELECT "
    + ", ".join(f"k_{d}.id AS {fact_key_column(d)}" for d, _ in DIMENSIONS)
    + ", income, hrs_work, age, time_to_work, citizen, married, disability "
    + f"FROM clean {_JOINS.replace('dim_keys', 'survivors')}"
)
