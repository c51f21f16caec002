"""Mart jobs: cohort means and shares over the enriched table, and their publication."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.rounding import round_half_up
from cohortline.functions.scores import commute_stress, employment_stress
from cohortline.operators import enrich
from cohortline.operators import marts as mart_ops
from cohortline.operators.inequality import inequality
from cohortline.operators.joins import materialize
from cohortline.plans.common import clean_table
from cohortline.plans.enrichment import COMMUTE_STRESS_SQL_EXPR, EMPLOYMENT_STRESS_SQL_EXPR, ENRICHED_CTE
from cohortline.schema import COHORT, ENRICHED_TABLE
from cohortline.session import published_folder
from cohortline.sources.tables import Warehouse


def publish_mart(spark: SparkSession, data_dir: str, mart: DataFrame, table: str) -> DataFrame:
    """Write one mart in its published order, replacing the table, and read it back ordered."""
    warehouse = Warehouse(root=published_folder(spark, data_dir))
    warehouse.write(mart_ops.sort_mart(mart, table), table)
    return mart_ops.sort_mart(warehouse.read(spark, table), table)


def mart_income_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean income of paid workers per cohort, 0 decimals, ascending."""
    enriched = enrich.population_banded(clean_table(spark, data_dir))
    return publish_mart(spark, data_dir, mart_ops.mart_income_avg(enriched), "dmart_income_avg")


def mart_hrs_work_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly hours of paid workers per cohort, 1 decimal, descending."""
    enriched = enrich.population_banded(clean_table(spark, data_dir))
    return publish_mart(spark, data_dir, mart_ops.mart_hrs_work_avg(enriched), "dmart_hrs_work_avg")


def mart_commute_stress_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean commute stress of paid commuters per cohort, 2 decimals, descending."""
    enriched = enrich.population_banded(clean_table(spark, data_dir))
    return publish_mart(spark, data_dir, mart_ops.mart_commute_stress_avg(enriched), "dmart_commute_stress_score_avg")


def mart_employment_stress_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean employment stress of paid commuters per cohort, 2 decimals, descending."""
    enriched = enrich.population_banded(clean_table(spark, data_dir))
    return publish_mart(spark, data_dir, mart_ops.mart_employment_stress_avg(enriched), "dmart_employment_stress_score_avg")


def mart_children_pct_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of children among all respondents per race, 2 decimals, descending."""
    enriched = enrich.population_banded(clean_table(spark, data_dir))
    return publish_mart(spark, data_dir, mart_ops.mart_children_pct_by_race(enriched), "dmart_children_pct_by_race")


def sort_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table ordered by income, highest first, nulls last."""
    warehouse = Warehouse(root=published_folder(spark, data_dir))
    enriched = enrich.population_enriched(clean_table(spark, data_dir, durable=True))
    warehouse.write(mart_ops.sort_by_income(enriched), ENRICHED_TABLE)
    return mart_ops.sort_by_income(warehouse.read(spark, ENRICHED_TABLE))


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: counts of respondents, paid workers, paid commuters and the four means."""
    return mart_ops.cohort_profile(enrich.population_banded(clean_table(spark, data_dir)))


def income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient of paid workers' income per race, and the share of income its top tenth earns."""
    workers = mart_ops.paid_workers(enrich.population_banded(clean_table(spark, data_dir)))
    return inequality(workers, "race", "income", rows="paid_workers")


def comparable_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much less women earn than men, and than men of the same education, race, age group and hours."""
    return mart_ops.comparable_pay_gap(enrich.population_banded(clean_table(spark, data_dir)))


def cohort_totals(enriched: DataFrame, keys: Sequence[str] = COHORT) -> DataFrame:
    """Counts and sums behind the five marts, one row per cohort, in one grouped pass.

    Totals of separate sets of rows can be added up (``add_totals``), so marts
    can follow new rows without reading the old ones.
    """
    pw = F.col("paid_worker")
    pc = pw & (F.col("time_to_work") > 0)
    return enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_if(F.col("age_group") == "child").alias("children"),
        F.count_if(pw).alias("paid_workers"),
        F.count_if(pc).alias("paid_commuters"),
        F.sum(F.when(pw, F.col("income"))).alias("income"),
        F.sum(F.when(pw, F.col("hrs_work"))).alias("hours"),
        F.sum(F.when(pc, commute_stress(F.col("time_to_work"), F.col("hrs_work"), F.col("age_group")))).alias(
            "commute_stress"
        ),
        F.sum(F.when(pc, employment_stress(F.col("income"), F.col("hrs_work"), F.col("age_group")))).alias(
            "employment_stress"
        ),
    )


TOTALS = ["respondents", "children", "paid_workers", "paid_commuters", "income", "hours", "commute_stress", "employment_stress"]


def add_totals(totals: DataFrame) -> DataFrame:
    """Totals of several sets of rows added up per cohort."""
    return totals.groupBy(*COHORT).agg(*[F.sum(c).alias(c) for c in TOTALS])


def totals_after_each(totals: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
    """Totals per cohort as they stand after each of the given batches, by ``step`` (its place in ``batch_ids``).

    ``totals`` has a ``batch_id``. Batches that are not named were there before
    the first step. A cohort's running totals stay as they are until a later
    batch adds to them, so each batch's rows are added up once, not once per step.
    """
    steps = totals.sparkSession.createDataFrame([(b, i) for i, b in enumerate(batch_ids)], "batch_id bigint, step int")
    placed = totals.join(F.broadcast(steps), "batch_id", "left").withColumn("step", F.coalesce("step", F.lit(0)))
    changes = placed.groupBy(*COHORT, "step").agg(*[F.sum(c).alias(c) for c in TOTALS])
    by_step = Window.partitionBy(*COHORT).orderBy("step")
    so_far = by_step.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.coalesce(F.lead("step").over(by_step), F.lit(len(batch_ids))) - 1
    running = changes.select(*COHORT, "step", last.alias("_last"), *[F.sum(c).over(so_far).alias(c) for c in TOTALS])
    return running.withColumn("step", F.explode(F.sequence("step", "_last"))).drop("_last")


def summary_of_totals(totals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Counts and means per cohort, the input of ``marts_from_summary``; columns named in ``keep`` go along."""
    return totals.select(
        *keep,
        *COHORT,
        "respondents",
        "children",
        "paid_workers",
        "paid_commuters",
        F.try_divide("income", "paid_workers").alias("mean_income"),
        F.try_divide("hours", "paid_workers").alias("mean_hours"),
        F.try_divide("commute_stress", "paid_commuters").alias("mean_commute_stress"),
        F.try_divide("employment_stress", "paid_commuters").alias("mean_employment_stress"),
    )


def cohort_summary(enriched: DataFrame) -> DataFrame:
    """Counts and means per cohort from one grouped pass over the enriched table.

    The five marts are small projections of this table, so the enriched rows
    are scanned and shuffled once instead of five times.
    """
    return summary_of_totals(cohort_totals(enriched))


def marts_from_summary(summary: DataFrame, keep: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The five marts, unordered, from ``cohort_summary``'s table; apart for each value of the ``keep`` columns."""
    def cohort_mart(count_col: str, mean_col: str, out: str, places: int) -> DataFrame:
        mean = round_half_up(F.col(mean_col), places).alias(out)
        return summary.where(F.col(count_col) > 0).select(*keep, *COHORT, mean)

    children = summary.groupBy(*keep, "race").agg(
        round_half_up(F.lit(100.0) * F.sum("children") / F.sum("respondents"), 2).alias("child_percentage")
    )
    return {
        "dmart_income_avg": cohort_mart("paid_workers", "mean_income", "average_income", 0),
        "dmart_hrs_work_avg": cohort_mart("paid_workers", "mean_hours", "average_hours", 1),
        "dmart_commute_stress_score_avg": cohort_mart(
            "paid_commuters", "mean_commute_stress", "average_commute_stress", 2
        ),
        "dmart_employment_stress_score_avg": cohort_mart(
            "paid_commuters", "mean_employment_stress", "average_employment_stress", 2
        ),
        "dmart_children_pct_by_race": children,
    }


def sort_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five marts as one listing in their published orders."""
    enriched = enrich.population_banded(clean_table(spark, data_dir))
    summary = materialize(cohort_summary(enriched))
    return mart_ops.marts_listing(marts_from_summary(summary))


def publish_tables(marts: dict[str, DataFrame], warehouse: Warehouse) -> dict[str, int]:
    """Write marts in their published orders, replacing them, all at the same time; rows written per table."""
    def write(table: str) -> int:
        return warehouse.write(mart_ops.sort_mart(marts[table], table), table)

    with ThreadPoolExecutor(len(marts)) as pool:
        return dict(zip(marts, pool.map(write, marts)))


def publish_summary(summary: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Write the five marts in their published orders, replacing them; rows written per table."""
    return publish_tables(marts_from_summary(materialize(summary)), warehouse)


def publish_marts(enriched: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Write the enriched table (ordered by income) and the five marts, replacing them.

    Returns the rows written per table. The enriched table is written once
    and the marts are computed from the written copy, reading only the
    columns they need.
    """
    spark = enriched.sparkSession
    counts = {ENRICHED_TABLE: warehouse.write(mart_ops.sort_by_income(enriched), ENRICHED_TABLE)}
    written = warehouse.read(spark, ENRICHED_TABLE)
    return counts | publish_summary(cohort_summary(written), warehouse)


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """Row counts per written table as a DataFrame (table_name, row_count)."""
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the enriched table and the five marts; rows written per table."""
    warehouse = Warehouse(root=published_folder(spark, data_dir))
    enriched = enrich.population_enriched(clean_table(spark, data_dir, durable=True))
    return counts_frame(spark, publish_marts(enriched, warehouse))


# Reference SQL (DuckDB) for the marts.
def _mart_sql(value: str, out: str, places: int, where: str) -> str:
    return ENRICHED_CTE + f"""
SELECT gender, edu, race, age_group,
  CAST(round(CAST(avg({value}) AS DECIMAL(38,9)), {places}) AS DOUBLE) AS {out}
FROM (SELECT *, {{score}} FROM enriched) e
WHERE {where}
GROUP BY gender, edu, race, age_group
"""


MART_INCOME_AVG_SQL = _mart_sql("income", "average_income", 0, "paid_worker").replace("{score}", "1 AS _s")
MART_HRS_WORK_AVG_SQL = _mart_sql("hrs_work", "average_hours", 1, "paid_worker").replace("{score}", "1 AS _s")
MART_COMMUTE_STRESS_AVG_SQL = _mart_sql(
    "commute_stress", "average_commute_stress", 2, "paid_worker AND time_to_work > 0"
).replace("{score}", f"{COMMUTE_STRESS_SQL_EXPR} AS commute_stress")
MART_EMPLOYMENT_STRESS_AVG_SQL = _mart_sql(
    "employment_stress", "average_employment_stress", 2, "paid_worker AND time_to_work > 0"
).replace("{score}", f"{EMPLOYMENT_STRESS_SQL_EXPR} AS employment_stress")
MART_CHILDREN_PCT_BY_RACE_SQL = ENRICHED_CTE + """
SELECT race,
  CAST(round(CAST(100.0 * count(*) FILTER (WHERE age_group = 'child') / count(*) AS DECIMAL(38,9)), 2) AS DOUBLE)
    AS child_percentage
FROM enriched GROUP BY race
"""

_LISTING_PARTS = [
    ("dmart_income_avg", MART_INCOME_AVG_SQL, "average_income"),
    ("dmart_hrs_work_avg", MART_HRS_WORK_AVG_SQL, "average_hours"),
    ("dmart_commute_stress_score_avg", MART_COMMUTE_STRESS_AVG_SQL, "average_commute_stress"),
    ("dmart_employment_stress_score_avg", MART_EMPLOYMENT_STRESS_AVG_SQL, "average_employment_stress"),
]


def _body(sql: str) -> str:
    """The final SELECT of a mart's SQL, without the shared CTE."""
    return sql[len(ENRICHED_CTE):]


SORT_MARTS_SQL = (
    ENRICHED_CTE
    + " UNION ALL ".join(
        f"SELECT '{name}' AS mart, gender, edu, race, age_group, {metric} AS metric FROM ({_body(sql)})"
        for name, sql, metric in _LISTING_PARTS
    )
    + " UNION ALL SELECT 'dmart_children_pct_by_race', NULL, NULL, race, NULL, child_percentage FROM ("
    + _body(MART_CHILDREN_PCT_BY_RACE_SQL)
    + ")"
)

COHORT_PROFILE_SQL = ENRICHED_CTE + f"""
SELECT gender, edu, race, age_group,
  count(*) AS respondents,
  count(*) FILTER (WHERE paid_worker) AS paid_workers,
  count(*) FILTER (WHERE paid_worker AND time_to_work > 0) AS paid_commuters,
  CAST(round(CAST(avg(income) FILTER (WHERE paid_worker) AS DECIMAL(38,9)), 0) AS DOUBLE) AS average_income,
  CAST(round(CAST(avg(hrs_work) FILTER (WHERE paid_worker) AS DECIMAL(38,9)), 1) AS DOUBLE) AS average_hours,
  CAST(round(CAST(avg({COMMUTE_STRESS_SQL_EXPR}) FILTER (WHERE paid_worker AND time_to_work > 0)
       AS DECIMAL(38,9)), 2) AS DOUBLE) AS average_commute_stress,
  CAST(round(CAST(avg({EMPLOYMENT_STRESS_SQL_EXPR}) FILTER (WHERE paid_worker AND time_to_work > 0)
       AS DECIMAL(38,9)), 2) AS DOUBLE) AS average_employment_stress
FROM enriched GROUP BY gender, edu, race, age_group
"""

BUILD_MARTS_SQL = (
    ENRICHED_CTE
    + "SELECT 'int_population_enriched' AS table_name, count(*) AS row_count FROM enriched"
    + "".join(
        f" UNION ALL SELECT '{name}', count(*) FROM ({_body(sql)})"
        for name, sql, _ in _LISTING_PARTS + [("dmart_children_pct_by_race", MART_CHILDREN_PCT_BY_RACE_SQL, "")]
    )
)

# The Gini coefficient from sorted places: sum of (2 i - n - 1) x_i over n times the sum of x.
INCOME_INEQUALITY_SQL = ENRICHED_CTE + """,
placed AS (
  SELECT race, income, row_number() OVER (PARTITION BY race ORDER BY income) AS i, count(*) OVER (PARTITION BY race) AS n
  FROM enriched WHERE paid_worker
)
SELECT race, count(*) AS paid_workers,
  round(round(sum((2 * i - n - 1) * income) / (any_value(n) * sum(income)), 9), 4) AS gini,
  round(round(sum(CASE WHEN i > n - (n + 9) // 10 THEN income ELSE 0 END) / sum(income), 9), 4) AS top_tenth_share
FROM placed GROUP BY race
"""

COMPARABLE_PAY_GAP_SQL = ENRICHED_CTE + """,
people AS (
  SELECT *, lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) AS g FROM enriched WHERE paid_worker
),
comparable AS (
  SELECT w.edu, w.income, avg(m.income) AS men_income
  FROM (SELECT *, row_number() OVER () AS i FROM people WHERE g = 'female') w
  JOIN people m ON m.g = 'male' AND m.hrs_work = w.hrs_work AND m.edu IS NOT DISTINCT FROM w.edu
    AND m.race IS NOT DISTINCT FROM w.race AND m.age_group IS NOT DISTINCT FROM w.age_group
  GROUP BY w.i, w.edu, w.income
),
matched AS (SELECT edu, count(*) AS n, avg(income) AS women, avg(men_income) AS men FROM comparable GROUP BY edu),
whole AS (
  SELECT edu, count(*) FILTER (g = 'female') AS women, count(*) FILTER (g = 'male') AS men,
    avg(income) FILTER (g = 'female') AS w, avg(income) FILTER (g = 'male') AS m
  FROM people WHERE g IN ('female', 'male') GROUP BY edu
)
SELECT whole.edu, whole.women, whole.men, coalesce(n, 0) AS matched_women,
  round(round(100 * (m - w) / m, 9), 2) AS raw_gap,
  round(round(100 * (matched.men - matched.women) / matched.men, 9), 2) AS comparable_gap
FROM whole LEFT JOIN matched ON whole.edu IS NOT DISTINCT FROM matched.edu
"""
