"""Star schema: category dimensions, fact lookups and key-integrity checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.folding import folded
from cohortline.functions.times import time_literal
from cohortline.operators.joins import DEFAULT_BROADCAST_ROWS, join_small
from cohortline.schema import (
    CLEAN_COLUMNS,
    DIMENSIONS,
    FACT_SCHEMA,
    dimension_text_column,
    fact_key_column,
)


def dimension_values(
    clean: DataFrame, dimensions: Sequence[tuple[str, str]] = DIMENSIONS, keep: Sequence[str] = ()
) -> DataFrame:
    """Distinct non-null values of every category dimension: (dimension, value_text), for each value of ``keep``.

    All six dimensions come from one scan: the columns are unpivoted into
    (dimension, value) pairs and made distinct with a map-side partial
    aggregate, so only one row per distinct value and task is shuffled.
    Values compare exactly (case, spaces, code points).
    """
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value_text")) for d, c in dimensions]
    )
    return (
        clean.select(*keep, F.inline(pairs))
        .where(F.col("value_text").isNotNull())
        .distinct()
    )


def dimension_keys(values: DataFrame) -> DataFrame:
    """Number each dimension's values 1.. in ascending code-point order.

    Spark compares strings by their UTF-8 bytes, which orders them by code
    point. The input holds one row per distinct value, a table bounded by
    the category vocabularies, not by the row count.
    """
    w = Window.partitionBy("dimension").orderBy("value_text")
    return values.select("dimension", F.row_number().over(w).cast("int").alias("id"), "value_text")


def dimension_table(keys: DataFrame, dimension: str) -> DataFrame:
    """One dimension as its published table: (id, <dimension>_text)."""
    return keys.where(F.col("dimension") == dimension).select(
        "id", F.col("value_text").alias(dimension_text_column(dimension))
    )


def lookup_dimension_keys(
    clean: DataFrame,
    keys: DataFrame,
    dimensions: Sequence[tuple[str, str]] = DIMENSIONS,
    keys_rows: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Replace each category's text by its dimension key (left joins; null text, null key).

    The key table is broadcast when its checked size allows, so the six
    lookups run in the scan's stage without shuffling the clean rows.
    """
    rows = keys.count() if keys_rows is None else keys_rows
    out = clean
    for dimension, column in dimensions:
        dim = keys.where(F.col("dimension") == dimension).select(
            F.col("value_text").alias(f"_k_{dimension}"), F.col("id").alias(fact_key_column(dimension))
        )
        if rows <= max_broadcast_rows:
            dim = F.broadcast(dim)
        out = out.join(dim, out[column] == dim[f"_k_{dimension}"], "left").drop(f"_k_{dimension}")
    return out


FACT_MEASURES = ["income", "hrs_work", "age", "time_to_work", "citizen", "married", "disability"]


def fact_rows(
    clean: DataFrame,
    keys: DataFrame,
    dimensions: Sequence[tuple[str, str]] = DIMENSIONS,
    keys_rows: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fact rows without id and load time: six keys, measures and flags, age as int (null if it does not fit).

    Columns named in ``keep`` go along unchanged.
    """
    looked = lookup_dimension_keys(clean, keys, dimensions, keys_rows)
    return looked.select(
        *[F.col(fact_key_column(d)).cast("int") for d, _ in dimensions],
        "income",
        "hrs_work",
        F.col("age").try_cast("int").alias("age"),
        "time_to_work",
        "citizen",
        "married",
        "disability",
        *keep,
    )


def stamp_load_time(facts: DataFrame, run_time, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``created_at`` (the run time) and conform to the fact table's order and types; ``keep`` columns come last."""
    stamped = facts.withColumn("created_at", time_literal(run_time))
    return stamped.to(T.StructType([*FACT_SCHEMA.fields, *[stamped.schema[c] for c in keep]]))


def check_unique_keys(registry: DataFrame) -> DataFrame:
    """Violations of a dimension's keys: null ids, repeated ids, repeated values.

    Input rows are (dimension, id, value_text). One output row per violation:
    dimension, kind, item, occurrences. Grouped aggregates only.
    """
    null_ids = (
        registry.where(F.col("id").isNull())
        .groupBy("dimension")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select("dimension", F.lit("null_id").alias("kind"), F.lit(None).cast("string").alias("item"), "occurrences")
    )
    repeated_ids = (
        registry.where(F.col("id").isNotNull())
        .groupBy("dimension", "id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select("dimension", F.lit("repeated_id").alias("kind"), F.col("id").cast("string").alias("item"), "occurrences")
    )
    repeated_values = (
        registry.where(F.col("value_text").isNotNull())
        .groupBy("dimension", "value_text")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select("dimension", F.lit("repeated_value").alias("kind"), F.col("value_text").alias("item"), "occurrences")
    )
    return null_ids.unionByName(repeated_ids).unionByName(repeated_values)


def check_foreign_keys(
    clean: DataFrame,
    registry: DataFrame,
    dimensions: Sequence[tuple[str, str]] = DIMENSIONS,
) -> DataFrame:
    """Category values of the data with no registry row: dimension, value_text, rows.

    Values are counted per (dimension, value) with map-side partial counts
    first, so the anti-join sees one row per distinct value; nulls are legal
    and never reported.
    """
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value_text")) for d, c in dimensions]
    )
    counts = (
        clean.select(F.inline(pairs))
        .where(F.col("value_text").isNotNull())
        .groupBy("dimension", "value_text")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = registry.select("dimension", "value_text").distinct()
    return counts.join(known, ["dimension", "value_text"], "left_anti")


def restore_from_star(fact: DataFrame, keys: DataFrame, dimensions: Sequence[tuple[str, str]] = DIMENSIONS,
                      keys_rows: int | None = None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Join fact rows back to their dimensions: the ``keep`` columns and the 13 survey columns, age as bigint."""
    rows = keys.count() if keys_rows is None else keys_rows
    out = fact
    for dimension, column in dimensions:
        dim = keys.where(F.col("dimension") == dimension).select(
            F.col("id").alias(f"_id_{dimension}"), F.col("value_text").alias(column)
        )
        if rows <= max_broadcast_rows:
            dim = F.broadcast(dim)
        out = out.join(dim, out[fact_key_column(dimension)] == dim[f"_id_{dimension}"], "left")
    return out.withColumn("age", F.col("age").cast("bigint")).select(*keep, *CLEAN_COLUMNS)


def new_registry_rows(registry: DataFrame, values: DataFrame, run_time, groups: Sequence[str] = ()) -> DataFrame:
    """Registry rows for category values that have none yet.

    A new value gets its dimension's largest id (0 if none) plus its rank among
    the added values in code-point order, and ``created_at`` = run time. With
    ``groups``, columns of ``values`` that are kept, ids grow with these first.
    """
    new_values = values.join(registry.select("dimension", "value_text"), ["dimension", "value_text"], "left_anti")
    top = registry.groupBy("dimension").agg(F.max("id").alias("_top"))
    w = Window.partitionBy("dimension").orderBy(*groups, "value_text")
    return new_values.join(top, "dimension", "left").select(
        *groups,
        "dimension",
        (F.coalesce(F.col("_top"), F.lit(0)) + F.row_number().over(w)).cast("bigint").alias("id"),
        "value_text",
        time_literal(run_time).alias("created_at"),
    )


def dimension_upsert(registry: DataFrame, values: DataFrame, run_time) -> DataFrame:
    """An existing key registry, every row as it is, with the rows of new category values added."""
    kept = registry.select("dimension", F.col("id").cast("bigint"), "value_text", F.col("created_at").cast("timestamp_ntz"))
    return kept.unionByName(new_registry_rows(registry, values, run_time))


def retired_keys(registry: DataFrame) -> DataFrame:
    """Registry entries that spell another entry's value: dimension, id, value_text, surviving_id.

    Texts of one dimension that agree without surrounding white space and in
    lower case mean the same value; the smallest id among them survives.
    Accents and inner spaces still count.
    """
    entries = registry.select("dimension", "id", "value_text", folded(F.col("value_text")).alias("_folded")).distinct()
    spellings = Window.partitionBy("dimension", "_folded")
    surviving = entries.withColumn("surviving_id", F.min("id").over(spellings))
    return surviving.where(F.col("id") != F.col("surviving_id")).drop("_folded")


def without_retired(registry: DataFrame, retired: DataFrame) -> DataFrame:
    """The registry's surviving entries."""
    return registry.join(retired.select("dimension", "id"), ["dimension", "id"], "left_anti")


def point_to_survivors(
    facts: DataFrame, retired: DataFrame, dimensions: Sequence[tuple[str, str]] = DIMENSIONS
) -> DataFrame:
    """Fact rows with each retired dimension key replaced by the surviving one."""
    n_retired = retired.count()
    for dimension, _ in dimensions:
        key = fact_key_column(dimension)
        moved = retired.where(F.col("dimension") == dimension).select(F.col("id").alias("_retired"), "surviving_id")
        facts = join_small(facts, moved, F.col(key) == F.col("_retired"), small_rows=n_retired)
        survivor = F.coalesce(F.col("surviving_id"), F.col(key)).cast(facts.schema[key].dataType)
        facts = facts.withColumn(key, survivor).drop("_retired", "surviving_id")
    return facts


def text_keys(registry: DataFrame, retired: DataFrame | None = None) -> DataFrame:
    """The key of each category text: (dimension, id, value_text).

    A text registered twice keeps its first key, so no fact row is doubled. The
    texts of retired entries lead to the surviving keys.
    """
    texts = registry.select("dimension", "id", "value_text")
    if retired is not None:
        texts = texts.unionByName(retired.select("dimension", F.col("surviving_id").alias("id"), "value_text"))
    return texts.groupBy("dimension", "value_text").agg(F.min("id").alias("id"))
