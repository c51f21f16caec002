"""Conditional deduplication of cleaned respondents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def employed_filter(column: str = "employment", value: str = "employed") -> Column:
    """Null-safe test for the employed; a null employment is not employed."""
    return F.col(column).eqNullSafe(value)


def dedup_employed(df: DataFrame, compare: Sequence[str]) -> DataFrame:
    """Keep one copy of rows equal in ``compare`` among the employed only.

    Every row of anyone not employed, null employment included, survives with
    its repeats. Only the employed half is shuffled, and the distinct
    aggregate combines map-side first, so a profile repeated millions of times
    costs one row per task in the shuffle.
    """
    employed = employed_filter()
    kept = df.where(employed).dropDuplicates(list(compare))
    return kept.unionByName(df.where(~employed))


def dedup_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_before, rows_removed, rows_remaining.

    Both sides are counted in a single aggregate over their union, so each
    side is read once and only partial counts are shuffled.
    """
    tagged = before.select(F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    totals = tagged.agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("rows_remaining"),
    )
    return totals.select(
        "rows_before",
        (F.col("rows_before") - F.col("rows_remaining")).alias("rows_removed"),
        "rows_remaining",
    )
