"""How a published mean came about and how far it can be trusted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.rounding import round_half_up

# Standard errors in the margin of a 90 percent interval.
MARGIN_90 = 1.645


def week_end(received: Column) -> Column:
    """The Monday, 00:00, after a time; a time at that very moment belongs to the next week."""
    return F.next_day(received.cast("date"), "MON").cast("timestamp_ntz")


def mean_history(df: DataFrame, keys: Sequence[str], value: str, period: str, rows: str, mean: str) -> DataFrame:
    """Each group's number of rows and mean of ``value`` up to every ``period`` that added rows to it.

    Rows are summed per group and period first, so the running sums go over a
    group's periods and not over its rows.
    """
    added = df.groupBy(period, *keys).agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    so_far = Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("_rows").over(so_far)
    return added.select(period, *keys, n.alias(rows), round_half_up(F.sum("_sum").over(so_far) / n, 0).alias(mean))


def mean_margins(df: DataFrame, keys: Sequence[str], value: str, only_in: str, clusters: int, rows: str, mean: str) -> DataFrame:
    """Each group's mean of ``value`` with its 90 percent margin of error, by leaving out one cluster at a time.

    ``only_in`` names the cluster without which a row would be missing, null if
    it would still be there. Every mean with a cluster left out follows from the
    group's sums and the cluster's own part of them, so rows are read once
    however many ``clusters`` there are. The margin is null where one cluster
    holds all of a group.
    """
    parts = df.groupBy(*keys, only_in).agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    group = Window.partitionBy(*keys)
    sums = parts.withColumn("_all_rows", F.sum("_rows").over(group)).withColumn("_all", F.sum("_sum").over(group))
    can_go = F.col(only_in).isNotNull()
    whole = can_go & (F.col("_rows") == F.col("_all_rows"))
    left = F.col("_all_rows") - F.when(~whole, F.col("_rows"))
    change = F.col("_all") / F.col("_all_rows") - (F.col("_all") - F.col("_sum")) / left
    spread = F.coalesce(F.sum(F.when(can_go & ~whole, change * change)), F.lit(0.0))
    margin = MARGIN_90 * F.sqrt(spread * (clusters - 1) / max(clusters, 1))
    return sums.groupBy(*keys).agg(
        F.max("_all_rows").alias(rows),
        round_half_up(F.max("_all") / F.max("_all_rows"), 0).alias(mean),
        F.when(~F.bool_or(whole), round_half_up(margin, 2)).alias("margin_of_error"),
    )
