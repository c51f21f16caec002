"""Derived respondent columns: bands, flags and percent ranks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.banding import age_group, income_category, paid_worker
from cohortline.functions.rounding import round_half_up
from cohortline.operators.joins import DEFAULT_BROADCAST_ROWS, materialize
from cohortline.operators.running import totals_before
from cohortline.schema import ENRICHED_COLUMNS


def add_age_group(df: DataFrame) -> DataFrame:
    return df.withColumn("age_group", age_group(F.col("age")))


def add_paid_worker(df: DataFrame) -> DataFrame:
    return df.withColumn("paid_worker", paid_worker(F.col("employment"), F.col("hrs_work"), F.col("income")))


def add_income_category(df: DataFrame) -> DataFrame:
    return df.withColumn("income_category", income_category(F.col("income")))


def percent_rank_window(
    df: DataFrame, partition: Sequence[str], order: str, out: str, places: int | None = 2
) -> DataFrame:
    """Percent rank with Spark's window function (nulls first, ties shared).

    Exact, but every partition key is one task: with few keys, or one key
    holding a third of the rows, this is the slow path. Prefer
    ``percent_rank_by_histogram`` on large inputs.
    """
    w = Window.partitionBy(*partition).orderBy(F.asc_nulls_first(order))
    value = F.percent_rank().over(w)
    return df.withColumn(out, value if places is None else round_half_up(value, places))


def percent_rank_by_histogram(
    df: DataFrame,
    partition: Sequence[str],
    order: str,
    out: str,
    places: int | None = 2,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Percent rank equal to the window form, without one task per partition key.

    Nulls count as smaller than any number and equal to each other; a one-row
    partition gets 0. The rows are first counted per distinct (partition,
    value) with map-side partial counts, so a key holding a third of all rows
    costs nothing extra. Counts and ranks are checkpointed. With at most
    ``max_broadcast_rows`` of them, their ranks are broadcast to the rows.
    A measure with more distinct values is ranked range by range instead and
    joined by shuffle (with adaptive skew splitting).
    """
    counts = materialize(df.groupBy(*partition, order).agg(F.count(F.lit(1)).alias("_rows")))
    few = counts.count() <= max_broadcast_rows
    if few:
        before = Window.partitionBy(*partition).orderBy(F.asc_nulls_first(order)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        ranked = counts.withColumn("_smaller", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    else:
        ranked = totals_before(counts, partition, order, {"_smaller": F.col("_rows")})
    sizes = counts.groupBy(*partition).agg(F.sum("_rows").alias("_n"))
    sizes = sizes.select(*[F.col(k).alias(f"_n_{k}") for k in partition], "_n")
    ranked = ranked.join(sizes, _same(partition, "_n_"))
    rank = F.when(F.col("_n") > 1, F.col("_smaller") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    keys = [*partition, order]
    # Rounded here, once per distinct value instead of once per row.
    value = rank if places is None else round_half_up(rank, places)
    ranks = materialize(ranked.select(*[F.col(k).alias(f"_h_{k}") for k in keys], value.alias("_rank")))
    joined = df.join(F.broadcast(ranks) if few else ranks, _same(keys, "_h_"), "inner")
    return joined.withColumn(out, F.col("_rank")).drop(*[f"_h_{k}" for k in keys], "_rank")


def _same(keys: Sequence[str], prefix: str) -> Column:
    """Join condition: each key equals its prefixed counterpart, null equal to null."""
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in keys])


def percent_rank_by_sketch(
    df: DataFrame,
    partition: Sequence[str],
    order: str,
    out: str,
    grid: int = 200,
    accuracy: int = 10000,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Approximate percent rank whose side table stays small however many distinct values there are.

    Per partition key, a mergeable quantile sketch gives ``grid - 1`` cut
    points of the non-null values, alongside the exact row and null counts;
    that table has one row per key. A value's rank is then the nulls plus
    the share of values below it, read off the cut points below the value.
    The error is at most about ``1 / grid`` (0.005 by default) plus the
    sketch's ``1 / accuracy``; nulls get 0, equal values get equal ranks,
    and ranks never decrease as values grow. Use it when the exact rank
    table of ``percent_rank_by_histogram`` would grow with the data, as for
    continuous measures.
    """
    quantiles = [i / grid for i in range(1, grid)]
    sketch = materialize(
        df.groupBy(*partition).agg(
            F.count(F.lit(1)).alias("_n"),
            F.count(order).alias("_present"),
            F.percentile_approx(order, quantiles, accuracy).alias("_cuts"),
        )
    )
    renamed = sketch.select(*[F.col(k).alias(f"_s_{k}") for k in partition], "_n", "_present", "_cuts")
    if sketch.count() <= max_broadcast_rows:
        renamed = F.broadcast(renamed)
    value = F.col(order)
    below = F.size(F.filter(F.coalesce(F.col("_cuts"), F.array().cast("array<double>")), lambda c: c < value))
    smaller = (F.col("_n") - F.col("_present")) + below / F.lit(float(grid)) * F.col("_present")
    rank = (
        F.when(value.isNull() | (F.col("_n") <= 1), F.lit(0.0))
        .otherwise(F.least(smaller / (F.col("_n") - 1), F.lit(1.0)))
    )
    return df.join(renamed, _same(partition, "_s_"), "inner").withColumn(out, rank).drop(
        *[f"_s_{k}" for k in partition], "_n", "_present", "_cuts"
    )


def population_banded(clean: DataFrame) -> DataFrame:
    """The clean table with age group, paid-worker flag and income band.

    This is everything the marts read; leaving out the hours percentile keeps
    its rank table and join out of their plans.
    """
    return clean.transform(add_age_group).transform(add_paid_worker).transform(add_income_category)


def population_enriched(clean: DataFrame, percentile: str = "histogram") -> DataFrame:
    """The clean table with age group, paid-worker flag, income band and hours percentile.

    The percentile ranks hours within (gender, employment) over all clean
    rows; it must be computed before any filter, since filtering changes n.
    """
    banded = population_banded(clean)
    if percentile == "window":
        ranked = percent_rank_window(banded, ["gender", "employment"], "hrs_work", "hrs_work_percentile")
    else:
        ranked = percent_rank_by_histogram(banded, ["gender", "employment"], "hrs_work", "hrs_work_percentile")
    return ranked.select(*ENRICHED_COLUMNS)
