"""How unequally a measure is spread inside groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.rounding import round_half_up
from cohortline.operators.joins import join_small, materialize
from cohortline.operators.running import totals_before


def inequality(df: DataFrame, key: str, value: str, rows: str = "rows") -> DataFrame:
    """Per group: its rows, the Gini coefficient of a positive measure and the share its top tenth holds.

    Rows are first counted per distinct value, and these counts carry everything
    that follows. With the smaller values' number and sum beside each value, the
    differences of all pairs add up without forming a pair. Values are taken
    relative to the group's largest, which changes neither figure and keeps
    sums of extreme values finite. A null group is a group of its own. Both
    figures have 4 decimals.
    """
    counts = materialize(df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_rows")))
    groups = materialize(
        counts.groupBy(F.col(key).alias("_group")).agg(F.sum("_rows").alias("_n"), F.max(value).alias("_largest"))
    )
    relative = join_small(counts, groups, F.col(key).eqNullSafe(F.col("_group")), "inner").select(
        key, "_rows", "_n", (F.col(value) / F.col("_largest")).alias("_value")
    )
    # Dividing can make neighbouring values equal.
    relative = relative.groupBy(key, "_n", "_value").agg(F.sum("_rows").alias("_rows"))
    amount = F.col("_rows") * F.col("_value")
    ranked = totals_before(relative, [key], "_value", {"_smaller": F.col("_rows"), "_smaller_sum": amount})
    differences = F.col("_rows") * (F.col("_value") * F.col("_smaller") - F.col("_smaller_sum"))
    top = F.expr("(_n + 9) div 10")
    larger = F.col("_n") - F.col("_smaller") - F.col("_rows")
    in_top = F.greatest(F.lit(0), F.least(F.col("_rows"), top - larger))
    return ranked.groupBy(key).agg(
        F.sum("_rows").alias(rows),
        round_half_up(F.sum(differences) / (F.sum("_rows") * F.sum(amount)), 4).alias("gini"),
        round_half_up(F.sum(in_top * F.col("_value")) / F.sum(amount), 4).alias("top_tenth_share"),
    )
