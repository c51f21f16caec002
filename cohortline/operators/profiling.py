"""Data-quality profiles of raw deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.digest import is_double, row_digest
from cohortline.functions.folding import folded as folded_text
from cohortline.functions.missing import is_token


def missing_value_profile(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows null, rows holding a missing token, their sum, and the rest.

    One aggregate pass computes all counts; the wide row is then unpivoted
    into one row per column.
    """
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.coalesce(is_token(F.col(c)), F.lit(False))).alias(f"{c}__token"))
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    wide = raw.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("null_rows"),
                F.col(f"{c}__token").alias("token_rows"),
            )
            for c in columns
        ]
    )
    return (
        wide.select(F.inline(entries), "__rows")
        .withColumn("missing_rows", F.col("null_rows") + F.col("token_rows"))
        .withColumn("present_rows", F.col("__rows") - F.col("missing_rows"))
        .select("column_name", "null_rows", "token_rows", "missing_rows", "present_rows")
    )


def category_variants(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values whose trimmed, lower-cased form is shared with another value.

    Values are first counted per (column, value) with map-side partial
    counts; the folding and the comparison then run on that small table.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value_text")) for c in columns])
    counts = (
        raw.select(F.inline(pairs))
        .where(F.col("value_text").isNotNull() & ~F.coalesce(is_token(F.col("value_text")), F.lit(False)))
        .groupBy("column_name", "value_text")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    folded = counts.withColumn("folded", folded_text(F.col("value_text")))
    w = Window.partitionBy("column_name", "folded")
    return (
        folded.withColumn("_spellings", F.count(F.lit(1)).over(w))
        .where(F.col("_spellings") > 1)
        .select("column_name", "value_text", "folded", "rows")
    )


def exact_repeat_rows(raw: DataFrame, keep: Sequence[str] = ("source_file", "line_no", "received_at")) -> DataFrame:
    """Groups of rows identical in every column (null equal to null) with 2+ members.

    Rows are grouped by the ``keep`` columns plus a SHA-256 digest of all
    the others, so the shuffle carries a few small columns per row instead
    of every answer and free-text note.
    """
    keep = list(keep)
    others = [f.name for f in raw.schema.fields if f.name not in keep]
    doubles = [f.name for f in raw.schema.fields if is_double(f)]
    return (
        raw.select(*keep, F.unhex(row_digest(others, doubles)).alias("_digest"))
        .groupBy(*keep, "_digest")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*keep, "copies")
    )


def approx_distinct_profiles(raw: DataFrame, key: str, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Per ``key``: exact row count and a HyperLogLog estimate of distinct answer profiles.

    A profile is the tuple of ``columns``; each value is paired with its
    null flag so that null and a position shift cannot collide. The sketch
    merges map-side, so even a file holding a third of all rows costs one
    sketch per task. The estimate is capped at the row count.
    """
    profile = F.struct(*[F.struct(F.col(c), F.col(c).isNull()) for c in columns])
    return raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct(profile, rsd).alias("_est"),
    ).select(key, "raw_rows", F.least(F.col("_est"), F.col("raw_rows")).alias("distinct_profiles"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per group: exact count and approximate quantiles of ``value`` (mergeable sketches)."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    return out.select(*keys, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
