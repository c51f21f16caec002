"""Joins against a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows we broadcast without asking the caller.
DEFAULT_BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet under the session's checkpoint folder.

    The copy lives in the shared folder named by ``spark.checkpoint.dir``, so
    it survives executor loss; later jobs read it instead of recomputing the
    plan, and reading the same files gives the same partitions every time,
    which keeps ids and offsets computed from it stable. Parquet is used
    rather than an RDD checkpoint because it is columnar, compressed and
    much faster to write and read for wide tables.
    """
    from cohortline.session import run_folder

    spark = df.sparkSession
    path = run_folder(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Column | list[str] | str,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    small_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side is broadcast only when its row count is known to be at most
    ``max_broadcast_rows``; otherwise the join is left to a shuffle join,
    where adaptive execution can still split skewed keys. Pass
    ``small_rows`` when the count is already known; otherwise it is counted
    here, so the small side should be materialized first.
    """
    rows = small.count() if small_rows is None else small_rows
    if rows <= max_broadcast_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def match_small(big: DataFrame, small: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Rows of ``big`` that equal a row of ``small`` in all ``columns``, null equal to null; ``left_anti``: the others."""
    small = small.select(*[F.col(c).alias(f"_small_{c}") for c in columns])
    same = [F.col(c).eqNullSafe(F.col(f"_small_{c}")) for c in columns]
    return join_small(big, small, reduce(Column.__and__, same), how)
