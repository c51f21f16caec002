"""Sequential surrogate keys without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.operators.joins import materialize


# Where a row stood when it was written: its partition, and an id that grows inside the partition.
POSITION_COLUMNS = ["_partition", "_order"]


def with_positions(df: DataFrame) -> DataFrame:
    """Add the position columns. They mean something only once the rows are written."""
    return df.withColumns({"_partition": F.spark_partition_id(), "_order": F.monotonically_increasing_id()})


def with_sequential_ids(df: DataFrame, column: str = "id", start: int = 1, groups: Sequence[str] = ()) -> DataFrame:
    """Add ``column`` holding exactly ``start .. start + n - 1``, each once.

    Ids follow from positions stored with the rows, so they do not depend on
    how a later scan splits the files, on the executors present or on
    recomputed tasks. Rows that carry stored position columns are used as they
    are; others are written to the checkpoint folder first. A row's id is its
    partition's offset, a running sum over one count per partition, plus its
    place inside the partition. Nothing but those counts leaves the tasks.

    With ``groups``, ids grow with these columns: a group's ids follow those of
    the groups before it. Positions must then have been given to rows that were
    sorted by ``groups`` inside their partitions.
    """
    if set(POSITION_COLUMNS) <= set(df.columns):
        stored = df
    else:
        stored = materialize(with_positions(df.sortWithinPartitions(*groups) if groups else df))
    part = [*groups, "_partition"]
    sizes = stored.groupBy(*part).agg(F.count(F.lit(1)).alias("_size"), F.min("_order").alias("_first"))
    before = Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    ids = (F.col("_offset") + F.col("_order") + F.lit(start)).cast("bigint").alias(column)
    kept = [F.col(c) for c in df.columns if c not in POSITION_COLUMNS]
    return stored.join(F.broadcast(offsets), part).select(ids, *kept)
