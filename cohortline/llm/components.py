"""Connected components of a link table, without gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.operators.joins import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    """``a, low``: the smallest neighbour of each node. Combined before the shuffle, so hubs cost little."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node, where ``root`` is the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats and
    links of a node to itself do not matter. Alternates two steps until nothing
    changes: every node hands its larger neighbours, then its smaller ones, to
    the smallest node around it. Each round is written to the checkpoint
    folder, so a lost executor costs one round at most. Rounds grow with the
    logarithm of the longest chain.
    """
    first, second = links.columns
    edges = materialize(
        links.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .distinct()
    )
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = _lowest(both).withColumn("low", F.least("a", "low"))
        larger = both.join(lowest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = materialize(larger.distinct())
        lowest = _lowest(larger)
        smaller = larger.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = materialize(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        # Finished when the links are stars: no centre hangs on another node.
        if after.join(after.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        edges = after
