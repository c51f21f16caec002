"""Mix text sources to target weights without repeating any source too often.

Every source is to supply words in proportion to its weight. A source too small
for its share is clamped at ``max_epochs`` times its size, and what it cannot
supply is shared out among the others by weight, until no source is above its
limit. The clamped set is found in one pass over the sources ordered by the
ratio of limit to weight: a source is clamped exactly when the level reached by
the sources before it would lift it over its limit.

Each document then appears a whole number of times, plus once more if its
seeded draw is at or below the source's cutoff. The cutoff is chosen from the
actual sizes, so that a source's words miss its target by no more than about
half a document. Documents are never collected or ordered as a whole: sizes
are summed per slice of the draw, and only the slice that holds the cutoff is
ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.llm.text import packed, unpacked, word_count
from cohortline.operators.joins import materialize
from cohortline.plans.common import load

# A draw has 63 bits; its upper 16 bits name the slice.
SLICE_SHIFT = 47


def draw(seed: int, *columns: Column) -> Column:
    """A reproducible draw in [0, 2**63) from the row's own content."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def cycled_weights(sources: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """``sources`` with ``weight``: the given weights repeated over the sources in code-point order, null last."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(cycle, position % len(weights)))


def fill_to_weights(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to rows ``(source, source_size, weight)``.

    Targets add up to the total size. They are proportional to the weights but
    for sources clamped at ``max_epochs`` times their size. The table holds one
    row per source, so its windows order a few rows per source, not documents.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = sources.withColumn("limit", limit).withColumn("ratio", F.col("limit") / F.col("weight"))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    clamped = ranked.withColumn("clamped", F.col("ratio") <= level)

    def free(value: Column) -> Column:
        return F.sum(F.when(F.col("clamped"), 0.0).otherwise(value)).over(everything)

    left = F.sum("source_size").over(everything) - F.sum(F.when(F.col("clamped"), F.col("limit")).otherwise(0.0)).over(
        everything
    )
    shared = F.col("weight") * left / F.nullif(free(F.col("weight")), F.lit(0.0))
    target = F.when(F.col("clamped"), F.col("limit")).otherwise(F.least(shared, F.col("limit")))
    return clamped.withColumn("target", target.cast("double")).select("source", "source_size", "weight", "target")


def repetition_plan(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3.0) -> DataFrame:
    """How often each source's documents appear, from rows ``(source, size, draw)``.

    One row per source: ``source_size``, ``target``, ``whole`` repetitions of
    every document, and ``cutoff``, the largest draw that appears once more.
    """
    in_slice = F.shiftright("draw", SLICE_SHIFT)
    slices = materialize(sized.groupBy("source", in_slice.alias("slice")).agg(F.sum("size").alias("size")))
    sizes = slices.groupBy("source").agg(F.sum("size").cast("bigint").alias("source_size"))
    targets = fill_to_weights(cycled_weights(sizes, weights), max_epochs)
    epochs = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    plan = materialize(
        targets.withColumn("whole", F.floor(epochs).cast("int"))
        .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
        .coalesce(1)
    )
    by_slice = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    running = slices.withColumn("before", F.coalesce(F.sum("size").over(by_slice), F.lit(0)))
    edge = (
        running.alias("s")
        .join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
        .where((F.col("before") < F.col("extra")) & (F.col("before") + F.col("size") >= F.col("extra")))
        .select("s.source", "slice", "before", "extra")
    )
    # Rows with equal draws are exact repeats; they are taken or left together.
    by_draw = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    candidates = (
        sized.alias("d")
        .join(edge.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (in_slice == F.col("slice")))
        .groupBy("e.source", "slice", "before", "extra", "draw")
        .agg(F.sum("size").alias("size"))
    )
    reached = F.col("before") + F.coalesce(F.sum("size").over(by_draw), F.lit(0)) + F.col("size") / 2
    cutoffs = (
        candidates.withColumn("reached", reached)
        .groupBy("source")
        .agg(
            F.coalesce(
                F.max(F.when(F.col("reached") <= F.col("extra"), F.col("draw"))),
                F.shiftleft(F.min("slice"), SLICE_SHIFT) - 1,
            ).alias("cutoff")
        )
    )
    return materialize(
        plan.alias("p")
        .join(cutoffs.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
        .select("p.source", "source_size", "target", "whole", F.coalesce("cutoff", F.lit(-1)).alias("cutoff"))
        .coalesce(1)
    )


def _with_times(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with their source's plan and ``times``, how often the mix takes the row."""
    plan = plan.withColumnRenamed("source", "plan_source")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn(
        "times", F.col("whole") + (F.col("draw") <= F.col("cutoff")).cast("int")
    )


def mix_sources(
    docs: DataFrame, seed: int = 17, weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3.0
) -> DataFrame:
    """The mixed corpus: rows of ``docs`` with all their columns, each as often as the mix takes it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; a null source is a
    source of its own. Rows without words have size 0 and follow their source's
    repetitions. Reruns with the same seed give the same rows. An empty table
    gives an empty mix. The text is read twice and never shuffled.
    """

    def sized() -> DataFrame:
        return packed(
            docs, source=F.col("source"), size=word_count(F.col("text")), draw=draw(seed, F.col("doc_id"), F.col("text"))
        )

    plan = repetition_plan(materialize(sized().select("source", "size", "draw")), weights, max_epochs)
    repeated = _with_times(sized(), plan).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("times"))))
    return unpacked(repeated, docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its size in words, its source's size and target, and the words the mix takes from it."""
    docs = load(spark, data_dir, "documents")
    sized = materialize(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), draw(17, F.col("doc_id"), F.col("text")).alias("draw")
        )
    )
    return _with_times(sized, repetition_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source"
    )
