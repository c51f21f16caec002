"""Which sources of a language use words differently, from which others, and by which terms.

Every source is compared with every other one of its language over all terms
the language keeps. Most terms occur in few sources, and many share the same
counts, so sums over all terms are never formed directly. A pair starts from
the value it would have if neither source had any term, and is corrected for
the terms that one of them has and for those that both have. The last
corrections come from a tree of frequent patterns: terms are inserted as the
list of their counts in order of source, equal beginnings share a path, and a
node is compared with each node above it once, for all terms that pass it.

All figures are whole numbers. A term's share in a group is
``1 + floor(SCALE * (count + 1) / (all counts + terms))``, and two shares
``p, q`` differ by ``floor((p - q)^2 / q)``.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.operators.joins import join_small, materialize
from cohortline.plans.common import load

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# A-Z are lower-cased first. In UTF-8 all bytes of characters beyond ASCII are 0x80 or more.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
# Distinct terms a task counts before it passes them on.
_MOST_COUNTED = 400_000
_EXACT = "decimal(38,0)"


def count_terms(docs: DataFrame) -> DataFrame:
    """Partial counts from ``lang, source, text``: ``lang, source, term``, its occurrences ``n`` and documents ``docs``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, documents = defaultdict(Counter), defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in occurrences.items():
                of = documents[lang, source]
                columns = [
                    pa.array([lang] * len(counts), pa.string()),
                    pa.array([source] * len(counts), pa.string()),
                    pa.array(list(counts), pa.binary()).cast(pa.string()),
                    pa.array(list(counts.values()), pa.int64()),
                    pa.array([of[term] for term in counts], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])
            occurrences.clear()
            documents.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ["lang", "source", "text"])):
                terms = Counter(_TERM.findall(text.encode("utf-8", "replace").lower()))
                known = occurrences[lang, source]
                held -= len(known)
                known.update(terms)
                held += len(known)
                documents[lang, source].update(terms.keys())
                if held > _MOST_COUNTED:
                    yield from rows()
                    held = 0
        yield from rows()

    return docs.select("lang", "source", "text").mapInArrow(
        counted, "lang string, source string, term string, n bigint, docs bigint"
    )


def kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """Terms in enough documents of their language: ``lang, term, lang_n``, and ``source, n`` for each source that has it."""
    # One shuffle serves both groupings; a task has already added up its own counts.
    parts = count_terms(docs).repartition("lang", "term")
    per_source = parts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (
        per_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= least_documents)
        .select("lang", "term", "lang_n", F.inline("sources"))
    )


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share in a group that counts ``total`` occurrences of ``terms`` terms."""
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", scaled, (total + terms).cast("decimal(20,0)"))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _difference(p: int, q: int) -> int:
    return (p - q) * (p - q) // q


def shared_term_corrections(patterns: DataFrame) -> DataFrame:
    """Corrections for terms that two sources both have: ``lang, source, item, value``.

    ``patterns`` holds ``lang, path, terms``: the shares of a term in the
    sources that have it, with each source's share of a term it lacks, and the
    number of terms with that path. Sorted paths that begin alike follow each
    other, so a task needs only the tree's current branch: a node is complete
    once a path leaves it.
    """

    def corrected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str, str], int] = defaultdict(int)
        branch: list[tuple[tuple[str, int, int], int]] = []
        lang = None

        def leave(depth: int) -> None:
            """Take the nodes below ``depth`` off the branch, comparing each with those above it."""
            while len(branch) > depth:
                (source, p, p0), terms = branch.pop()
                for (other, q, q0), _ in branch:
                    there = _difference(p, q) - _difference(p, q0) - _difference(p0, q) + _difference(p0, q0)
                    back = _difference(q, p) - _difference(q, p0) - _difference(q0, p) + _difference(q0, p0)
                    totals[lang, source, other] += terms * there
                    totals[lang, other, source] += terms * back
                if branch:
                    # Terms that pass a node pass all nodes above it.
                    node, passing = branch[-1]
                    branch[-1] = node, passing + terms

        for batch in batches:
            for row in batch.to_pylist():
                path = [(node["source"], node["p"], node["p0"]) for node in row["path"]]
                common = 0
                if row["lang"] == lang:
                    while common < min(len(path), len(branch)) and branch[common][0] == path[common]:
                        common += 1
                leave(common)
                lang = row["lang"]
                branch.extend((node, 0) for node in path[common:])
                branch[-1] = branch[-1][0], branch[-1][1] + row["terms"]
        leave(0)
        keys = list(zip(*totals)) or [[], [], []]
        columns = [pa.array(k, pa.string()) for k in keys]
        columns.append(pa.array([Decimal(v) for v in totals.values()], pa.decimal128(38, 0)))
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "item", "value"])

    ordered = patterns.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    return ordered.mapInArrow(corrected, f"lang string, source string, item string, value {_EXACT}")


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` compares a source with every other one of its language, over
    all terms found in at least ``least_documents`` documents of the language.
    Part ``term`` names the ``top_terms`` terms that a source uses more than its
    language does. Ranks start from 1 at the largest value; ties go to the
    smaller item. Null texts, languages and sources count as empty. Repeated
    rows count each time. A source without terms is still compared; in a
    language without terms all values are 0. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ["lang", "source", "text"]])
    kept = materialize(kept_terms(docs, least_documents))

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = materialize(groups.na.fill(0, ["total", "lang_total", "terms"]))
    # Without terms there is nothing to divide by, and nothing to add up.
    unseen = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(F.lit(1))
    groups = groups.withColumn("p0", unseen)
    n_groups = groups.count()

    counts = join_small(kept, groups, ["lang", "source"], "inner", small_rows=n_groups).withColumns(
        {
            "p": share(F.col("n"), F.col("total"), F.col("terms")),
            "lang_p": share(F.col("lang_n"), F.col("lang_total"), F.col("terms")),
        }
    )
    others = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    different = F.col("source") != F.col("item")

    def against_others(rows: DataFrame) -> DataFrame:
        return join_small(rows, others, "lang", "inner", small_rows=n_groups).where(different)

    none = difference(F.col("p0"), F.col("q0"))
    start = against_others(groups).select("lang", "source", "item", (F.col("terms").cast(_EXACT) * none).alias("value"))
    levels = counts.groupBy("lang", "source", "p", "p0").agg(F.count(F.lit(1)).cast(_EXACT).alias("times"))
    single = against_others(levels)
    from_source = difference(F.col("p"), F.col("q0")) - none
    from_item = difference(F.col("q0"), F.col("p")) - difference(F.col("q0"), F.col("p0"))
    corrections = [
        single.select("lang", "source", "item", (F.col("times") * from_source).alias("value")),
        single.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("times") * from_item).alias("value")),
        shared_term_corrections(
            counts.groupBy("lang", "term")
            .agg(F.array_sort(F.collect_list(F.struct("source", "p", "p0"))).alias("path"))
            .groupBy("lang", "path")
            .agg(F.count(F.lit(1)).alias("terms"))
        ),
    ]
    values = start
    for part in corrections:
        values = values.unionByName(part.withColumn("value", F.col("value").cast(_EXACT)))
    pairs = values.groupBy("lang", "source", "item").agg(F.sum("value").cast("bigint").alias("value"))

    more = counts.where(F.col("p") > F.col("lang_p"))
    terms = more.select("lang", "source", F.col("term").alias("item"), difference(F.col("p"), F.col("lang_p")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))).alias("rank")
    ranked_pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", place)
    ranked_terms = terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", place)
    return ranked_pairs.unionByName(ranked_terms.where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ within each language."""
    return audit_sources(load(spark, data_dir, "documents"))
