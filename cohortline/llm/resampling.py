"""Drawing the documents that look most like a target collection.

Importance resampling over hashed word runs: the buckets in which a run of one
to three words is more common in the target than in the documents raise a
document's weight, the others lower it. Noise added to the weights turns the
highest scores into a sample drawn without replacement, each document with a
chance in proportion to its importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.text import packed
from cohortline.operators.joins import materialize
from cohortline.operators.keys import with_sequential_ids
from cohortline.plans.common import load

# Digits, lower-case letters and everything beyond ASCII make up words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST_RUN = 3
BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
# Bytes of text split at once. A longer text is split on its own.
_RUN_BYTES = 4 << 20


class WordRuns:
    """Splits texts into words with an untrained pre-tokeniser and hashes runs of them."""

    def __init__(self, longest: int = LONGEST_RUN, buckets: int = BUCKETS):
        from tokenizers import Regex, pre_tokenizers

        self._split = pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)
        self._longest = longest
        self._buckets = buckets

    def _words(self, texts: list[str]) -> tuple[list[bytes], np.ndarray]:
        """All words of the texts in order, and the number of words in each text.

        No word holds a space, so texts are cut there first and each distinct
        piece is split once. Offsets tell which piece a word came from.
        """
        pieces = [text.encode("utf-8", "replace").lower().decode().split(" ") for text in texts]
        distinct = {piece: i for i, piece in enumerate(dict.fromkeys(p for run in pieces for p in run))}
        found = self._split.pre_tokenize_str(" ".join(distinct))
        ends = np.cumsum(np.fromiter(map(len, distinct), dtype=np.int64, count=len(distinct)) + 1)
        starts = np.fromiter((offsets[0] for _, offsets in found), dtype=np.int64, count=len(found))
        counts = np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(distinct))
        firsts = np.cumsum(counts) - counts
        which = np.fromiter((distinct[p] for run in pieces for p in run), dtype=np.int64)
        # Each piece of the texts stands for its words, which lie next to each other in ``found``.
        before = np.cumsum(counts[which])
        at = np.arange(before[-1]) + np.repeat(firsts[which] - (before - counts[which]), counts[which])
        words = [word.encode() for word, _ in found]
        text_ends = np.cumsum([len(run) for run in pieces])
        return [words[i] for i in at.tolist()], np.diff(before[text_ends - 1], prepend=0)

    def buckets(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets of all runs, text by text, with each text's number of words and of runs."""
        words, n_words = self._words(texts)
        joined = b" ".join(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        text_of = np.repeat(np.arange(len(texts)), n_words)
        found, owners = [], []
        for size in range(1, self._longest + 1):
            inside = text_of[: max(0, len(words) - size + 1)] == text_of[size - 1 :]
            windows = zip(starts[: len(inside)][inside].tolist(), ends[size - 1 :][inside].tolist())
            sums = np.fromiter((crc32(joined[a:b]) for a, b in windows), dtype=np.int64, count=int(inside.sum()))
            found.append((sums % self._buckets).astype("<u2"))
            owners.append(text_of[: len(inside)][inside])
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(found)[order], n_words, np.bincount(owner, minlength=len(texts))


def _runs_of_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts of a few megabytes together; null counts as empty."""
    run, size = [], 0
    for text in texts.to_pylist():
        run.append(text or "")
        size += len(run[-1])
        if size > _RUN_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def bucket_runs(docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """Each row ``(row, text)`` as ``row, n_words, buckets``: the bucket of every run of words, 16 bits each."""
    if buckets > 1 << 16:
        raise ValueError("buckets are stored in 16 bits")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = WordRuns(longest, buckets)
        for batch in batches:
            first = 0
            for texts in _runs_of_texts(batch.column("text")):
                found, n_words, n_runs = runs.buckets(texts)
                content, ends = found.tobytes(), np.append(0, np.cumsum(n_runs) * 2).tolist()
                columns = [
                    batch.column("row").slice(first, len(texts)),
                    pa.array(n_words, pa.int64()),
                    pa.array([content[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "n_words", "buckets"])
                first += len(texts)

    result = docs.select("row", F.lit(0).cast("bigint").alias("n_words"), F.lit(b"").alias("buckets"))
    return docs.select("row", "text").mapInArrow(hashed, result.schema)


def bucket_counts(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs fall into each bucket. Every task adds up its own rows first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for content in batch.column("buckets"):
                totals += np.bincount(np.frombuffer(content.as_buffer(), dtype="<u2"), minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], names=["bucket", "runs"])

    parts = hashed.select("buckets").mapInArrow(counted, "bucket bigint, runs bigint")
    totals = np.zeros(buckets, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        totals[row.bucket] = row.runs
    return totals


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the documents, smoothed."""
    n = len(counts)
    all_runs, all_target = float(counts.sum() + n), float(target.sum() + n)
    ratios = [(t + 1.0) * all_runs / ((s + 1.0) * all_target) for s, t in zip(counts.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def weigh(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace column ``buckets`` by ``n_features``, the number of runs, and ``weight``, the sum of their gains."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(content.as_buffer(), dtype="<u2") for content in batch.column("buckets")]
            columns = [
                batch.column("row"),
                batch.column("n_words"),
                pa.array([len(f) for f in found], pa.int64()),
                pa.array([int(gains[f].sum()) for f in found], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "n_words", "n_features", "weight"])

    zero = F.lit(0).cast("bigint")
    result = hashed.select("row", "n_words", zero.alias("n_features"), zero.alias("weight"))
    return hashed.select("row", "n_words", "buckets").mapInArrow(weighed, result.schema)


def noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the key and seed alone; a null key counts as empty."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def resample(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    percent: int = DRAWN_PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Score every document by its likeness to ``target`` and rank the drawn ones.

    Both tables have a column ``text``. The result has one row per document:
    ``key, n_features, weight, score, rank``. Of the documents with at least
    ``least_words`` words, ``percent`` percent are drawn, those of the highest
    scores, and ranked from 1; ties go to the smaller key. The rank of all others is null.
    A null or empty text has no features and weight 0. Rows that share a key
    are scored each on its own. Without documents the result is empty; without
    a target all weights only reflect how common a document's words are.
    """
    # Hashed once and stored, since they are read for the counts and again for the weights.
    hashed = materialize(bucket_runs(docs.select(F.struct(F.col(key).alias("key")).alias("row"), "text")))
    wanted = bucket_runs(packed(target.select("text"), text=F.col("text")))
    gains = bucket_gains(bucket_counts(hashed), bucket_counts(wanted))
    eligible = F.col("n_words") >= least_words
    drawn = hashed.where(eligible).count() * percent // 100
    scored = weigh(hashed, gains).select(
        F.col("row.key").alias("key"),
        "n_features",
        "weight",
        (F.col("weight") + noise(F.col("row.key"), seed)).alias("score"),
        eligible.alias("eligible"),
    )
    # Sorted by ranges, so that ranks need no task that sees all documents.
    order = [F.desc("eligible"), F.desc("score"), F.asc("key"), F.asc("weight"), F.asc("n_features")]
    ordered = materialize(scored).repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place"))
    return with_sequential_ids(ordered, "place").select(
        F.col("key").alias(key), "n_features", "weight", "score", place.alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like the benchmark's texts, drawn by importance, with every document's score."""
    return resample(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
