"""Language of a text by the nearest of several typical vectors per language.

A text becomes a vector of hashed letter n-grams, one to three letters long,
weighed by TF-IDF and scaled to length one. Each language is described by a few
centroids, found by clustering its training texts, since one language covers
different kinds of text. The nearest centroid by cosine gives the language; a
text too far from all of them is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.plans.common import load

DIMENSIONS = 4096
CENTROIDS = 3
# Training texts of all languages together; each language gets an equal share.
MAX_TRAINING_TEXTS = 4000
MAX_DISTANCE = 0.75
UNKNOWN = "und"

_CHARACTERS_AT_ONCE = 1 << 21
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0]


def _counts(texts: list[str]) -> np.ndarray:
    """N-gram counts of a few texts, one row each. What is not a letter counts as a word boundary."""
    lower = [" " + t.lower() + " " for t in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, np.uint64(32))
    row = np.repeat(np.arange(len(texts)), [len(t) for t in lower])
    total = np.zeros(len(texts) * DIMENSIONS, dtype=np.int64)
    mixed = np.zeros(len(codes), dtype=np.uint64)
    covered = np.zeros(len(codes), dtype=bool)
    for n in range(1, 4):
        size = len(codes) - n + 1
        if size <= 0:
            break
        mixed = mixed[:size] * np.uint64(0x100000001B3) + codes[n - 1 :] + np.uint64(n)
        covered = covered[:size] | letter[n - 1 :]
        inside = covered & (row[:size] == row[n - 1 :])
        place = (mixed[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
        total += np.bincount(row[:size][inside] * DIMENSIONS + place.astype(np.int64), minlength=len(total))
    return total.reshape(len(texts), DIMENSIONS).astype(np.float32)


def ngram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """N-gram counts of a text column, in order, a bounded number of characters at a time."""
    held, size = [], 0
    for text in texts:
        value = text.as_py() or ""
        held.append(value)
        size += len(value)
        if size >= _CHARACTERS_AT_ONCE or len(held) == 512:
            yield _counts(held)
            held, size = [], 0
    if held:
        yield _counts(held)


def _unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


def _cluster(vectors: np.ndarray, count: int, rounds: int = 20) -> np.ndarray:
    """Centroids of unit vectors by cosine k-means, started from vectors far apart."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    chosen = [int(np.argmax(vectors @ centroids[0]))]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centroids))])
        after = np.where(np.any(sums != 0, axis=1, keepdims=True), _unit(sums), centroids)
        if np.allclose(after, centroids):
            break
        centroids = after
    return centroids


@dataclass
class LanguageModel:
    """Centroids with their languages, and the weight of each n-gram."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's nearest centroid and its cosine, 0 to 1."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = np.argmax(cosines, axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0.0, 1.0)


def train_language_model(labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Fit on rows ``(text, lang, key)``; rows without a language or without a letter are left out.

    At most about ``max_texts`` texts are used, drawn by a hash of their ``key``
    and spread evenly over the languages. Only their vectors, of fixed size,
    leave the tasks. Without any such row the model knows no language, and
    every text is ``und`` with score 0.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return LanguageModel([UNKNOWN], np.zeros((1, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32))
    share = max_texts / len(sizes)
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, share / n) * (1 << 30)))])
    drawn = usable.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < limits[F.col("lang")])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [c.astype("<f4").tobytes() for part in ngram_counts(batch.column("text")) for c in part]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "counts"])

    rows = drawn.select("lang", "text").mapInArrow(counted, "lang string, counts binary").toArrow()
    names = np.array(rows.column("lang").to_pylist())
    counts = np.stack([np.frombuffer(c, dtype="<f4") for c in rows.column("counts").to_pylist()])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = LanguageModel([], np.empty((0, DIMENSIONS), dtype=np.float32), idf)
    vectors = model.vectors(counts)
    for lang in sizes:
        own = vectors[names == lang]
        if len(own):
            found = _cluster(own[np.lexsort(own.T[:8])], CENTROIDS)
            model.languages += [lang] * len(found)
            model.centroids = np.concatenate([model.centroids, found])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Each row ``(row, text)`` as ``row`` with ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the cosine to the nearest centroid. ``rejected`` marks texts
    further than ``max_distance`` from every centroid, where distance is one
    minus the cosine. Null texts and texts without a letter are ``und`` with
    score 0 and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array(shared.value.languages, dtype=object)
        for batch in batches:
            names, scores = [], []
            for counts in ngram_counts(batch.column("text")):
                best, cosine = shared.value.nearest(counts)
                silent = counts.sum(axis=1) == 0
                names.append(np.where(silent, UNKNOWN, languages[best]))
                scores.append(np.where(silent, 0.0, cosine))
            score = np.concatenate(scores) if scores else np.empty(0)
            columns = [
                batch.column("row"),
                pa.array(np.concatenate(names).tolist() if names else [], pa.string()),
                pa.array(score, pa.float64()),
                pa.array(1 - score > max_distance, pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "lang_pred", "score", "rejected"])

    result = docs.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("rejected"))
    return docs.select("row", "text").mapInArrow(judged, result.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = load(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.where(~F.col("held_out")).select("text", "lang", F.col("doc_id").alias("key")))
    judged = identify_languages(docs.select(F.struct("doc_id", "held_out").alias("row"), "text"), model)
    return judged.select("row.doc_id", "row.held_out", "lang_pred", "score", "rejected")
