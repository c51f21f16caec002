"""Find benchmark passages in training documents.

A document is contaminated by a benchmark item if some window of it, as long as
the item, has nearly the same word shingles. Windows are laid wherever a
shingle of the item occurs: a window can only be similar through shared
shingles, and the best one can always be moved to start at one of them.

Each window gets a SimHash fingerprint of its shingles. A multi-index finds the
items whose fingerprints are close: the bits are cut into more blocks than may
differ, so a fingerprint within the radius agrees with the window's in one block
at least, and looking up every block misses none. The radius is wide enough for
passages at the similarity bound. Items found are then compared with the window
exactly, by the weighted Jaccard similarity of their shingles, each weighing as
often as it occurs. Only items as long as the window are looked up, so a match
never depends on the other items. An item of fewer than five words is one
shingle of its own length, and is found wherever these words stand in a row.

Benchmark items are few and short. They are collected within a stated bound and
sent to the tasks; documents are read once and never shuffled. A benchmark beyond
the bound is split into parts within it, and documents are read once for each.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.contents import content_digest
from cohortline.plans.common import load

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8, about 10 of 64 bits differ, with a deviation of 3.
RADIUS = 19
# Bytes of benchmark text sent to a task at once; a larger benchmark is checked in parts. The index takes about 50 times
# as much memory as the text.
MAX_BENCHMARK_BYTES = 4 << 20

MATCHES = "doc_id bigint, item_id bigint, start_word bigint, n_words bigint, similarity double"


def normal_words(text: str | None) -> list[bytes]:
    """Words of a text, split at white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_hashes(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hash of every run of ``size`` words; a shorter text is one shingle."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    mixed = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + h[k : k + n]
    return mixed ^ (mixed >> np.uint64(32))


def simhash(hashes: np.ndarray) -> int:
    """Fingerprint whose bits are those set in over half of the hashes."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two shingle counts."""
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


@dataclass
class BenchmarkIndex:
    """Benchmark items by shingle and by blocks of their fingerprints."""

    radius: int = RADIUS
    items: list[tuple[int | None, int, Counter]] = field(default_factory=list)
    fingerprints: list[int] = field(default_factory=list)
    # By number of words in a shingle, then by shingle: the lengths of the items that have it.
    lengths: dict[int, dict[int, set[int]]] = field(default_factory=dict)
    blocks: dict[tuple[int, int, int], list[int]] = field(default_factory=lambda: defaultdict(list))

    def __post_init__(self) -> None:
        edges = np.linspace(0, 64, self.radius + 2).round().astype(int).tolist()
        self._fields = [(lo, (1 << (hi - lo)) - 1) for lo, hi in zip(edges, edges[1:])]

    def _names(self, fingerprint: int, length: int) -> Iterator[tuple[int, int, int]]:
        return ((length, lo, fingerprint >> lo & mask) for lo, mask in self._fields)

    def add(self, item_id: int | None, text: str | None) -> None:
        """Index an item; items without words are left out."""
        words = normal_words(text)
        if not words:
            return
        size = min(SHINGLE_WORDS, len(words))
        hashes = shingle_hashes(words, size)
        self.items.append((item_id, len(words), Counter(hashes.tolist())))
        self.fingerprints.append(simhash(hashes))
        for name in self._names(self.fingerprints[-1], len(words)):
            self.blocks[name].append(len(self.items) - 1)
        lengths = self.lengths.setdefault(size, {})
        for h in hashes.tolist():
            lengths.setdefault(h, set()).add(len(words))

    def near(self, fingerprint: int, length: int) -> list[int]:
        """Every item of ``length`` words whose fingerprint differs in at most ``radius`` bits."""
        found = {i for name in self._names(fingerprint, length) for i in self.blocks.get(name, ())}
        return [i for i in found if (self.fingerprints[i] ^ fingerprint).bit_count() <= self.radius]

    def known_shingles(self) -> dict[int, np.ndarray]:
        """The items' shingles in order, by their number of words."""
        return {size: np.sort(np.fromiter(known, dtype=np.uint64, count=len(known))) for size, known in self.lengths.items()}

    def matches(self, words: int, size: int, hashes: np.ndarray, hits: np.ndarray, similarity: float) -> dict[int, tuple]:
        """Best window per item: ``(similarity, -start, length)``, for a document given by its shingles of ``size`` words."""
        best: dict[int, tuple] = {}
        windows = set()
        for at in hits.tolist():
            for length in self.lengths[size][int(hashes[at])]:
                windows.add((max(0, min(at, words - length)), length))
        for start, item_length in windows:
            length = min(item_length, words)
            inside = hashes[start : start + max(1, length - size + 1)]
            near = self.near(simhash(inside), item_length)
            if near:
                counts = Counter(inside.tolist())
                for i in near:
                    score = weighted_similarity(counts, self.items[i][2])
                    if score >= similarity and (i not in best or (score, -start, length) > best[i]):
                        best[i] = (score, -start, length)
        return best


def benchmark_indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes of a benchmark table ``(item_id, text)``, each of at most ``MAX_BENCHMARK_BYTES`` of text or one item."""
    total = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    items = benchmark.select("item_id", "text").distinct().orderBy("item_id", "text")
    index, size = BenchmarkIndex(), 0
    for item_id, text in items.collect() if total <= MAX_BENCHMARK_BYTES else items.toLocalIterator():
        more = len((text or "").encode("utf-8", "replace"))
        if size and size + more > MAX_BENCHMARK_BYTES:
            yield index
            index, size = BenchmarkIndex(), 0
        index.add(item_id, text)
        size += more
    yield index


class PassageFinder:
    """Finds the index's items in texts. Most texts are settled by one lookup of their shingles."""

    def __init__(self, index: BenchmarkIndex, similarity: float):
        self._index, self._similarity, self._known = index, similarity, index.known_shingles()

    def find(self, text: str | None) -> dict[int, tuple]:
        words = normal_words(text)
        found: dict[int, tuple] = {}
        for size, known in self._known.items():
            hashes = shingle_hashes(words, size)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hits = np.flatnonzero(known[place] == hashes)
            if len(hits):
                found |= self._index.matches(len(words), size, hashes, hits, self._similarity)
        return found


def _passages(docs: DataFrame, index: Broadcast[BenchmarkIndex], similarity: float) -> DataFrame:
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(index.value, similarity)
        for batch in batches:
            rows = [
                (doc_id.as_py(), index.value.items[i][0], -start, length, score)
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                for i, (score, start, length) in sorted(finder.find(text.as_py()).items())
            ]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "item_id", "start_word", "n_words", "similarity"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(passages, MATCHES)


def _with_passages(docs: DataFrame, index: Broadcast[BenchmarkIndex], similarity: float, found: bool) -> DataFrame:
    """The documents that contain an item of the index, or those that do not."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(index.value, similarity)
        for batch in batches:
            yield batch.filter(pa.array([bool(finder.find(t.as_py())) == found for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(chosen, docs.schema)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and benchmark item it contains, with the best window.

    ``start_word`` and ``n_words`` locate the window. Repeated documents and
    repeated items with different ids are each reported. Null and empty texts,
    of documents or items, match nothing. Items of fewer than five words are
    found where exactly these words follow each other.
    """
    context = docs.sparkSession.sparkContext
    parts = [_passages(docs, context.broadcast(index), similarity) for index in benchmark_indexes(benchmark)]
    return reduce(DataFrame.union, parts)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns and other rows stay."""
    context = docs.sparkSession.sparkContext
    parts = [context.broadcast(index) for index in benchmark_indexes(benchmark)]
    if len(parts) == 1:
        return _with_passages(docs, parts[0], similarity, found=False)
    # Equal texts contain the same items, so the texts found in any part name all documents to drop.
    texts = docs.select("text")
    found = reduce(DataFrame.union, [_with_passages(texts, part, similarity, found=True) for part in parts])
    dropped = found.select(content_digest(F.col("text")).alias("digest")).distinct()
    return docs.join(dropped, content_digest(docs["text"]) == dropped["digest"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the place."""
    return benchmark_passages(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
