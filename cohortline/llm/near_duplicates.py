"""Near-duplicate documents by SimHash fingerprints and distances to reference fingerprints.

A fingerprint sums up a text's word shingles in 64 bits; texts with few
differing bits are near copies. Comparing all fingerprints is out of the
question, so pairs are ruled out in two steps.

*Buckets.* The bits are cut into six blocks. Fingerprints that differ in three
bits or fewer agree in three blocks at least, so each is put into one bucket for
every choice of three blocks, by their bits. No link is lost.

*Distance tables.* In its bucket, each fingerprint is described by its distances
to a fixed set of reference fingerprints. By the triangle inequality, two
fingerprints whose distances to any reference differ by more than the radius are
further apart than the radius. Such pairs are discarded from the tables alone,
starting from the fingerprints in order of their first distance; only survivors
are compared bit by bit. Distances to references alone would not do without
buckets: among unrelated fingerprints they all lie near 32, so every reference
lets nearly half of all pairs through.

Linked fingerprints are joined into groups by connected components. Documents
with equal fingerprints are one node, and a bucket reports one link per member
at most, so a group of thousands of copies never becomes millions of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.components import connected_components
from cohortline.llm.text import packed, unpacked
from cohortline.operators.joins import materialize
from cohortline.plans.common import load

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
REFERENCES = 24
# Fingerprints of a bucket compared in one task; larger buckets are compared part by part.
PART_SIZE = 1024
_MEMBERS_AT_ONCE = 8 * PART_SIZE
_PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit ``k`` is set if over half of the shingle hashes have it.

    Shingles are runs of words, A-Z lower-cased, repeats included; a shorter
    text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    n = max(1, len(words) - shingle_words + 1)
    ends = starts[-n:] - 1
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), ends.tolist())),
        dtype="<u8",
        count=n,
    )
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, -(-n // 65536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace column ``text`` by ``bits``, its fingerprint as a signed 64-bit integer."""
    kept = [c for c in docs.columns if c != "text"]

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter(
                (fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), dtype=np.uint64, count=len(batch)
            )
            columns = [batch.column(c) for c in kept] + [pa.array(bits.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "bits"])

    schema = docs.drop("text").withColumn("bits", F.lit(0).cast("bigint")).schema
    return docs.select(*kept, "text").mapInArrow(fingerprints, schema)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bucket_masks(max_distance: int = MAX_DISTANCE, kept_blocks: int = 3) -> list[int]:
    """Masks of the bits that name a bucket: every choice of ``kept_blocks`` out of the blocks.

    There are ``max_distance`` more blocks than are kept, so differing bits
    always leave one choice untouched.
    """
    edges = np.linspace(0, 64, max_distance + kept_blocks + 1).round().astype(int).tolist()
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, kept_blocks)]


def _references(count: int = REFERENCES) -> np.ndarray:
    return np.random.default_rng(64).integers(0, 1 << 64, size=count, dtype=np.uint64)


def _close_pairs(bucket: np.ndarray, bits: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints in the same bucket within the radius.

    ``bucket`` and ``bits`` are ordered by bucket, then by distance to the first reference.
    """
    table = np.stack([np.bitwise_count(bits ^ r) for r in _references()]).astype(np.int16)
    place = bucket.astype(np.int64) * 128 + table[0]
    partners = np.searchsorted(place, place + radius, side="right") - np.arange(len(bits)) - 1
    upto = np.cumsum(partners)
    first = 0
    while first < len(bits):
        last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + _PAIRS_AT_ONCE, side="right")))
        counts = partners[first:last]
        left = np.repeat(np.arange(first, last), counts)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
        for distances in table[1:]:
            near = np.abs(distances[left] - distances[right]) <= radius
            left, right = left[near], right[near]
        near = np.bitwise_count(bits[left] ^ bits[right]) <= radius
        yield left[near], right[near]
        first = last


def _roots(count: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each index, the smallest index it is linked with, directly or not."""
    roots = np.arange(count)
    left, right = (np.concatenate([p[i] for p in pairs]) if pairs else np.empty(0, dtype=np.int64) for i in (0, 1))
    while True:
        low = np.minimum(roots[left], roots[right])
        after = roots.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        after = after[after]
        if np.array_equal(after, roots):
            return roots
        roots = after


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``bits, other`` that connect all distinct fingerprints within ``max_distance`` of each other.

    Not every close pair is listed, but every close pair is connected. A bucket
    with more than ``PART_SIZE`` fingerprints is split into parts by hash, and
    each pair of parts is compared in a group of its own.
    """
    names = [
        F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(_signed(mask))).alias("name"))
        for i, mask in enumerate(bucket_masks(max_distance))
    ]
    placed = distinct.select("bits", F.inline(F.array(*names)).alias("choice", "name"))
    parts = F.ceil(F.col("members") / PART_SIZE).cast("int")
    shared = placed.groupBy("choice", "name").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least(F.col("part"), other).alias("low"), F.greatest(F.col("part"), other).alias("high")),
    )
    groups = (
        placed.join(shared.withColumn("parts", parts), ["choice", "name"])
        .withColumn("part", part)
        .select("choice", "name", "bits", F.inline(meetings).alias("low", "high"))
        .groupBy("choice", "name", "low", "high")
        .agg(F.collect_list("bits").alias("members"))
        .where(F.size("members") > 1)
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_reference = _references()[0]
        for batch in batches:
            sizes = batch.column("members").value_lengths().to_numpy()
            turn = np.cumsum(sizes) // _MEMBERS_AT_ONCE
            for start, stop in zip(*(np.searchsorted(turn, np.unique(turn), side=s) for s in ("left", "right"))):
                bits = batch.column("members").slice(start, stop - start).flatten().to_numpy().view(np.uint64)
                bucket = np.repeat(np.arange(stop - start), sizes[start:stop])
                order = np.lexsort((np.bitwise_count(bits ^ first_reference), bucket))
                bits, bucket = bits[order], bucket[order]
                roots = _roots(len(bits), list(_close_pairs(bucket, bits, max_distance)))
                linked = np.flatnonzero(roots != np.arange(len(bits)))
                found = [pa.array(bits[i].view(np.int64)) for i in (linked, roots[linked])]
                yield pa.RecordBatch.from_arrays(found, names=["bits", "other"])

    return groups.select("members").mapInArrow(links, "bits bigint, other bigint")


def near_duplicate_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``bits, root, component_id`` for every distinct fingerprint of rows ``(doc_id, bits)``.

    ``root`` is a fingerprint that names the group; ``component_id`` is the smallest ``doc_id`` in the group of documents
    reachable over links; null only if the whole group has none.
    """
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc")))
    roots = connected_components(fingerprint_links(distinct, max_distance)).withColumnRenamed("node", "bits")
    grouped = materialize(distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits")))
    smallest = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return grouped.join(smallest, "root").select("bits", "root", "component_id")


def hex_digits(bits: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def keep_one_of_each_group(docs: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest ``doc_id`` stays.

    All columns are kept. Rows without a ``doc_id`` give way to rows that have
    one; between rows with the same ``doc_id`` a hash of the text decides, and
    of fully repeated rows one stays. Texts without words, null included, form
    one group. An empty table stays empty.
    """

    keys = {
        "id_key": F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)),
        "text_key": F.xxhash64("doc_id", "text"),
    }
    prints = materialize(with_fingerprints(docs.select("doc_id", "text", *[c.alias(n) for n, c in keys.items()])))
    kept = (
        prints.join(near_duplicate_groups(prints, max_distance), "bits")
        .groupBy("root")
        .agg(F.min(F.struct("id_key", "text_key")).alias("first"))
        .select("first.*")
    )
    rows = packed(docs, **keys).join(materialize(kept), ["id_key", "text_key"], "left_semi")
    return unpacked(rows.dropDuplicates(["id_key", "text_key"]), docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    prints = materialize(with_fingerprints(docs))
    return prints.join(near_duplicate_groups(prints), "bits").select(
        "doc_id", hex_digits(F.col("bits")).alias("fingerprint"), "component_id"
    )
