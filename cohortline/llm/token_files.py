"""Token ids in compact binary files, in document order.

Ids are stored in the fewest bits that hold the vocabulary: 16 instead of 32
for 50,257 tokens. A file is a Parquet folder, so that any storage Spark can
write will do and a lost task is simply written again. Each row is a block of
whole documents:

``shard, first_id``      the block's place: shards follow each other in document order, and
                         ``first_id`` counts the ids before it in its shard
``doc_ids, ends``        the block's documents, and where each one's ids end inside the block
``bits, packed``         bits per id, and the ids

Any run of ids in a block can be unpacked on its own with numpy, because id
``i`` starts at bit ``i * bits``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.llm.encoding import encoder, tokenizer_definition
from cohortline.plans.common import load
from cohortline.session import run_folder

# Ids per block, about; a longer document has a block of its own.
BLOCK_IDS = 1 << 16
# Widths at which fields are plain little-endian integers.
WHOLE_BYTES = (8, 16, 32)
_BLOCKS = "shard int, first_id bigint, doc_ids array<bigint>, ends array<bigint>, bits int, packed binary"
_DOCUMENTS = "shard int, first_id bigint, doc_id bigint, n_tokens bigint, ids binary"


def bits_for(vocabulary_size: int) -> int:
    """Bits that hold every id below ``vocabulary_size``."""
    return max(1, int(vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive fields of ``bits`` bits, lowest bit first."""
    if bits in WHOLE_BYTES:
        return ids.astype(f"<u{bits // 8}").tobytes()
    columns = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(columns[:, :bits], bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on, as unsigned 32-bit integers."""
    if bits in WHOLE_BYTES:
        return np.frombuffer(packed, f"<u{bits // 8}", count, start * bits // 8).astype("<u4")
    first, last = start * bits, (start + count) * bits
    window = np.frombuffer(packed, dtype=np.uint8)[first // 8 : -(-last // 8)]
    fields = np.unpackbits(window, bitorder="little")[first % 8 : first % 8 + count * bits].reshape(count, bits)
    return np.packbits(np.pad(fields, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little").view("<u4").ravel()


def _with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    ends = ends + np.arange(1, len(ends) + 1)
    full = np.empty(len(ids) + len(ends), dtype="<u4")
    is_end = np.zeros(len(full), dtype=bool)
    is_end[ends - 1] = True
    full[is_end], full[~is_end] = end_id, ids
    return full, ends


def write_token_ids(docs: DataFrame, path: str, tokenizer: bytes, end_id: int) -> None:
    """Encode ``doc_id, text`` and write the ids, ``end_id`` after each document, in ascending ``doc_id`` order.

    A null text has only the end id; a null ``doc_id`` comes first. Documents
    that share a ``doc_id`` are ordered by a hash of their text. An empty table
    gives an empty file. Texts are encoded whole, after they are sorted, so the
    larger ids are never shuffled.
    """
    from tokenizers import Tokenizer

    bits = bits_for(max(Tokenizer.from_buffer(tokenizer).get_vocab_size(), end_id + 1))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, row = batch.column("doc_id"), 0
            for ids, ends in encoder(tokenizer).encode(batch.column("text")):
                ids, ends = _with_end(ids, ends, end_id)
                first = start = 0
                while first < len(ends):
                    last = max(first + 1, int(np.searchsorted(ends, start + BLOCK_IDS, side="right")))
                    stop = int(ends[last - 1])
                    yield pa.RecordBatch.from_pydict(
                        {
                            "shard": pa.array([shard], pa.int32()),
                            "first_id": pa.array([written], pa.int64()),
                            "doc_ids": pa.array([doc_ids.slice(row + first, last - first).to_pylist()], pa.list_(pa.int64())),
                            "ends": pa.array([ends[first:last] - start], pa.list_(pa.int64())),
                            "bits": pa.array([bits], pa.int32()),
                            "packed": pa.array([pack_ids(ids[start:stop], bits)], pa.binary()),
                        }
                    )
                    written += stop - start
                    first, start = last, stop
                row += len(ends)

    tie = F.xxhash64("text")
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id", tie)
    ordered = ordered.sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(blocks, _BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file as ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds the ids
    as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ends = np.asarray(block["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack_ids(block["packed"], block["bits"], 0, int(ends[-1])).tobytes()
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([block["shard"]] * len(ends), pa.int32()),
                        "first_id": pa.array(block["first_id"] + starts, pa.int64()),
                        "doc_id": pa.array(block["doc_ids"], pa.int64()),
                        "n_tokens": pa.array(ends - starts, pa.int64()),
                        "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                    }
                )

    # One row per shard, that is per task that wrote the file: the ids in all shards before it.
    sizes = blocks.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("ids_before"))
    return (
        blocks.mapInArrow(documents, _DOCUMENTS)
        .join(F.broadcast(places), "shard")
        .select("doc_id", (F.col("ids_before") + F.col("first_id")).alias("start"), "n_tokens", "ids")
    )


def token_index(docs: DataFrame, tokenizer: bytes | None = None, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as a token file in the session's shared folder and return its index.

    One row per document, read back from the file: ``doc_id, start, n_tokens``
    and ``ids_crc32``, a checksum of its ids as little-endian 32-bit integers.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "token-ids")
    write_token_ids(docs, path, tokenizer or tokenizer_definition(), end_id)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token file of all documents: place, length and checksum of each one's ids."""
    return token_index(load(spark, data_dir, "documents"))
