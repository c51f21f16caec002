"""Token counts per document, encoding each distinct text once and never again.

Counts are kept in a store keyed by the digest of the text and of the tokenizer
definition. A run looks its texts up, encodes only those the store lacks, and
appends their counts. A new tokenizer version finds no counts of its own and
starts afresh beside the old ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.contents import content_digest, distinct_contents, open_store, with_outcomes
from cohortline.llm.encoding import encoder, tokenizer_definition
from cohortline.llm.text import packed
from cohortline.plans.common import load
from cohortline.session import run_folder

COUNTS = "digest binary, tokenizer string, n_tokens bigint"
TOKEN_LIMIT = 512


def count_new_texts(texts: DataFrame, store: str, tokenizer: bytes) -> DataFrame:
    """Append the counts of texts the store lacks; return ``digest, n_tokens`` for this tokenizer."""
    spark = texts.sparkSession
    version = hashlib.sha256(tokenizer).hexdigest()

    def stored() -> DataFrame:
        return open_store(spark, store, COUNTS).where(F.col("tokenizer") == version)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.diff(ends, prepend=0) for _, ends in encoder(tokenizer).encode(batch.column("text"))]
            n_tokens = np.concatenate(lengths) if lengths else np.empty(0, dtype=np.int64)
            columns = [batch.column("digest"), pa.array([version] * len(batch), pa.string()), pa.array(n_tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["digest", "tokenizer", "n_tokens"])

    missing = distinct_contents(texts).join(stored().select("digest"), "digest", "left_anti")
    missing.select("digest", "text").mapInArrow(counts, COUNTS).write.mode("append").parquet(store)
    # Two runs at the same time may both have counted a text; their counts agree.
    return stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, store: str, tokenizer: bytes) -> DataFrame:
    """Each row of ``docs`` as ``row`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of its ``text``.

    Null texts count as empty: 0 bytes, 0 tokens. Repeated rows share one
    stored count. Special strings inside a text count as the tokenizer treats
    them by default; none are added.
    """
    counted = count_new_texts(docs.select("text"), store, tokenizer)
    size = F.coalesce(F.octet_length(F.col("text")), F.lit(0)).cast("bigint")
    return with_outcomes(packed(docs, digest=content_digest(F.col("text")), n_bytes=size), counted)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's context of 512 tokens."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, run_folder(spark, "token-counts"), tokenizer_definition())
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
