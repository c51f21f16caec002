"""Content-addressed stores: work done once per distinct text, kept in a Parquet table.

A store is a folder of Parquet files to which each run appends. Spark's writer
adds a run's rows only when the whole write has succeeded, so a run that stops
half-way leaves nothing behind and is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.joins import materialize


def content_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def distinct_contents(texts: DataFrame) -> DataFrame:
    """One row ``(digest, text)`` per distinct text of column ``text``.

    Copies are combined before the shuffle, so a text that makes up a third of
    all rows is sent at most once per task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return texts.select(content_digest(F.col("text")).alias("digest"), text.alias("text")).dropDuplicates(["digest"])


def with_outcomes(docs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each row of ``docs`` with what is known of its content, by the column ``digest`` of both.

    One text may make up a third of all rows. The outcomes are stored before the
    join, so both sides come straight from a shuffle; only then does adaptive
    execution split a partition that such a text has filled.
    """
    return docs.join(materialize(outcomes), "digest").drop("digest")


def open_store(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The store's rows; a store that does not exist yet is created empty."""
    empty = spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")
    empty.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
