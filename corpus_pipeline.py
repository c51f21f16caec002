"""Prepare a document table for language-model training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the data
folder, and returns documents with the same columns; the last one writes the
token file and returns its index. Every stage's result is released before the
next one reads it. A stopped run that is started again with the same folder
goes on after the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.decontamination import without_benchmark_passages
from cohortline.llm.mixing import mix_sources
from cohortline.llm.near_duplicates import keep_one_of_each_group
from cohortline.llm.quality import judge_quality
from cohortline.llm.text import unpacked
from cohortline.llm.token_files import token_index
from cohortline.plans.common import load
from cohortline.session import run_folder
from cohortline.sources.releases import Releases


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return unpacked(judge_quality(docs).where(F.col("kept")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_benchmark_passages(docs, load(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Index of the token file that holds the documents."""
    return token_index(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the table ``documents``; ``folder`` keeps their results, by default a new one."""
    finished = Releases(spark, folder or run_folder(spark, "corpus"))
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        if name not in finished.tables():
            path = f"{finished.new_folder()}/{name}"
            stage(spark, docs, data_dir).write.parquet(path)
            finished.publish({name: path}, keep_others=True)
        docs = finished.read(name)
    return docs
