"""Continuous cleaning and deduplication of arriving survey rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from cohortline.functions.digest import row_digest
from cohortline.operators import cleaning
from cohortline.operators.dedup import employed_filter
from cohortline.plans.ingest import DEDUP_COMPARE
from cohortline.schema import CLEAN_COLUMNS, MEASURE_COLUMNS
from cohortline.session import run_folder
from cohortline.streaming.sources import run_until_caught_up, survey_stream, table_glob, use_rocksdb_state


def profile_digest(columns: list[str]) -> Column:
    """SHA-256 of a cleaned row's profile (see ``row_digest``); measures are doubles."""
    return row_digest(columns, MEASURE_COLUMNS)


def clean_stream(raw: DataFrame) -> DataFrame:
    """Typed, cleaned, deduplicated rows of a raw stream (13 survey columns).

    Valid rows go through the cleaning chain. Employed rows pass a streaming
    deduplication whose state remembers the digest of every profile already
    emitted, with no watermark, so a repeat is dropped however late it
    comes; all other rows are emitted as they are.
    """
    chained = cleaning.clean_chain(raw.where(cleaning.passes_type_rules())).select(*CLEAN_COLUMNS, "interview_note")
    employed = employed_filter()
    first_seen = (
        chained.where(employed)
        .withColumn("_profile", profile_digest(DEDUP_COMPARE))
        .dropDuplicates(["_profile"])
    )
    return first_seen.select(*CLEAN_COLUMNS).unionByName(chained.where(~employed).select(*CLEAN_COLUMNS))


def start_ingest(raw: DataFrame, folder: str, trigger: dict | None = None):
    """Start the clean and quarantine streams into Parquet tables under ``folder``.

    Both use file sinks with their own checkpoints, which commit each
    micro-batch exactly once: after a stop, a restart resumes from the last
    committed batch with no row lost or doubled.
    """
    trigger = trigger or {"availableNow": True}
    clean = (
        clean_stream(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/_checkpoints/clean")
        .trigger(**trigger)
        .start(f"{folder}/clean")
    )
    quarantine = (
        cleaning.type_rule_violations(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/_checkpoints/quarantine")
        .trigger(**trigger)
        .start(f"{folder}/quarantine")
    )
    return clean, quarantine


def stream_ingest_clean(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw rows through cleaning and deduplication; the clean table once caught up."""
    use_rocksdb_state(spark)
    folder = run_folder(spark, "stream-ingest")
    raw = survey_stream(spark, table_glob(data_dir, "survey_rows"), max_files_per_trigger)
    run_until_caught_up(*start_ingest(raw, folder))
    return spark.read.parquet(f"{folder}/clean")
