"""Quarantine counts per source file and rule, kept current as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators import cleaning
from cohortline.session import run_folder
from cohortline.streaming.sources import overwrite_each_batch, run_until_caught_up, survey_stream, table_glob


def quarantine_counts(raw: DataFrame) -> DataFrame:
    """Per (source file, broken rule): rows and the smallest offending text.

    Count and minimum are both mergeable, so the state is one row per file
    and rule whatever the arrival order.
    """
    return (
        cleaning.type_rule_violations(raw)
        .groupBy("source_file", "rule")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("value").alias("example"))
    )


def stream_quarantine_summary(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw rows; the quarantine summary once caught up, republished after each micro-batch."""
    folder = run_folder(spark, "stream-quarantine")
    raw = survey_stream(spark, table_glob(data_dir, "survey_rows"), max_files_per_trigger)
    query = (
        quarantine_counts(raw)
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_each_batch(f"{folder}/quarantine_summary"))
        .option("checkpointLocation", f"{folder}/_checkpoints/quarantine_summary")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(f"{folder}/quarantine_summary")
