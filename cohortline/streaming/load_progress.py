"""The current state of every batch and stage, followed from the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.session import run_folder
from cohortline.streaming.sources import load_log_stream, overwrite_each_batch, run_until_caught_up, table_glob

# Tie-break among entries logged at the same instant: committed over failed over started.
STATUS_PRIORITY = {"started": 1, "failed": 2, "committed": 3}


def load_progress(log: DataFrame) -> DataFrame:
    """Per (batch, stage): done?, latest status, last log time, distinct runs.

    Every aggregate is idempotent (max, max_by, set of runs), so an entry
    logged twice changes nothing; the state is one row per batch and stage.
    """
    prio = F.coalesce(
        *[F.when(F.col("status") == s, F.lit(p)) for s, p in STATUS_PRIORITY.items()], F.lit(0)
    )
    return log.groupBy("batch_id", "stage").agg(
        F.max(F.col("status") == "committed").alias("done"),
        F.max_by("status", F.struct(F.col("logged_at"), prio)).alias("latest_status"),
        F.max("logged_at").alias("last_logged_at"),
        F.size(F.collect_set("run_id")).cast("bigint").alias("runs"),
    )


def stream_load_progress(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder = run_folder(spark, "stream-progress")
    log = load_log_stream(spark, table_glob(data_dir, "load_log"), max_files_per_trigger)
    query = (
        load_progress(log)
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_each_batch(f"{folder}/progress"))
        .option("checkpointLocation", f"{folder}/_checkpoints/progress")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(f"{folder}/progress")


STREAM_LOAD_PROGRESS_SQL = """
SELECT batch_id, stage, bool_or(status = 'committed') AS done,
  arg_max(status, (epoch_us(logged_at) * 10 + CASE status WHEN 'committed' THEN 3 WHEN 'failed' THEN 2
                                                        WHEN 'started' THEN 1 ELSE 0 END)) AS latest_status,
  max(logged_at) AS last_logged_at, count(DISTINCT run_id) AS runs
FROM load_log GROUP BY batch_id, stage
"""
