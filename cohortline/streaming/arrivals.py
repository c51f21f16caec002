"""Hourly arrival counts per delivering office, updated as late rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.joins import DEFAULT_BROADCAST_ROWS, materialize
from cohortline.plans.common import load
from cohortline.plans.reports import earliest_announcements
from cohortline.session import run_folder
from cohortline.streaming.sources import overwrite_each_batch, run_until_caught_up, survey_stream, table_glob


def arrivals_by_hour(raw: DataFrame, offices: DataFrame, offices_rows: int) -> DataFrame:
    """Rows per (hour window of ``received_at``, origin); a late row counts in its own hour.

    There is no watermark: the state holds one count per hour and office, a
    table bounded by the delivery calendar, and old windows stay open for
    rows that come days late. The per-file office table is static and
    broadcast when its checked size allows.
    """
    if offices_rows <= DEFAULT_BROADCAST_ROWS:
        offices = F.broadcast(offices)
    tagged = raw.join(offices, raw["source_file"] == offices["_file"], "left")
    return (
        tagged.groupBy(F.window("received_at", "1 hour").alias("_w"), "origin")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("_w.start").alias("window_start"), "origin", "rows")
    )


def stream_arrivals_by_hour(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder = run_folder(spark, "stream-arrivals")
    offices = materialize(
        earliest_announcements(load(spark, data_dir, "source_manifest")).select(
            F.col("file_name").alias("_file"), "origin"
        )
    )
    raw = survey_stream(spark, table_glob(data_dir, "survey_rows"), max_files_per_trigger)
    query = (
        arrivals_by_hour(raw, offices, offices.count())
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_each_batch(f"{folder}/arrivals"))
        .option("checkpointLocation", f"{folder}/_checkpoints/arrivals")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(f"{folder}/arrivals")


STREAM_ARRIVALS_BY_HOUR_SQL = """
WITH m AS (SELECT file_name, arg_min(origin, landed_at) AS origin FROM source_manifest GROUP BY file_name)
SELECT date_trunc('hour', r.received_at) AS window_start, m.origin, count(*) AS "rows"
FROM survey_rows r LEFT JOIN m ON r.source_file = m.file_name
GROUP BY 1, 2
"""
