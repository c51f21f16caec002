"""The paid-worker income mart kept current while rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.banding import age_group, paid_worker
from cohortline.functions.rounding import round_half_up
from cohortline.operators.marts import sort_mart
from cohortline.schema import COHORT
from cohortline.session import run_folder
from cohortline.streaming.sources import (
    overwrite_each_batch,
    run_until_caught_up,
    survey_stream,
    table_glob,
    use_rocksdb_state,
)
from cohortline.streaming.stream_ingest import clean_stream


def income_mart_stream(raw: DataFrame) -> DataFrame:
    """Mean income of paid workers per cohort over the cleaned, deduplicated stream."""
    clean = clean_stream(raw)
    workers = clean.withColumn("age_group", age_group(F.col("age"))).where(
        paid_worker(F.col("employment"), F.col("hrs_work"), F.col("income"))
    )
    return workers.groupBy(*COHORT).agg(round_half_up(F.avg("income"), 0).alias("average_income"))


def stream_mart_income_avg(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish the income mart after every micro-batch; the mart once caught up."""
    use_rocksdb_state(spark)
    folder = run_folder(spark, "stream-mart")
    raw = survey_stream(spark, table_glob(data_dir, "survey_rows"), max_files_per_trigger)
    query = (
        income_mart_stream(raw)
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_each_batch(f"{folder}/dmart_income_avg"))
        .option("checkpointLocation", f"{folder}/_checkpoints/mart")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return sort_mart(spark.read.parquet(f"{folder}/dmart_income_avg"), "dmart_income_avg")
