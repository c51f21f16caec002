"""Extreme numbers, empty deliveries, wide files, other time zones and repeated runs."""

from datetime import datetime

from pyspark.sql import functions as F

from cohortline.functions.rounding import round_half_up
from cohortline.operators import cleaning
from cohortline.operators.keys import with_positions, with_sequential_ids
from cohortline.operators.star import stamp_load_time
from cohortline.plans.marts import mart_income_avg
from survey_frames import raw_frame

RUN_TIME = datetime(2031, 3, 1, 12, 0)


def test_huge_numbers_are_rounded_or_quarantined(spark):
    rounded = spark.range(1).select(round_half_up(F.lit(1e30), 2).alias("a"), round_half_up(F.lit(0.145), 2).alias("b"))
    assert tuple(rounded.first()) == (1e30, 0.15)
    raw = raw_frame(spark, [("3000000000",), ("1e30",), ("35.9",), ("2147483647",)], ["age"])
    assert [r.value for r in cleaning.type_rule_violations(raw).collect()] == ["1e30"]


def test_load_time_keeps_its_clock_time_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stamped = stamp_load_time(spark.range(1).select(F.lit(1).cast("bigint").alias("id")), RUN_TIME)
        assert stamped.select(F.col("created_at").cast("string")).first()[0] == "2031-03-01 12:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ids_do_not_depend_on_how_stored_rows_are_split(spark, scratch):
    with_positions(spark.range(5000).repartition(7)).write.parquet(f"{scratch}/rows")
    stored = spark.read.parquet(f"{scratch}/rows")
    ids = {n: with_sequential_ids(stored.repartition(n), "key") for n in (1, 5)}
    assert sorted(r["key"] for r in ids[5].collect()) == list(range(1, 5001))
    assert ids[1].exceptAll(ids[5]).isEmpty()


def test_a_second_run_replaces_the_published_mart(spark, scratch):
    header = ["gender", "edu", "race", "age", "employment", "hrs_work", "income"]
    for income in ("1000", "2000"):
        rows = [("female", "college", "white", "40", "employed", "40", income)]
        raw_frame(spark, rows, header).write.mode("overwrite").parquet(f"{scratch}/survey_rows.parquet")
        mart = mart_income_avg(spark, scratch)
        folder = mart.inputFiles()[0].rsplit("/", 1)[0]
        assert [r.average_income for r in spark.read.parquet(folder).collect()] == [float(income)]
