"""A key holding a third or more of the rows neither breaks results nor lands in one task."""

from pyspark.sql import functions as F

from cohortline.operators.enrich import percent_rank_by_histogram, percent_rank_window
from cohortline.operators.marts import sort_by_income


def hot_rows(spark, n=30000):
    """Made-up rows where half share one (gender, employment, hours) and one income (null)."""
    ids = spark.range(n, numPartitions=8)
    hot = F.col("id") % 2 == 0
    return ids.select(
        F.when(hot, F.lit("male")).otherwise(F.when(F.col("id") % 3 == 0, "female")).alias("gender"),
        F.when(hot, F.lit("employed")).otherwise(F.lit("unemployed")).alias("employment"),
        F.when(hot, F.lit(40.0)).otherwise((F.col("id") % 61).cast("double")).alias("hrs_work"),
        F.when(hot, F.lit(None).cast("double")).otherwise((F.col("id") * 7 % 1000).cast("double")).alias("income"),
        F.col("id"),
    )


def test_rank_by_shuffle_join_matches_window_under_skew(spark):
    df = hot_rows(spark)
    exact = percent_rank_window(df, ["gender", "employment"], "hrs_work", "p", places=None)
    # A bound of 0 rows forces the shuffle-join path of the rank table.
    hist = percent_rank_by_histogram(df, ["gender", "employment"], "hrs_work", "p", places=None,
                                     max_broadcast_rows=0)
    a = exact.select("id", "p")
    b = hist.select("id", "p")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_income_sort_spreads_a_run_of_equal_incomes(spark):
    df = hot_rows(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ordered = sort_by_income(df)
        sizes = [r["count"] for r in ordered.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(sizes) < 0.5 * df.count()
    incomes = [r.income for r in ordered.select("income").collect()]
    present = [x for x in incomes if x is not None]
    assert present == sorted(present, reverse=True)
    assert incomes[len(present):] == [None] * (len(incomes) - len(present))
