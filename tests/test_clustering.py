from pyspark.sql import functions as F

from cohortline.plans.modeling import fit_income_model, spread_rows


def rows_per_partition(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_no_task_of_the_clustering_holds_most_rows(spark):
    one_part = spark.range(10_000).coalesce(1)
    spread = spread_rows(one_part, rows_per_task=1_000)
    assert max(rows_per_partition(spread)) <= 1_000
    assert sorted(r.id for r in spread.collect()) == list(range(10_000))


def test_small_tables_keep_their_partitions(spark):
    two_parts = spark.range(0, 100, numPartitions=2)
    assert spread_rows(two_parts, rows_per_task=1_000) is two_parts


def test_income_medians_of_all_cell_levels_take_one_pass(spark):
    fields = "income double, employment string, edu string, gender string, age bigint, hrs_work double"
    workers = [(float(i), "employed", "college", "female", 40, 40.0) for i in (5, 1, 9, 7)]
    others = [(None, "employed", "college", "male", 40, 40.0), (2.0, None, None, None, 70, None), (2.0, None, None, None, 70, None)]
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(age):
        read.add(1)
        return age

    rows = spark.createDataFrame(workers + others, fields)
    model = fit_income_model(rows.withColumn("age", counted.asNondeterministic()("age")), min_rows=2)
    assert read.value == len(workers + others)
    medians = [{tuple(r)[-1] for r in level.select(f"_median_{i}").collect()} for i, level in enumerate(model.levels)]
    # Of an even number of incomes the lower middle one counts.
    assert medians == [{5.0, 2.0}] * 5 + [{2.0}]
