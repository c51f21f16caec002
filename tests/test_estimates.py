"""Approximate reports against exact brute-force counts, and the learned jobs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortline.operators import profiling
from cohortline.operators.enrich import percent_rank_window, population_enriched
from cohortline.operators.marts import paid_workers
from cohortline.plans import enrichment, modeling
from cohortline.plans.common import clean_table, survey_rows
from cohortline.schema import COHORT, RAW_ANSWER_COLUMNS


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return clean_table(spark, small_dir).cache()


def test_distinct_profiles_within_five_percent(spark, small_dir):
    raw = survey_rows(spark, small_dir)
    est = {r.source_file: (r.raw_rows, r.distinct_profiles)
           for r in profiling.approx_distinct_profiles(raw, "source_file", RAW_ANSWER_COLUMNS).collect()}
    exact = {r.source_file: r.n for r in raw.select("source_file", *RAW_ANSWER_COLUMNS).distinct()
             .groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}
    for f, n in exact.items():
        rows, guess = est[f]
        assert guess <= rows and abs(guess - n) <= 0.05 * n


def test_null_and_position_do_not_collide(spark):
    df = spark.createDataFrame([("f", "a", None), ("f", None, "a"), ("f", "a", None)], "k string, x string, y string")
    (row,) = profiling.approx_distinct_profiles(df, "k", ["x", "y"]).collect()
    assert row.distinct_profiles == 2


def test_income_quantiles_within_rank_bounds(spark, clean):
    workers = paid_workers(population_enriched(clean))
    est = profiling.approx_quantiles(workers, COHORT, "income", [0.5, 0.9], ["median", "p90"]).collect()
    incomes = {}
    for r in workers.select(*COHORT, "income").collect():
        incomes.setdefault(tuple(r[:4]), []).append(r.income)
    for r in est:
        values = sorted(incomes[tuple(r[:4])])
        n = len(values)
        assert r._n == n
        for q, answer in [(0.5, r.median), (0.9, r.p90)]:
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == answer]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_approx_percentile_close_and_monotone(spark, small_dir, clean):
    approx = enrichment.approx_hrs_work_percentile(spark, small_dir)
    exact = percent_rank_window(clean, ["gender", "employment"], "hrs_work", "exact", places=None)
    keys = ["gender", "employment", "hrs_work"]
    a = approx.select(*keys, "hrs_work_percentile").distinct()
    e = exact.select(*keys, "exact").distinct()
    joined = a.join(e, [a[k].eqNullSafe(e[k]) for k in keys]).select(a["hrs_work_percentile"], e["exact"])
    assert joined.where(F.abs(F.col("hrs_work_percentile") - F.col("exact")) > 0.02).count() == 0
    assert approx.count() == clean.count()


def test_segments_are_nearest_centroids(spark, clean):
    segmented, model = modeling.assign_segments(clean, k=4)
    scaled = model.transform(clean.withColumn("_age_d", F.col("age").cast("double")))
    centers = np.array(model.stages[-1].clusterCenters())
    for r in scaled.select("_features", "segment").limit(500).collect():
        d = ((centers - r._features.toArray()) ** 2).sum(axis=1)
        assert d[r.segment] <= d.min() + 1e-9
    assert segmented.count() == clean.count()
    assert {r.segment for r in segmented.select("segment").distinct().collect()} <= set(range(4))


def test_income_model_beats_the_mean_on_held_out_rows(spark, clean):
    known = clean.where(F.col("income").isNotNull())
    train, test = known.randomSplit([0.8, 0.2], seed=5)
    model = modeling.fit_income_model(train)
    scored = modeling.predict_income(model, test)
    # Incomes are heavy-tailed; judge by absolute error, against the best
    # constant under that error, the median of the training incomes.
    median = train.agg(F.median("income")).first()[0]
    errors = scored.agg(
        F.avg(F.abs(F.col("_predicted") - F.col("income"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("income"))).alias("constant"),
    ).first()
    assert errors.model < 0.95 * errors.constant
    filled = modeling.impute_income(clean, model)
    assert filled.where(F.col("income").isNull()).count() == 0
    assert filled.where("income_imputed").count() == clean.where(F.col("income").isNull()).count()


def test_segment_profile_covers_every_respondent(spark, small_dir, clean):
    profile = modeling.segment_profile(spark, small_dir).collect()
    assert sum(r.respondents for r in profile) == clean.count()
    assert len(profile) <= 6


def test_imputed_mart_agrees_where_nothing_was_filled(spark, small_dir, clean):
    from cohortline.operators.marts import mart_income_avg

    imputed = {tuple(r[:4]): (r.average_income, r.imputed_workers)
               for r in modeling.imputed_income_mart(spark, small_dir).collect()}
    plain = {tuple(r[:4]): r.average_income
             for r in mart_income_avg(population_enriched(clean)).collect()}
    for cohort, (avg, filled) in imputed.items():
        if filled == 0:
            assert plain[cohort] == avg
    assert set(plain) <= set(imputed)
