"""Eleven hand-written respondents with expected values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from survey_frames import raw_frame
from cohortline.operators import enrich, marts, star
from cohortline.plans.common import clean_rows

HEADER = [
    "income", "employment", "hrs_work", "race", "age", "gender", "citizen", "time_to_work",
    "lang", "married", "edu", "disability", "birth_qrtr",
]
# CSV fields as delivered; None is an empty field.
GOLDEN = [
    ("60000", "employed", "40", "group_a", "35", "female", "yes", "30", "english", "no", "college", "no", "jan thru mar"),
    ("60000", "employed", "40", "group_a", "35", "female", "yes", "30", "english", "no", "college", "no", "jan thru mar"),
    ("60000", "unemployed", "40", "group_a", "35", "female", "yes", "30", "english", "no", "college", "no", "jan thru mar"),
    ("30000", "employed", "60", "group_a", "64", "female", "yes", "60", "english", "yes", "college", "no", "apr thru jun"),
    ("200000", "employed", "80", "group_b", "65", "male", "no", "90", "other", "yes", "graduate", "yes", "jul thru sep"),
    ("19999", None, "20", "group_b", "17", "male", None, None, "english", "No", "school", "no", "oct thru dec"),
    ("0", "employed", "10", "group_a", "18", "female", "yes", "15", "english", "no", "school", "no", "unknown"),
    (None, None, None, "group_a", "15", "male", "yes", None, "NA", "no", None, "no", "jan thru mar"),
    (None, None, None, "group_a", "15", "male", "yes", None, "NA", "no", None, "no", "jan thru mar"),
    ("50000", "employed", None, "group_b", "30", "female", "yes", None, "english", "no", "college", "no", "apr thru jun"),
    ("100000", "inactive", "0", None, "16", "male", "yes", None, "other", "no", "school", "no", "oct thru dec"),
]

# (income, age_group, paid_worker, income_category, hrs_work_percentile) per surviving row.
EXPECTED = {
    (60000.0, 35): ("adult", True, "mid", 0.67),
    (30000.0, 64): ("adult", True, "low", 1.0),
    (200000.0, 65): ("senior", True, "very high", 1.0),
    (19999.0, 17): ("adolescent", True, "very low", 0.0),
    (0.0, 18): ("young_adult", False, "very low", 0.33),
    (None, 15): ("child", False, None, 0.0),
    (50000.0, 30): ("adult", False, "mid", 0.0),
    (100000.0, 16): ("adolescent", False, "high", 0.0),
}


@pytest.fixture(scope="module")
def clean(spark):
    return clean_rows(raw_frame(spark, GOLDEN, HEADER)).cache()


@pytest.fixture(scope="module")
def enriched(clean):
    return enrich.population_enriched(clean).cache()


def test_rows_two_and_three_merge_into_row_one(clean):
    assert clean.count() == 9


def test_row_six_becomes_employed_with_zero_commute_and_true_flags(clean):
    row = clean.where(F.col("income") == 19999).first()
    assert row.employment == "employed"
    assert row.time_to_work == 0.0
    assert row.citizen is True and row.married is True


def test_null_employment_and_its_duplicate_survive(clean):
    rows = clean.where(F.col("age") == 15).collect()
    assert len(rows) == 2
    assert all(r.employment is None and r.lang is None for r in rows)


def test_birth_quarters(clean):
    quarters = {(r.income, r.age): r.birth_qrtr for r in clean.collect()}
    assert quarters[(60000.0, 35)] == "q1"
    assert quarters[(0.0, 18)] is None
    assert quarters[(19999.0, 17)] == "q4"


@pytest.mark.parametrize("method", ["histogram", "window"])
def test_enriched_columns(clean, method):
    rows = enrich.population_enriched(clean, percentile=method).collect()
    assert len(rows) == 9
    for r in rows:
        assert (r.age_group, r.paid_worker, r.income_category, r.hrs_work_percentile) == EXPECTED[(r.income, r.age)]


def test_cohort_marts(enriched):
    income = {tuple(r[:4]): r[4] for r in marts.mart_income_avg(enriched).collect()}
    hours = {tuple(r[:4]): r[4] for r in marts.mart_hrs_work_avg(enriched).collect()}
    commute = {tuple(r[:4]): r[4] for r in marts.mart_commute_stress_avg(enriched).collect()}
    employment = {tuple(r[:4]): r[4] for r in marts.mart_employment_stress_avg(enriched).collect()}
    a = ("female", "college", "group_a", "adult")
    b = ("male", "graduate", "group_b", "senior")
    c = ("male", "school", "group_b", "adolescent")
    assert (income[a], hours[a], commute[a], employment[a]) == (45000.0, 50.0, 14.58, 48.33)
    assert (income[b], hours[b], commute[b], employment[b]) == (200000.0, 80.0, 37.5, 58.5)
    assert (income[c], hours[c]) == (19999.0, 20.0)
    assert c not in commute and c not in employment


def test_children_share(enriched):
    share = {r.race: r.child_percentage for r in marts.mart_children_pct_by_race(enriched).collect()}
    assert share == {"group_a": 40.0, "group_b": 0.0, None: 0.0}


def test_dimension_sizes(clean):
    keys = star.dimension_keys(star.dimension_values(clean))
    sizes = {r.dimension: r["count"] for r in keys.groupBy("dimension").count().collect()}
    assert sizes == {"employment": 2, "race": 2, "gender": 2, "lang": 2, "education": 3, "birth_qrtr": 4}


def test_sorted_marts_follow_published_order(enriched):
    income = [r.average_income for r in marts.sort_mart(marts.mart_income_avg(enriched), "dmart_income_avg").collect()]
    assert income == sorted(income)
    hours = [r.average_hours for r in marts.sort_mart(marts.mart_hrs_work_avg(enriched), "dmart_hrs_work_avg").collect()]
    assert hours == sorted(hours, reverse=True)


def test_marts_listing_order(enriched):
    rows = marts.marts_listing(marts.cohort_marts(enriched)).collect()
    names = [r.mart for r in rows]
    assert names == sorted(names) and len(set(names)) == 5
    for name in set(names):
        metrics = [r.metric for r in rows if r.mart == name]
        expected = sorted(metrics) if name == "dmart_income_avg" else sorted(metrics, reverse=True)
        assert metrics == expected
    children = [r for r in rows if r.mart == "dmart_children_pct_by_race"]
    assert all(r.gender is None and r.edu is None and r.age_group is None for r in children)
