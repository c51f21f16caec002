"""Corrected survey lines replace faulty ones, and readers switch to the new tables at once."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortline.plans import corrections
from cohortline.plans.common import clean_rows
from cohortline.sources.releases import Releases
from cohortline.sources.tables import Warehouse
from survey_frames import raw_frame

HEADER = ["income", "age", "employment", "hrs_work", "race"]
LINES = [
    ("1000", "40", "employed", "40", "white"),
    ("1000", "40", "employed", "40", "white"),
    ("-2000", "50", "employed", "20", "black"),
    ("3000", "x", "employed", "30", "black"),
    (None, "8", None, None, "asian"),
    (None, "8", None, None, "asian"),
]


def rows(df):
    return Counter(map(repr, df.collect()))


def changed(lines, **answers):
    """Lines with some answers changed, named like ``income_3`` for the income of the third."""
    lines = [dict(zip(HEADER, line)) for line in lines]
    for name, value in answers.items():
        column, number = name.rsplit("_", 1)
        lines[int(number) - 1][column] = value
    return [tuple(line[c] for c in HEADER) for line in lines]


@pytest.fixture(scope="module")
def releases(spark):
    found = Releases(spark, tempfile.mkdtemp(prefix="cohortline-releases-"))
    raw = raw_frame(spark, LINES, HEADER)
    corrections.release_survey(raw.union(raw.where("line_no = 6")), found)
    return found


def test_clean_table_equals_a_load_of_the_corrected_lines(spark, releases):
    # Line 1 leaves a respondent that line 2 still holds, 3 joins that one, 4 leaves quarantine, 5 is not employed.
    first = changed(LINES, income_1="1500", income_3="1000", age_3="40", hrs_work_3="40", race_3="white", age_4="33", age_5="9")
    # Lines 2 and 3 were the last to hold the respondent; 2 goes into quarantine. Line 6 had a copy.
    second = changed(first, age_2="unknown", race_3="asian", race_6="white")
    for lines, numbers in [(first, [1, 3, 4, 5]), (second, [2, 3, 6]), (second, [2, 3, 6])]:
        raw = raw_frame(spark, lines, HEADER)
        copied = raw.union(raw.where("line_no = 6")) if lines == first else raw
        sent = raw.where(F.col("line_no").isin(numbers))
        unknown = sent.withColumn("line_no", F.col("line_no") + 90)
        clean = corrections.apply_corrections(sent.union(unknown), releases)
        assert rows(clean) == rows(clean_rows(copied))
        assert releases.read("quarantine").count() == sum(not line[1].isdigit() for line in lines)
    assert releases.read("dmart_income_avg").where("race = 'white'").first().average_income == 1500.0


def test_a_stopped_run_leaves_the_former_tables(spark, releases, monkeypatch):
    before = {name: rows(releases.read(name)) for name in ["clean", "quarantine", "dmart_income_avg"]}

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(corrections, "publish_marts", stop)
    with pytest.raises(KeyboardInterrupt):
        corrections.apply_corrections(raw_frame(spark, LINES, HEADER), releases)
    assert {name: rows(releases.read(name)) for name in before} == before


def test_two_runs_cannot_publish_the_same_release(spark, releases, monkeypatch):
    monkeypatch.setattr(releases, "_latest", lambda: 0)
    with pytest.raises(RuntimeError, match="at the same time"):
        releases.publish({})


def test_an_unreadable_table_is_not_taken_for_a_missing_one(spark, scratch):
    warehouse = Warehouse(root=scratch)
    assert not warehouse.exists(spark, "registry")
    warehouse.write(spark.range(3), "registry")
    assert warehouse.exists(spark, "registry")
    spark.range(1).selectExpr("'no table' AS value").coalesce(1).write.text(f"{scratch}/broken")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        warehouse.exists(spark, "broken")
