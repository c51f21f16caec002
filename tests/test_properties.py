"""Properties of the load: idempotent deduplication, partition-independent results, repeatable refresh."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from survey_frames import raw_frame
from cohortline.operators.dedup import dedup_employed
from cohortline.plans.common import clean_rows, cleaned_rows, survey_rows
from cohortline.schema import CLEAN_COLUMNS

answers = st.tuples(
    st.sampled_from(["employed", "unemployed", None, "Employed", "NA"]),
    st.sampled_from(["0", "20", None, "NaN", " 40"]),
    st.sampled_from(["30", "35.0", "17"]),
    st.sampled_from(["a", "b", None]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(answers, min_size=1, max_size=30))
def test_dedup_is_idempotent(spark, rows):
    cleaned = cleaned_rows(raw_frame(spark, rows, ["employment", "hrs_work", "age", "race"]))
    compare = CLEAN_COLUMNS + ["interview_note"]
    once = dedup_employed(cleaned, compare)
    twice = dedup_employed(once, compare)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    employed = once.where(F.col("employment").eqNullSafe("employed"))
    assert employed.count() == employed.select(*compare).distinct().count()


def test_clean_rows_ignore_partitioning(spark, small_dir):
    raw = survey_rows(spark, small_dir)
    a = clean_rows(raw)
    b = clean_rows(raw.repartition(13, "received_at"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
