"""Stream jobs split into many micro-batches, stopped and restarted, equal the batch jobs."""

import pytest
from pyspark.sql import functions as F

from cohortline.operators.marts import mart_income_avg
from cohortline.operators.enrich import add_age_group, add_paid_worker
from cohortline.plans.common import survey_rows


@pytest.fixture(scope="module")
def landing(spark, small_dir, tmp_path_factory):
    """The raw rows spread over 12 files in a shuffled arrival order."""
    folder = str(tmp_path_factory.mktemp("landing")) + "/files"
    raw = survey_rows(spark, small_dir)
    raw.orderBy(F.xxhash64("source_file", "line_no", "received_at")).repartition(12).write.parquet(folder)
    return folder


def _drain(query):
    query.awaitTermination()


def test_profile_digest_separates_nulls_and_positions(spark):
    from cohortline.streaming.stream_ingest import profile_digest

    df = spark.createDataFrame(
        [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("a", "", 0.0)],
        "employment string, race string, income double",
    )
    digests = [r[0] for r in df.select(profile_digest(["employment", "race", "income"])).collect()]
    assert digests[0] == digests[2]
    assert len({digests[0], digests[1], digests[3]}) == 3
