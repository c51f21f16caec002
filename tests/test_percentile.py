"""The histogram percent rank equals Spark's window percent rank."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortline.operators.enrich import percent_rank_by_histogram, percent_rank_window

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from(["x", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=6).map(float)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_histogram_equals_window(spark, data):
    df = spark.createDataFrame(data, "g string, e string, h double")
    exact = percent_rank_window(df, ["g", "e"], "h", "p", places=None)
    hist = percent_rank_by_histogram(df, ["g", "e"], "h", "p", places=None, max_broadcast_rows=5)
    a = sorted(map(repr, exact.collect()))
    b = sorted(map(repr, hist.select("g", "e", "h", "p").collect()))
    assert a == b
    for r in hist.collect():
        assert 0.0 <= r.p <= 1.0


@settings(max_examples=10, deadline=None)
@given(rows)
def test_sketch_rank_is_close_monotone_and_tie_consistent(spark, data):
    from cohortline.operators.enrich import percent_rank_by_sketch

    df = spark.createDataFrame(data, "g string, e string, h double")
    exact = {(r.g, r.e, r.h): r.p for r in percent_rank_window(df, ["g", "e"], "h", "p", places=None).collect()}
    approx = percent_rank_by_sketch(df, ["g", "e"], "h", "p").collect()
    seen = {}
    for r in approx:
        assert abs(r.p - exact[(r.g, r.e, r.h)]) <= 0.02
        assert seen.setdefault((r.g, r.e, r.h), r.p) == r.p
    for (g, e, h), p in seen.items():
        for (g2, e2, h2), p2 in seen.items():
            if (g, e) == (g2, e2) and h is not None and h2 is not None and h < h2:
                assert p <= p2
