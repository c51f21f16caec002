"""Single cleaning rules on made-up raw fields, including odd ones."""

from pyspark.sql import functions as F

from survey_frames import raw_frame
from cohortline.functions.missing import MISSING_TOKENS
from cohortline.operators import cleaning
from cohortline.plans.common import cleaned_rows


def test_every_missing_token_is_missing(spark):
    rows = [(t, "30") for t in MISSING_TOKENS] + [(None, "30")]
    typed = cleaning.standardize_types(raw_frame(spark, rows, ["employment", "age"]))
    assert typed.where(F.col("employment").isNotNull()).count() == 0


def test_numbers_and_non_numbers(spark):
    rows = [("40", "35.0"), (" 40", "35.9"), ("1e3", " 7"), ("-500", "1.5e1")]
    typed = cleaning.standardize_types(raw_frame(spark, rows, ["income", "age"])).collect()
    assert [(r.income, r.age) for r in typed] == [(40.0, 35), (40.0, 35), (1000.0, 7), (-500.0, 15)]
    bad = [("12,500", "30"), ("$40000", "30"), ("approx 30000", "30"), ("10", "unknown"), ("10", None), ("10", "NA")]
    violations = cleaning.type_rule_violations(raw_frame(spark, bad, ["income", "age"])).collect()
    assert sorted((r.line_no, r.rule, r.value) for r in violations) == [
        (1, "bad_income", "12,500"), (2, "bad_income", "$40000"), (3, "bad_income", "approx 30000"),
        (4, "bad_age", "unknown"), (5, "missing_age", None), (6, "missing_age", None),
    ]


def test_flags_only_exact_no_is_false(spark):
    rows = [(v, "30") for v in ["no", "No", " no", "yes", "y", "NA", None]]
    flags = cleaning.yes_no_flags(raw_frame(spark, rows, ["citizen", "age"])).orderBy("line_no").collect()
    assert [r.citizen for r in flags] == [False, True, True, True, True, True, True]


def test_reclassify_then_impute_order(spark):
    rows = [("unemployed", "5", None, "30"), ("Employed", "0", None, "30"), (None, "-1", None, "30"),
            ("employed", None, None, "30"), ("employed ", "NA", "12", "30")]
    out = cleaned_rows(raw_frame(spark, rows, ["employment", "hrs_work", "time_to_work", "age"]))
    got = [(r.employment, r.time_to_work) for r in out.orderBy("line_no").collect()]
    assert got == [("employed", 0.0), ("Employed", None), (None, None), ("employed", 0.0), ("employed ", 12.0)]


def test_zero_income_rule_is_separate(spark):
    rows = [("0", "30"), ("0.0", "30"), ("-5", "30"), (None, "30")]
    typed = cleaning.standardize_types(raw_frame(spark, rows, ["income", "age"]))
    assert [r.income for r in cleaning.zero_income_to_null(typed).orderBy("line_no").collect()] == [
        None, None, -5.0, None
    ]
    assert cleaned_rows(raw_frame(spark, rows, ["income", "age"])).where(F.col("income") == 0).count() == 2


def test_nan_becomes_null(spark):
    df = spark.createDataFrame(
        [(float("nan"), "NaN", 1.0, "nan")],
        "income double, employment string, hrs_work double, race string",
    )
    for c, t in [("age", "bigint"), ("gender", "string"), ("citizen", "boolean"), ("time_to_work", "double"),
                 ("lang", "string"), ("married", "boolean"), ("edu", "string"), ("disability", "boolean"),
                 ("birth_qrtr", "string")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    row = cleaning.nan_to_null(df).first()
    assert row.income is None and row.employment is None and row.race is None and row.hrs_work == 1.0
    assert len(row) == 13


def test_strict_flag_keeps_unclear_answers_unknown(spark):
    from cohortline.functions.flags import strict_yes_no_flag

    df = spark.createDataFrame([("yes",), ("no",), ("No",), (None,)], "v string")
    assert [r[0] for r in df.select(strict_yes_no_flag(F.col("v"))).collect()] == [True, False, None, None]
