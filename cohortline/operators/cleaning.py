"""Cleaning rules for raw survey rows.

Each rule is a ``DataFrame -> DataFrame`` function over a frame whose answer
columns still hold the delivered text. The rules compose with
``DataFrame.transform`` into one projection, so the whole chain runs as a
single code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.flags import yes_no_flag
from cohortline.functions.missing import is_missing, null_if_missing
from cohortline.functions.parsing import is_bad_number, parse_number, truncate_to_long
from cohortline.schema import (
    CLEAN_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    TEXT_CATEGORY_COLUMNS,
)

# Month ranges of a birth quarter and their codes.
BIRTH_QUARTERS = {
    "jan thru mar": "q1",
    "apr thru jun": "q2",
    "jul thru sep": "q3",
    "oct thru dec": "q4",
}

# Type rules a raw row must pass, in reporting order.
TYPE_RULES = ["missing_age", "bad_age", "bad_income", "bad_hrs_work", "bad_time_to_work"]


def type_rule_checks() -> list[tuple[str, Column, Column]]:
    """(rule, broken?, offending raw text) for every type rule, in ``TYPE_RULES`` order.

    The tests never yield null, so a row either breaks a rule or it does not.
    """
    age = F.col("age")
    checks = [
        ("missing_age", is_missing(age), F.lit(None).cast("string")),
        ("bad_age", truncate_to_long(parse_number(age)).isNull() & ~is_missing(age), age),
    ]
    for measure in MEASURE_COLUMNS:
        checks.append((f"bad_{measure}", is_bad_number(F.col(measure)), F.col(measure)))
    return checks


def passes_type_rules() -> Column:
    """True when a raw row breaks no type rule."""
    broken = None
    for _, test, _ in type_rule_checks():
        broken = test if broken is None else broken | test
    return ~broken


def broken_rules() -> Column:
    """The type rules a raw row breaks, as an array of (rule, offending raw text) structs.

    Joined from one array per rule, for which Spark generates code, unlike for a filter with a lambda.
    """
    none = F.array().cast("array<struct<rule:string,value:string>>")
    entries = [
        F.when(test, F.array(F.struct(F.lit(rule).alias("rule"), value.alias("value")))).otherwise(none)
        for rule, test, value in type_rule_checks()
    ]
    return F.when(passes_type_rules(), none).otherwise(F.concat(*entries))


def type_rule_violations(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per raw row and broken type rule: ``keep`` columns, rule, value.

    Built as a filtered array of (rule, value) structs exploded in place, so
    it is a narrow, map-only transformation.
    """
    keep = ["source_file", "line_no", "received_at"] if keep is None else keep
    return (
        raw.select(*keep, broken_rules().alias("_broken"))
        .where(F.size("_broken") > 0)
        .select(*keep, F.inline("_broken"))
    )


def standardize_types(df: DataFrame) -> DataFrame:
    """Measures as double, age as bigint (truncated), five categories as text.

    Missing tokens become null. Rows are expected to pass the type rules;
    anything unparseable also ends up null here.
    """
    cols = {m: parse_number(F.col(m)) for m in MEASURE_COLUMNS}
    cols["age"] = truncate_to_long(parse_number(F.col("age")))
    cols.update({c: null_if_missing(F.col(c)) for c in TEXT_CATEGORY_COLUMNS})
    return df.withColumns(cols)


def yes_no_flags(df: DataFrame) -> DataFrame:
    """Citizen, married and disability as booleans: only an exact ``'no'`` is false."""
    return df.withColumns({c: yes_no_flag(F.col(c)) for c in FLAG_COLUMNS})


def reclassify_employment(df: DataFrame) -> DataFrame:
    """Everyone with positive working hours is employed."""
    return df.withColumn(
        "employment", F.when(F.col("hrs_work") > 0, F.lit("employed")).otherwise(F.col("employment"))
    )


def recode_birth_quarter(df: DataFrame) -> DataFrame:
    """Exact month ranges become q1..q4; every other value becomes null."""
    mapping = F.create_map(*[F.lit(x) for pair in BIRTH_QUARTERS.items() for x in pair])
    return df.withColumn("birth_qrtr", F.try_element_at(mapping, F.col("birth_qrtr")))


def impute_commute(df: DataFrame) -> DataFrame:
    """A missing commute time becomes 0.0 for the employed only."""
    employed = F.col("employment").eqNullSafe("employed")
    return df.withColumn(
        "time_to_work",
        F.when(employed & F.col("time_to_work").isNull(), F.lit(0.0)).otherwise(F.col("time_to_work")),
    )


def zero_income_to_null(df: DataFrame) -> DataFrame:
    """An income of exactly zero becomes null. Not part of the standard chain."""
    return df.withColumn("income", F.when(F.col("income") != 0, F.col("income")))


def clean_chain(df: DataFrame) -> DataFrame:
    """The cleaning rules in their fixed order.

    Types and flags first, then reclassification, birth-quarter recoding and,
    last, commute imputation (which must see the reclassified employment).
    The free-text note, if present, only has its missing tokens nulled.
    Applying the chain twice is not the same as once: clean each row once.
    """
    out = (
        df.transform(standardize_types)
        .transform(yes_no_flags)
        .transform(reclassify_employment)
        .transform(recode_birth_quarter)
        .transform(impute_commute)
    )
    if "interview_note" in df.columns:
        out = out.withColumn("interview_note", null_if_missing(F.col("interview_note")))
    return out


def nan_to_null(df: DataFrame, nan_texts: tuple[str, ...] = ("NaN", "nan")) -> DataFrame:
    """NaN measures and the texts ``'NaN'``/``'nan'`` in categories become null.

    Keeps only the 13 survey columns. A not-a-number double is compared with
    ``isnan`` first because in Spark ``NaN > 0`` is true.
    """
    cols = {m: F.nanvl(F.col(m), F.lit(None).cast("double")) for m in MEASURE_COLUMNS}
    for c in TEXT_CATEGORY_COLUMNS + ["birth_qrtr"]:
        cols[c] = F.when(~F.col(c).isin(*nan_texts), F.col(c))
    return df.withColumns(cols).select(*CLEAN_COLUMNS)
