"""Commute and employment stress scores.

Both scores are plain column expressions, so they run inside whole-stage code
generation; ``register_score_functions`` exposes the same formulas to SQL as
SQL functions, again without a Python worker.

With ``cap(x) = least(x / 60, 1)``:

* commute stress = ``(cap(time_to_work)^2 * 50) * (cap(hrs_work) * 0.5) * m``,
  ``m`` = 1.5 for seniors, else 1; at most 37.5.
* employment stress = ``(cap(hrs_work) * 40 + tier) * m``, ``m`` = 1.3 for
  seniors, else 1; ``tier`` is 40 for income <= 0, 30 under 20,000, 20 under
  50,000, 10 under 100,000, otherwise 5; at most 104.

A null measure gives a null score. A null age group counts as not senior.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Income tiers of the employment score: (exclusive upper bound, points); the
# first tier is inclusive (income <= 0).
INCOME_TIERS = [(20000, 30.0), (50000, 20.0), (100000, 10.0)]
NON_POSITIVE_INCOME_POINTS = 40.0
TOP_TIER_POINTS = 5.0
COMMUTE_SENIOR_FACTOR = 1.5
EMPLOYMENT_SENIOR_FACTOR = 1.3


def _cap(col: Column) -> Column:
    return F.least(col / F.lit(60.0), F.lit(1.0))


def _senior_factor(age_group: Column, factor: float) -> Column:
    return F.when(age_group.eqNullSafe("senior"), F.lit(factor)).otherwise(F.lit(1.0))


def commute_stress(time_to_work: Column, hrs_work: Column, age_group: Column) -> Column:
    score = (
        (F.pow(_cap(time_to_work), 2) * F.lit(50.0))
        * (_cap(hrs_work) * F.lit(0.5))
        * _senior_factor(age_group, COMMUTE_SENIOR_FACTOR)
    )
    return F.when(time_to_work.isNotNull() & hrs_work.isNotNull(), score)


def employment_stress(income: Column, hrs_work: Column, age_group: Column) -> Column:
    tier = F.when(income <= 0, F.lit(NON_POSITIVE_INCOME_POINTS))
    for bound, points in INCOME_TIERS:
        tier = tier.when(income < bound, F.lit(points))
    tier = tier.otherwise(F.lit(TOP_TIER_POINTS))
    score = (_cap(hrs_work) * F.lit(40.0) + tier) * _senior_factor(age_group, EMPLOYMENT_SENIOR_FACTOR)
    return F.when(income.isNotNull() & hrs_work.isNotNull(), score)


def _sql_cap(name: str) -> str:
    return f"least({name} / 60.0D, 1.0D)"


COMMUTE_STRESS_SQL_BODY = (
    "CASE WHEN time_to_work IS NULL OR hrs_work IS NULL THEN CAST(NULL AS DOUBLE) ELSE "
    f"(pow({_sql_cap('time_to_work')}, 2) * 50.0D) * ({_sql_cap('hrs_work')} * 0.5D) * "
    f"(CASE WHEN age_group <=> 'senior' THEN {COMMUTE_SENIOR_FACTOR}D ELSE 1.0D END) END"
)


def _employment_tier_sql() -> str:
    parts = [f"WHEN income <= 0 THEN {NON_POSITIVE_INCOME_POINTS}D"]
    parts += [f"WHEN income < {bound} THEN {points}D" for bound, points in INCOME_TIERS]
    return "CASE " + " ".join(parts) + f" ELSE {TOP_TIER_POINTS}D END"


EMPLOYMENT_STRESS_SQL_BODY = (
    "CASE WHEN income IS NULL OR hrs_work IS NULL THEN CAST(NULL AS DOUBLE) ELSE "
    f"({_sql_cap('hrs_work')} * 40.0D + {_employment_tier_sql()}) * "
    f"(CASE WHEN age_group <=> 'senior' THEN {EMPLOYMENT_SENIOR_FACTOR}D ELSE 1.0D END) END"
)


def register_score_functions(spark: SparkSession) -> None:
    """Register ``commute_stress_score`` and ``employment_stress_score`` for SQL.

    They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), which
    Catalyst inlines into the calling plan, so no Python worker is involved.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION commute_stress_score("
        "time_to_work DOUBLE, hrs_work DOUBLE, age_group STRING) RETURNS DOUBLE "
        f"RETURN {COMMUTE_STRESS_SQL_BODY}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION employment_stress_score("
        "income DOUBLE, hrs_work DOUBLE, age_group STRING) RETURNS DOUBLE "
        f"RETURN {EMPLOYMENT_STRESS_SQL_BODY}"
    )
