"""Banding a measure into named ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: under 16 child, under 18 adolescent, under 30 young adult,
# under 65 adult, otherwise senior.
AGE_BANDS = [(16, "child"), (18, "adolescent"), (30, "young_adult"), (65, "adult")]
AGE_TOP = "senior"

# Income bands: under 30,000 very low, under 50,000 low, under 100,000 mid,
# under 200,000 high, otherwise very high.
INCOME_BANDS = [(30000, "very low"), (50000, "low"), (100000, "mid"), (200000, "high")]
INCOME_TOP = "very high"


def band(col: Column, upper_bounds: Sequence[tuple[float, str]], top: str) -> Column:
    """Label of the first band whose exclusive upper bound exceeds the value.

    Values at or above the last bound get ``top``; null stays null.
    """
    expr = None
    for bound, label in upper_bounds:
        expr = F.when(col < bound, label) if expr is None else expr.when(col < bound, label)
    return expr.when(col.isNotNull(), top)


def age_group(age: Column) -> Column:
    return band(age, AGE_BANDS, AGE_TOP)


def income_category(income: Column) -> Column:
    return band(income, INCOME_BANDS, INCOME_TOP)


def paid_worker(employment: Column, hrs_work: Column, income: Column) -> Column:
    """Employed (exact text) with positive hours and positive income; never null."""
    return F.coalesce((employment == "employed") & (hrs_work > 0) & (income > 0), F.lit(False))
