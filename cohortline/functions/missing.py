"""Missing-value tokens of CSV deliveries.

A delivered field counts as missing when it is null or exactly one of the
tokens below. Case and surrounding spaces count: ``'na'`` and ``' NA'`` are
answers, not missing values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The empty string and the 18 spellings that CSV readers conventionally treat
# as missing (the pandas default list).
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def is_token(col: Column) -> Column:
    """True when the text is exactly a missing token; null stays null."""
    return col.isin(MISSING_TOKENS)


def is_missing(col: Column) -> Column:
    """True when the field is null or a missing token; never null."""
    return F.coalesce(is_token(col), F.lit(True))


def null_if_missing(col: Column) -> Column:
    """The field's text, or null when it is missing."""
    return F.when(~is_token(col), col)
