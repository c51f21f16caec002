"""Parsing numbers out of delivered text.

A number is plain decimal or exponent text with optional white space around
it: ``40``, `` 40``, ``40.0``, ``-500``, ``1e3``. Thousands separators,
currency signs, words and special values such as ``inf`` are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.functions.missing import is_missing

NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def looks_numeric(col: Column) -> Column:
    """True when the text spells a number; null for null input."""
    return col.rlike(NUMBER_PATTERN)


def parse_number(col: Column) -> Column:
    """The number a field spells, as double; null when missing or not a number.

    No missing token spells a number. Spark's string-to-double cast already
    ignores surrounding white space.
    """
    return F.when(looks_numeric(col), col.try_cast("double"))


def is_bad_number(col: Column) -> Column:
    """True when the field is present but does not spell a number; never null.

    Asks for the parsed number, which a job that also reads it works out only once.
    """
    return parse_number(col).isNull() & ~is_missing(col)


def truncate_to_long(col: Column) -> Column:
    """A parsed number truncated toward zero, as bigint (``35.9`` gives 35)."""
    return col.try_cast("bigint")
