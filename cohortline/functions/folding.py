"""The form in which spellings of one category value agree."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text: Column) -> Column:
    """The text without surrounding white space, in lower case (Unicode rules)."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
