"""Stable half-up rounding of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, half up, after first rounding to 9 decimals.

    Going through ``decimal(38,9)`` hides the last-bit noise of a double mean,
    so a value such as 0.145 rounds to 0.15 whatever the summation order was.
    Doubles from 1e20 on have no decimals and may not fit that type; they are
    returned as they are.
    """
    return F.when(F.abs(col) < 1e20, F.round(col.cast("decimal(38,9)"), places).cast("double")).otherwise(col)
