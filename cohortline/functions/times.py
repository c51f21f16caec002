"""Times without a zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_literal(value: datetime) -> Column:
    """A ``timestamp_ntz`` with exactly the given clock time, whatever zones the session and the process are in."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
