"""Yes/no answers as booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yes_no_flag(col: Column, false_text: str = "no") -> Column:
    """False exactly when the raw text is ``false_text``; anything else is true.

    A missing answer, ``'No'`` and ``' no'`` all give true, as the survey's
    load has always done; the result is never null.
    """
    return ~col.eqNullSafe(false_text)


def strict_yes_no_flag(col: Column, true_text: str = "yes", false_text: str = "no") -> Column:
    """True for ``true_text``, false for ``false_text``, null for anything else.

    For analyses that must not count an unclear answer as yes.
    """
    return F.when(col == true_text, True).when(col == false_text, False)
