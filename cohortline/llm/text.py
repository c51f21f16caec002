"""Small column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space between words: the space and the control characters tab to carriage return.
BLANKS = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words as bigint; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def packed(df: DataFrame, **helpers: Column) -> DataFrame:
    """``df`` as one struct column ``row`` beside the helper columns.

    Helper columns can then never clash with the caller's own columns;
    ``unpacked`` restores the original ones.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), *[c.alias(n) for n, c in helpers.items()])


def unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the ``row`` struct made by ``packed``, under their own names."""
    return df.select(*[F.col("row").getField(c).alias(c) for c in columns])
