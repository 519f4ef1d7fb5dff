"""Mapping free-form yes/no answers to 1 / 0 / null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted spellings after trimming surrounding white space and lower-casing.
YES_WORDS = ["yes", "y", "1", "true", "t", "unionable"]
NO_WORDS = ["no", "n", "0", "false", "f", "non-unionable", "nonunionable", "non_unionable"]

# Surrounding white space: spaces, tabs, newlines (and CR / FF / VT).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column | str) -> Column:
    """Remove surrounding white space (``trim`` only removes spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def to01(col: Column | str) -> Column:
    """1 for a yes spelling, 0 for a no spelling, null for anything else.

    Case and surrounding white space never matter; other letters (full-width,
    accented) are compared as they are.
    """
    word = F.lower(strip_space(col))
    return (F.when(word.isin(YES_WORDS), F.lit(1))
            .when(word.isin(NO_WORDS), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def parse_number(col: Column | str) -> Column:
    """Text read as a decimal number; unparsable text, null and NaN give null."""
    c = F.col(col) if isinstance(col, str) else col
    x = c.try_cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def unmapped_share(df: DataFrame, cols: list[str]) -> dict[str, float]:
    """Share of rows of each column that the word map leaves null (one job)."""
    row = df.agg(*[F.avg(to01(c).isNull().cast("double")).alias(c) for c in cols]).first()
    return {c: (row[c] if row[c] is not None else 0.0) for c in cols}


def to01_with_fallback(col: str, unmapped: float) -> Column:
    """Word map, or the numeric reading when more than half stays unmapped.

    ``unmapped`` is the column-wide share from :func:`unmapped_share`; the
    decision is taken once per column over all rows, never per slice.
    """
    if unmapped > 0.5:
        return parse_number(col)
    return to01(col).cast("double")


def yes_no(col: Column | str) -> Column:
    """'Yes' for 1, 'No' otherwise (label and gold text of predictions)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == 1, F.lit("Yes")).otherwise(F.lit("No"))
