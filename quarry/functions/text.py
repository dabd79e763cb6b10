"""Text cleaning expressions, all built-in so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def split_clean(col: Column | str, sep: str = ",") -> Column:
    """Split at ``sep``, strip each entry and drop empty ones; null gives an empty array.

    Order and repeats are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(F.coalesce(c, F.lit("")), sep)
    return F.filter(F.transform(parts, lambda x: strip_space(x)), lambda x: x != F.lit(""))


def is_digits(col: Column | str) -> Column:
    """True when the value is a non-empty string of ASCII decimal digits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(r"^[0-9]+$"), F.lit(False))
