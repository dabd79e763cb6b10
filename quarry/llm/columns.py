"""Small helpers for adding derived columns and fixed-size text slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DERIVED = "__derived__"


def all_columns(df: DataFrame) -> list[Column]:
    """The columns of ``df`` by name, whatever characters the names have."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also when ``body`` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def with_fields(df: DataFrame, struct: Column, fields: Sequence[str]) -> DataFrame:
    """``df`` with the named fields of a struct expression as columns; columns of the same name are replaced.

    The expression runs once per row, whatever later filters say, if it is marked nondeterministic.
    """
    wide = df.withColumn(_DERIVED, struct)
    return wide.withColumns({f: F.col(_DERIVED)[f] for f in fields}).drop(_DERIVED)


def text_slices(texts: Iterable[str | None], max_chars: int = 1_000_000) -> Iterator[list[str]]:
    """Lists of whole texts with about ``max_chars`` characters each; null becomes the empty text."""
    out, size = [], 0
    for t in texts:
        t = t or ""
        if out and size + len(t) > max_chars:
            yield out
            out, size = [], 0
        out.append(t)
        size += len(t)
    if out:
        yield out
