"""Parsing of id-list text: comma-separated member ids and JSON-style integer lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import split_clean

# A JSON array of integers: optional white space, JSON integer literals, commas.
_JSON_WS = r"[ \t\n\r]*"
_JSON_INT = r"-?(0|[1-9][0-9]*)"
INT_LIST_PATTERN = rf"^{_JSON_WS}\[{_JSON_WS}({_JSON_INT}{_JSON_WS}(,{_JSON_WS}{_JSON_INT}{_JSON_WS})*)?\]{_JSON_WS}$"


def parse_int_list(col: Column | str) -> Column:
    """``array<int>`` of a JSON integer list, in order with repeats; anything else gives ``[]``.

    Null, a bare number, a parenthesised tuple, a trailing comma, a quoted or
    fractional element and an element outside the int range all give ``[]``.
    """
    c = F.col(col) if isinstance(col, str) else col
    inner = F.regexp_extract(c, r"(?s)\[(.*)\]", 1)
    values = F.transform(F.split(inner, ","), lambda x: F.trim(F.regexp_replace(x, r"[ \t\n\r]", "")).try_cast("int"))
    empty = F.array().cast("array<int>")
    well_formed = F.coalesce(c.rlike(INT_LIST_PATTERN), F.lit(False))
    return (
        F.when(~well_formed, empty)
        .when(F.regexp_replace(inner, r"[ \t\n\r]", "") == F.lit(""), empty)
        .when(F.forall(values, lambda x: x.isNotNull()), values)
        .otherwise(empty)
    )


def parse_member_ids(col: Column | str) -> Column:
    """``array<bigint>`` of the integer entries of a comma-separated id list.

    Entries are stripped; empty and non-integer entries are skipped; repeats stay.
    """
    entries = split_clean(col)
    ints = F.filter(entries, lambda x: x.rlike(r"^-?[0-9]+$"))
    return F.filter(F.transform(ints, lambda x: x.try_cast("bigint")), lambda x: x.isNotNull())
