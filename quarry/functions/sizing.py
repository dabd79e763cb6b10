"""Broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count is one action on an already small, aggregated table; above the
    bound the plain DataFrame is returned and Spark shuffles both sides instead.
    """
    n = df.count()
    return (F.broadcast(df) if n <= max_rows else df), n
