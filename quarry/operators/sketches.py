"""Distinct counts per key with small memory: HyperLogLog++ sketches.

``approx_count_distinct`` keeps one fixed-size sketch per key, merged map-side
before the shuffle, so a hot key never gathers its distinct values in one task.
With a relative standard deviation of 1%, a 5% error is a five-sigma event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_RSD = 0.01


def approx_distinct_per_key(df: DataFrame, key: str, value: str, out: str = "estimate", rsd: float = DEFAULT_RSD) -> DataFrame:
    """``(key, estimate double)``: estimated distinct ``value`` count of every key present."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def approx_frequent(df: DataFrame, key: str, value: str, min_support: float, out: str = "support", rsd: float = DEFAULT_RSD) -> DataFrame:
    """Keys whose estimated distinct count reaches ``min_support``, in one pass.

    With estimates within a few percent, every key well above the threshold is
    kept and every key well below it is left out.
    """
    est = approx_distinct_per_key(df, key, value, out, rsd)
    return est.where(F.col(out) >= F.lit(float(min_support)))
