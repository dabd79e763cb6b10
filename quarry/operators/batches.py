"""Seeded sampling and disjoint batching of points by hashing their ids.

A hash of ``(seed, id)`` mapped to [0, 1) decides membership, so the result
depends only on the seed and the ids, not on how the input is partitioned, and
no shuffle is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)
_SAMPLE_STREAM = 0x5A17
_BATCH_STREAM = 0xBA7C


def unit_hash(id_col: Column, seed: int, stream: int) -> Column:
    """A uniform value in [0, 1) from the seed, a stream constant and the id."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), id_col)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def sample_points(points: DataFrame, size: int = 8000, seed: int = 42, id_col: str = "track_id") -> DataFrame:
    """Keep each row independently with probability ``min(1, size / n)``."""
    n = points.count()
    if n == 0:
        return points
    f = min(1.0, size / n)
    if f >= 1.0:
        return points
    return points.where(unit_hash(F.col(id_col), seed, _SAMPLE_STREAM) < F.lit(f))


def n_batches(n: int, batch_size: int) -> int:
    """``ceil(n / batch_size)``, at least 1."""
    return max(1, math.ceil(n / batch_size))


def assign_batches(points: DataFrame, n_batch: int, seed: int = 42, id_col: str = "track_id") -> DataFrame:
    """Add ``batch`` in ``0..n_batch-1``; every id lands in exactly one batch."""
    b = F.floor(unit_hash(F.col(id_col), seed, _BATCH_STREAM) * F.lit(n_batch)).cast("int")
    return points.withColumn("batch", F.least(b, F.lit(n_batch - 1)))


def split_batches(points: DataFrame, batch_size: int = 8000, seed: int = 42, id_col: str = "track_id") -> tuple[DataFrame, int]:
    """Disjoint seeded batches of about ``batch_size`` rows, and their number."""
    nb = n_batches(points.count(), batch_size)
    return assign_batches(points, nb, seed, id_col), nb
