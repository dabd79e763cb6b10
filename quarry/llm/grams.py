"""Hashed byte trigrams of whole texts, and sums of their weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram_ids(texts: list[str], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of all texts as numbers below ``2 ** bits``, and how many each text has (one per byte)."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"  ".join([*raw, b""]), dtype=np.uint8).astype(np.uint32)
    keys = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    ids = (keys * np.uint32(2654435761)) >> np.uint32(32 - bits)
    sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
    inside = np.ones(len(ids), dtype=bool)  # no trigram starts in the two spaces between texts
    gaps = np.cumsum(sizes + 2)[:-1]
    inside[gaps - 2] = inside[gaps - 1] = False
    return ids[inside], sizes


def gram_counts(texts: list[str], bits: int) -> np.ndarray:
    """One row of trigram counts per text."""
    ids, sizes = gram_ids(texts, bits)
    rows = np.repeat(np.arange(len(texts)), sizes)
    return np.bincount(rows * 2**bits + ids, minlength=len(texts) * 2**bits).reshape(len(texts), -1).astype(np.float32)


def mean_weights(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean weight (one per column of ``weights``) of each text's trigrams, 0 without any; and their number."""
    ids, sizes = gram_ids(texts, int(len(weights)).bit_length() - 1)
    means = np.zeros((len(texts), weights.shape[1]))
    some = sizes > 0
    if some.any():
        starts = (np.cumsum(sizes) - sizes)[some]
        means[some] = np.add.reduceat(np.take(weights, ids, axis=0), starts, axis=0, dtype=np.float64) / sizes[some, None]
    return means, sizes


def sample_per_group(df: DataFrame, group: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each group, chosen by a hash of ``doc_id``: the same ones every time."""
    sizes = {r[0]: r[1] for r in df.groupBy(group).agg(F.count(F.lit(1))).collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    share = F.coalesce(*[F.when(F.col(group) == g, F.lit(int(min(1.0, rows / n) * 1_000_000))) for g, n in sizes.items()], F.lit(0))
    return df.where(draw < share)
