"""Feature vectors as ``array<double>`` and per-dimension expressions over them.

Vectors have a fixed dimension ``d`` known on the driver (the number of
feature columns). Per-dimension statistics are written as ``d`` ordinary
aggregate expressions rather than by exploding each vector into ``d`` rows, so
an aggregation stays one row per input row with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VARIANCE_FLOOR = 1e-10


def feature_columns(df: DataFrame, statistic: str = "mean", sep: str = "__", level: int = 1) -> list[str]:
    """Columns whose name, split at ``sep``, has ``statistic`` at ``level``, in table order."""
    out = []
    for name in df.columns:
        parts = name.split(sep)
        if len(parts) > level and parts[level] == statistic:
            out.append(name)
    return out


def pack_vectors(df: DataFrame, id_col: str, cols: Sequence[str], out_col: str = "features") -> DataFrame:
    """``(id, features array<double>)`` from feature columns, cast to double, unscaled."""
    return df.select(F.col(id_col), F.array(*[F.col(c).cast("double") for c in cols]).alias(out_col))


def tree_sum(terms: Sequence[Column]) -> Column:
    """Sum of columns as a balanced tree, keeping expression depth logarithmic."""
    terms = list(terms)
    if not terms:
        return F.lit(0.0)
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return terms[0]


def dim_aggs(col: str, dim: int, fn) -> Column:
    """``array(fn(col[0]), ..., fn(col[dim-1]))`` as one aggregate expression."""
    v = F.col(col)
    return F.array(*[fn(v[i]) for i in range(dim)])
