"""BFR sufficient statistics and the distances built on them.

A summary is ``(cluster_id, n, sum, sumsq)``: the count and per-dimension sums
of members and of their squares. Centroid = sum / n; population variance =
sumsq / n - centroid^2, floored at 1e-10. Summaries add, so absorbing points
and merging clusters are sums, and members live in a separate DataFrame.

Summaries are model-sized (one row per cluster). Routing points against them
collects them (behind a bound on their number) into a NumPy kernel applied to
Arrow batches of points, so no join and no shuffle of the points is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.sizing import broadcast_if_small
from quarry.functions.vectors import VARIANCE_FLOOR, dim_aggs

_CELLS = 4_000_000  # of the work array that compares a chunk of points with all summaries
SUMMARY_SCHEMA = "cluster_id int, n bigint, sum array<double>, sumsq array<double>"


def summarize(assigned: DataFrame, dim: int, cluster_col: str = "cluster_id", vec_col: str = "features") -> DataFrame:
    """``(cluster_id, n, sum, sumsq)`` per cluster, with partial aggregation before the shuffle."""
    return assigned.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("n"),
        dim_aggs(vec_col, dim, F.sum).alias("sum"),
        dim_aggs(vec_col, dim, lambda x: F.sum(x * x)).alias("sumsq"),
    )


def vector_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """The vectors of an Arrow column that are not null, as the rows of a matrix; null components are NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def partition_summaries(assigned: DataFrame, dim: int, cluster_col: str = "cluster_id") -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(cluster_id, n, sum, sumsq)`` of each cluster in id order, collected to the driver.

    Each partition sends one row per cluster. Unlike :func:`summarize`, the plan does not grow with
    ``dim``, so passes that are repeated many times over few points start quickly.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            x = vector_matrix(batch.column(1), dim)
            ids, at = np.unique(batch.column(0).to_numpy(), return_inverse=True)
            part = np.zeros((len(ids), 1 + 2 * dim))
            np.add.at(part, at, np.hstack([np.ones((len(x), 1)), x, x * x]))
            for i, row in zip(ids.tolist(), part):
                totals[i] = totals[i] + row if i in totals else row
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int64()), pa.array([t.tolist() for t in totals.values()])], ["id", "totals"])

    totals: dict[int, np.ndarray] = {}
    for i, row in assigned.select(cluster_col, "features").mapInArrow(add, "id long, totals array<double>").collect():
        totals[i] = totals[i] + np.array(row) if i in totals else np.array(row)
    return [(i, int(t[0]), t[1 : dim + 1], t[dim + 1 :]) for i, t in sorted(totals.items())]


def add_summaries(summaries: DataFrame) -> DataFrame:
    """Add the rows of each ``cluster_id``: the summary of their union."""
    first = summaries.select("sum").first()
    dim = 0 if first is None else len(first[0])
    return summaries.groupBy("cluster_id").agg(
        F.sum("n").alias("n"),
        F.array(*[F.sum(F.col("sum")[i]) for i in range(dim)]).alias("sum"),
        F.array(*[F.sum(F.col("sumsq")[i]) for i in range(dim)]).alias("sumsq"),
    )


def absorb_points(summaries: DataFrame, assigned: DataFrame, dim: int) -> DataFrame:
    """Add newly assigned points to their summaries; untouched clusters carry over, new ones start."""
    return add_summaries(summaries.unionByName(summarize(assigned, dim).select(*summaries.columns)))


def merge_summaries(summaries: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel summaries along ``mapping(cluster_id, target)`` and add those sharing a target.

    Clusters missing from the mapping keep their id.
    """
    relabelled = summaries.join(F.broadcast(mapping), "cluster_id", "left").select(
        F.coalesce("target", "cluster_id").alias("cluster_id"), "n", "sum", "sumsq"
    )
    return add_summaries(relabelled)


def relabel_members(members: DataFrame, mapping: DataFrame) -> DataFrame:
    """Move member rows to their target cluster; members of unmapped clusters stay."""
    return members.join(F.broadcast(mapping), "cluster_id", "left").select(
        F.coalesce("target", "cluster_id").cast("int").alias("cluster_id"),
        *[c for c in members.columns if c != "cluster_id"],
    )


def split_by_cluster_size(assigned: DataFrame, max_small: int = 3) -> DataFrame:
    """Add ``cluster_size`` and ``small = cluster_size <= max_small`` to each member row.

    The sizes are one row per cluster, joined back by broadcast behind a size check,
    so a cluster holding most of the rows is never gathered in one task.
    """
    sizes, _ = broadcast_if_small(assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")))
    return assigned.join(sizes, "cluster_id").withColumn("small", F.col("cluster_size") <= F.lit(int(max_small)))


def with_centroid_variance(summaries: DataFrame) -> DataFrame:
    """Add ``centroid = sum / n`` and ``variance = max(sumsq / n - centroid^2, 1e-10)``."""
    n = F.col("n").cast("double")
    return summaries.withColumn("centroid", F.transform("sum", lambda s: s / n)).withColumn(
        "variance",
        F.zip_with(
            "sumsq", "centroid", lambda q, c: F.greatest(q / n - c * c, F.lit(VARIANCE_FLOOR))
        ),
    )


@dataclass(frozen=True)
class SummaryModel:
    """Summaries collected to the driver: ids, counts, sums, centroids and floored variances."""

    ids: np.ndarray
    n: np.ndarray
    sum: np.ndarray
    sumsq: np.ndarray

    @property
    def centroid(self) -> np.ndarray:
        return self.sum / self.n[:, None]

    @property
    def variance(self) -> np.ndarray:
        c = self.centroid
        return np.maximum(self.sumsq / self.n[:, None] - c * c, VARIANCE_FLOOR)

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def dim(self) -> int:
        return self.sum.shape[1] if self.sum.ndim == 2 else 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (int(i), int(n), [float(x) for x in s], [float(x) for x in q])
            for i, n, s, q in zip(self.ids, self.n, self.sum, self.sumsq)
        ]
        return spark.createDataFrame(rows, SUMMARY_SCHEMA)

    @staticmethod
    def empty(dim: int) -> "SummaryModel":
        return SummaryModel(np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros((0, dim)), np.zeros((0, dim)))


def collect_model(summaries: DataFrame, dim: int | None = None) -> SummaryModel:
    """Collect summaries ordered by id; one row per cluster reaches the driver."""
    rows = summaries.select("cluster_id", "n", "sum", "sumsq").orderBy("cluster_id").collect()
    if not rows:
        return SummaryModel.empty(dim or 0)
    return SummaryModel(
        np.array([r[0] for r in rows], dtype=np.int64),
        np.array([r[1] for r in rows], dtype=np.float64),
        np.array([r[2] for r in rows], dtype=np.float64),
        np.array([r[3] for r in rows], dtype=np.float64),
    )


def distance_limit(metric: str, alpha: float, dim: int) -> float:
    """``alpha * d`` for the variance metric, ``alpha * sqrt(d)`` for Mahalanobis."""
    return alpha * dim if metric == "variance" else alpha * float(np.sqrt(dim))


def _kernel(metric: str):
    """A self-contained NumPy distance kernel ``(m, d) x (k, d) -> (m, k)``.

    It is built inside this function so that it travels to the Python workers by
    value, together with the model arrays it closes over.
    """
    if metric not in ("variance", "mahalanobis", "euclidean"):
        raise ValueError(f"unknown metric {metric!r}")

    def distances(x, centre, var):
        diff = x[:, None, :] - centre[None, :, :]
        if metric == "variance":
            q = diff / var[None, :, :]
            return np.sqrt(np.einsum("mkd,mkd->mk", q, q))
        if metric == "mahalanobis":
            return np.sqrt(np.einsum("mkd,mkd->mk", diff * diff, 1.0 / var[None, :, :]))
        return np.sqrt(np.einsum("mkd,mkd->mk", diff, diff))

    return distances


def _element_cols(model: SummaryModel, vec_col: str):
    x = F.col(vec_col)
    return [x[i] for i in range(model.dim)]


def distance_array(model: SummaryModel, vec_col: str = "features", metric: str = "variance"):
    """``array<double>`` of a point's distances to every summary, in id order.

    The model is a few rows; each Arrow batch of points meets it in one NumPy
    broadcast, chunked so the work array stays small.
    """
    centre, var, k = model.centroid, model.variance, len(model)
    kernel, chunk = _kernel(metric), max(1, _CELLS // max(1, centre.size))

    @F.pandas_udf("array<double>")
    def dists(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])
        parts = [kernel(x[i : i + chunk], centre, var) for i in range(0, len(x), chunk)]
        mat = np.vstack(parts) if parts else np.zeros((0, k))
        return pd.Series(list(mat))

    return dists(*_element_cols(model, vec_col))


def nearest_struct(model: SummaryModel, vec_col: str = "features", metric: str = "variance"):
    """``struct(cluster_id int, distance double)`` of the nearest summary; ties to the smaller id."""
    return nearest_centre_struct(model.centroid, model.variance, model.ids, vec_col, metric)


def nearest_centre_struct(centre: np.ndarray, var: np.ndarray | None, ids: np.ndarray, vec_col: str = "features", metric: str = "euclidean"):
    """``struct(cluster_id int, distance double)`` of the nearest of fixed centres; ties to the first.

    Both are null for a null vector.
    """
    centre = np.asarray(centre, dtype=np.float64)
    var = np.ones_like(centre) if var is None else np.asarray(var, dtype=np.float64)
    ids = np.asarray(ids).astype(np.int32)
    kernel, chunk = _kernel(metric), max(1, _CELLS // max(1, centre.size))

    @F.arrow_udf("cluster_id int, distance double")
    def best(vectors: pa.Array) -> pa.Array:
        x, known = vector_matrix(vectors, centre.shape[1]), vectors.is_valid().to_numpy(zero_copy_only=False)
        near, least = np.zeros(len(x), np.int32), np.zeros(len(x))
        for i in range(0, len(x), chunk):
            d = kernel(x[i : i + chunk], centre, var)
            j = np.argmin(d, axis=1)
            near[i : i + chunk], least[i : i + chunk] = ids[j], d[np.arange(len(j)), j]
        found, distance = np.zeros(len(known), np.int32), np.full(len(known), np.nan)
        found[known], distance[known] = near, least
        return pa.StructArray.from_arrays([pa.array(found, mask=~known), pa.array(distance, from_pandas=True)], ["cluster_id", "distance"])

    return best(F.col(vec_col))


def point_distances(points: DataFrame, model: SummaryModel, metric: str = "variance", id_col: str = "track_id") -> DataFrame:
    """One row per point and summary: ``(id, cluster_id, distance)``."""
    ids = F.array(*[F.lit(int(i)) for i in model.ids])
    d = points.select(id_col, F.arrays_zip(ids.alias("cluster_id"), distance_array(model, "features", metric).alias("distance")).alias("_d"))
    e = d.select(id_col, F.explode("_d").alias("_d"))
    return e.select(id_col, F.col("_d.cluster_id").cast("int").alias("cluster_id"), F.col("_d.distance").alias("distance"))


def nearest(points: DataFrame, model: SummaryModel, metric: str = "variance", limit: float | None = None, vec_col: str = "features") -> DataFrame:
    """Add ``nearest_id`` and ``nearest_distance``; ``assigned_id`` is ``nearest_id`` when
    the distance is strictly below ``limit`` (always when ``limit`` is None), else null.

    Ties go to the smaller cluster id. With no summaries every column is null.
    """
    if len(model) == 0:
        return (
            points.withColumn("nearest_id", F.lit(None).cast("int"))
            .withColumn("nearest_distance", F.lit(None).cast("double"))
            .withColumn("assigned_id", F.lit(None).cast("int"))
        )
    out = points.withColumn("_best", nearest_struct(model, vec_col, metric)).withColumn(
        "nearest_id", F.col("_best.cluster_id")
    ).withColumn("nearest_distance", F.col("_best.distance"))
    cond = F.lit(True) if limit is None else F.col("nearest_distance") < F.lit(float(limit))
    return out.withColumn("assigned_id", F.when(cond, F.col("nearest_id"))).drop("_best")


def centroid_pair_distances(summaries: DataFrame, alpha: float = 1.96, dim: int | None = None) -> DataFrame:
    """``(cluster_a, cluster_b, distance, mergeable)`` for every pair ``a < b`` of summaries.

    distance = sqrt(sum(((ca - cb) / w)^2)) with w the mean of the two floored
    variances; mergeable when below ``alpha * d``. Summaries are model-sized, so
    the pairs are formed against a broadcast copy.
    """
    s = with_centroid_variance(summaries).select("cluster_id", "centroid", "variance")
    a = s.select(F.col("cluster_id").alias("cluster_a"), F.col("centroid").alias("ca"), F.col("variance").alias("va"))
    b = s.select(F.col("cluster_id").alias("cluster_b"), F.col("centroid").alias("cb"), F.col("variance").alias("vb"))
    pairs = a.join(F.broadcast(b), F.col("cluster_a") < F.col("cluster_b"))
    w = F.zip_with("va", "vb", lambda p, q: (p + q) / F.lit(2.0))
    diff = F.zip_with("ca", "cb", lambda p, q: p - q)
    terms = F.zip_with(diff, w, lambda dd, ww: (dd / ww) * (dd / ww))
    dist = F.sqrt(F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t))
    d = F.size("ca") if dim is None else F.lit(dim)
    return pairs.select(
        "cluster_a", "cluster_b", dist.alias("distance"), (dist < F.lit(alpha) * d).alias("mergeable")
    )


__all__ = [
    "summarize",
    "add_summaries",
    "absorb_points",
    "merge_summaries",
    "relabel_members",
    "split_by_cluster_size",
    "with_centroid_variance",
    "SummaryModel",
    "collect_model",
    "distance_limit",
    "point_distances",
    "nearest",
    "centroid_pair_distances",
]
