"""Euclidean k-means: MLlib's k-means|| fit, then Lloyd steps to an exact fixed point.

MLlib stops on a centre-movement tolerance, so its labels can disagree slightly
with the means of the clusters they define. A few more Lloyd steps (assign to
the nearest centre, recompute means, one aggregation each) run until the means
stop moving, so every point's own cluster mean is at least as near as any other.
Centres are model-sized (k rows) and live on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.summaries import nearest_centre_struct, partition_summaries, vector_matrix

CLOSING_STEPS = 10  # at least so many are open after MLlib's fit and after a new start


def distinct_points(points: DataFrame, vec_col: str = "features") -> int:
    """Number of distinct vectors, counted by 64-bit hash."""
    return int(points.agg(F.count_distinct(F.xxhash64(vec_col))).first()[0])


def _means(labelled: DataFrame, dim: int) -> dict[int, np.ndarray]:
    return {i: total / n for i, n, total, _ in partition_summaries(labelled, dim)}


def label_nearest(points: DataFrame, centres: np.ndarray, ids: np.ndarray | None = None) -> DataFrame:
    """Add ``cluster_id``: the nearest centre (ties to the first)."""
    ids = np.arange(len(centres)) if ids is None else ids
    return points.withColumn("cluster_id", nearest_centre_struct(centres, None, ids, "features", "euclidean")["cluster_id"])


def _farthest(points: DataFrame, centres: np.ndarray) -> list[float]:
    """The point with the greatest distance to its nearest centre."""
    near = nearest_centre_struct(centres, None, np.arange(len(centres)), "features", "euclidean")
    return points.select("features", near["distance"].alias("distance")).orderBy(F.desc("distance"), "features").first()["features"]


def kmeans_fit(
    points: DataFrame, k: int, seed: int = 42, max_iter: int = 100, dim: int | None = None
) -> np.ndarray:
    """Centres of a converged k-means over ``points(features)``: ``min(k, distinct points)``, each with a point of its own.

    A centre that has lost all its points starts anew at the point farthest from its centre.
    """
    if dim is None:
        first = points.select(F.size("features")).first()
        dim = 0 if first is None else int(first[0])
    n_distinct = distinct_points(points)
    k_eff = min(int(k), n_distinct)
    if k_eff == 0:
        return np.zeros((0, dim))
    if k_eff == 1:
        return np.array([list(_means(points.withColumn("cluster_id", F.lit(0)), dim)[0])])
    # MLlib passes over its input once per iteration, so the vectors are cached for the fit.
    vec = points.select(array_to_vector("features").alias("v")).persist()
    model = KMeans(k=k_eff, seed=seed, maxIter=max_iter, featuresCol="v", solver="row").fit(vec)
    vec.unpersist()
    centres = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    extra = [centres[0]] * (k_eff - len(centres))  # MLlib may return fewer; these own no point yet
    centres = np.array([*centres, *extra])
    left = max(CLOSING_STEPS, max_iter - model.summary.numIter)  # both phases share the iterations
    while True:
        means = _means(label_nearest(points, centres), dim)
        empty = [j for j in range(k_eff) if j not in means]
        new = np.array([means.get(j, centres[j]) for j in range(k_eff)])
        if empty:
            new[empty[0]], left = _farthest(points, centres), max(left, CLOSING_STEPS + 1)
        elif left <= 0 or np.array_equal(new, centres):
            return centres
        centres, left = new, left - 1


def kmeans_assign(
    points: DataFrame, k: int, seed: int = 42, max_iter: int = 100, dim: int | None = None
) -> tuple[DataFrame, np.ndarray]:
    """Label each point with its k-means cluster, ids ``0..k'-1`` over the used labels only."""
    centres = kmeans_fit(points, k, seed, max_iter, dim)
    if len(centres) == 0:
        return points.withColumn("cluster_id", F.lit(None).cast("int")).limit(0), centres
    return label_nearest(points, centres), centres


def _labels(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre, and the squared distance to it less the row's own square."""
    d = (centres * centres).sum(axis=1) - 2.0 * (x @ centres.T)
    label = np.argmin(d, axis=1)
    return label, d[np.arange(len(x)), label]


def kmeans_of_matrix(x: np.ndarray, k: int, seed: int = 42, max_iter: int = 100) -> np.ndarray:
    """Labels ``0..k'-1`` of a seeded k-means over the rows of ``x``, with ``min(k, distinct rows)`` clusters."""
    rng = np.random.default_rng(seed)
    x = x - x.mean(axis=0)
    centres = x[rng.integers(len(x), size=1)]
    gap = ((x - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k and gap.any():  # far points are likelier to become the next centre
        centres = np.vstack([centres, x[rng.choice(len(x), p=gap / gap.sum())]])
        gap = np.minimum(gap, ((x - centres[-1]) ** 2).sum(axis=1))
    label, square = np.zeros(len(x), dtype=np.int64), (x * x).sum(axis=1)
    for _ in range(max_iter):
        label, near = _labels(x, centres)
        members = np.equal.outer(np.arange(len(centres)), label).astype(np.float64)
        n = members.sum(axis=1)
        new = np.where(n[:, None] > 0, members @ x / np.maximum(n, 1.0)[:, None], centres)
        if not n.all():  # a centre without points starts anew at the farthest point
            new[np.argmin(n)] = x[np.argmax(near + square)]
        if np.array_equal(new, centres):
            break
        centres = new
    return np.unique(label, return_inverse=True)[1]


def kmeans_in_one_task(points: DataFrame, k: int, seed: int = 42, max_iter: int = 100, dim: int = 0) -> DataFrame:
    """``points(track_id, features)`` with the ``cluster_id`` of a k-means that runs within one task.

    Only for sets whose size is bounded whatever the size of the input, such as what one
    batch leaves over: there, a Spark job per iteration takes far longer than the iteration.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := [b for b in batches if b.num_rows]:
            table = pa.Table.from_batches(found).combine_chunks()
            x = vector_matrix(table["features"].combine_chunks(), dim)
            order = np.lexsort((*x.T, table["track_id"].to_numpy()))  # the same labels in whatever order rows arrive
            labels = np.empty(len(x), dtype=np.int32)
            labels[order] = kmeans_of_matrix(x[order], k, seed, max_iter)
            yield from table.append_column("cluster_id", pa.array(labels)).to_batches()

    return points.select("track_id", "features").coalesce(1).mapInArrow(label, "track_id long, features array<double>, cluster_id int")
