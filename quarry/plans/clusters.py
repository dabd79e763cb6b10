"""Feature preparation and cluster metrics over ``features``, ``tracks`` and ``member_lines``.

``member_lines`` gives an assignment of tracks to clusters; the functions here
score it (centroids, radius, diameter, densities), summarise it for BFR
(N, SUM, SUMSQ), and measure or route every track against those summaries.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import quality as Q
from quarry.operators import summaries as S
from quarry.operators.summaries import split_by_cluster_size
from quarry.operators.batches import sample_points, split_batches
from quarry.operators.neighbours import nearest_points
from quarry.plans.tables import table_path
from quarry.sources.features import read_feature_vectors, read_mean_features, restrict_to
from quarry.sources.members import member_pairs, read_member_table

ALPHA = 1.96

# The mean-statistic feature columns in table order: audio descriptor groups and
# their number of coefficients.
FEATURE_GROUPS = [("chroma", 12), ("mfcc", 12), ("contrast", 7), ("tonnetz", 6), ("centroid", 1), ("rolloff", 1), ("zcr", 1), ("rms", 1)]
MEAN_COLUMNS = [f"{g}__mean__{i:02d}" for g, n in FEATURE_GROUPS for i in range(1, n + 1)]
DIM = len(MEAN_COLUMNS)


def _vec_sql() -> str:
    return "[" + ", ".join(f'"{c}"::DOUBLE' for c in MEAN_COLUMNS) + "]"


def _sum_terms(expr_of_i) -> str:
    return " + ".join(expr_of_i(i) for i in range(1, DIM + 1))


# DuckDB statements over the views features, tracks and member_lines.
CLUSTER_SQL_PREFIX = rf"""
WITH entries AS (
  SELECT cluster_id, regexp_replace(e, '^\s+|\s+$', '', 'g') AS e
  FROM (SELECT cluster_id, unnest(string_split(members, ',')) AS e FROM member_lines)),
pairs AS (
  SELECT DISTINCT cluster_id::INTEGER AS cluster_id, CAST(e AS BIGINT) AS track_id FROM entries
  WHERE regexp_full_match(e, '-?[0-9]+') AND TRY_CAST(e AS BIGINT) IS NOT NULL),
vecs AS (SELECT track_id, {_vec_sql()} AS x FROM features),
assigned AS (SELECT p.cluster_id, v.track_id, v.x FROM pairs p JOIN vecs v ON v.track_id = p.track_id),
summ AS (
  SELECT cluster_id, count(*)::BIGINT AS n,
         [{", ".join(f"sum(x[{i}])" for i in range(1, DIM + 1))}] AS s,
         [{", ".join(f"sum(x[{i}] * x[{i}])" for i in range(1, DIM + 1))}] AS q,
         [{", ".join(f"avg(x[{i}])" for i in range(1, DIM + 1))}] AS centroid,
         {" + ".join(f"var_pop(x[{i}])" for i in range(1, DIM + 1))} AS r2
  FROM assigned GROUP BY cluster_id),
model AS (
  SELECT cluster_id, n, s, q,
         list_transform(s, lambda v: v / n) AS c,
         list_transform(list_zip(s, q), lambda t: greatest(t[2] / n - (t[1] / n) * (t[1] / n), 1e-10)) AS var
  FROM summ),
metrics AS (
  SELECT cluster_id, n AS n_points, sqrt(r2) AS radius,
         CASE WHEN n > 1 THEN sqrt(2.0 * n / (n - 1.0) * r2) ELSE 0.0 END AS diameter,
         CASE WHEN r2 > 0 THEN n / r2 ELSE 0.0 END AS density_r,
         CASE WHEN n > 1 AND 2.0 * n / (n - 1.0) * r2 > 0 THEN n / (2.0 * n / (n - 1.0) * r2) ELSE 0.0 END AS density_d
  FROM summ),
vdist AS (
  SELECT v.track_id, m.cluster_id,
         sqrt({_sum_terms(lambda i: f"((v.x[{i}] - m.c[{i}]) / m.var[{i}]) * ((v.x[{i}] - m.c[{i}]) / m.var[{i}])")}) AS distance
  FROM vecs v, model m),
mdist AS (
  SELECT v.track_id, m.cluster_id,
         sqrt({_sum_terms(lambda i: f"(v.x[{i}] - m.c[{i}]) * (v.x[{i}] - m.c[{i}]) / m.var[{i}]")}) AS distance
  FROM vecs v, model m),
vbest AS (SELECT track_id, arg_min(cluster_id, (distance, cluster_id)) AS cluster_id, min(distance) AS distance
          FROM vdist GROUP BY track_id),
mbest AS (SELECT track_id, arg_min(cluster_id, (distance, cluster_id)) AS cluster_id, min(distance) AS distance
          FROM mdist GROUP BY track_id)
"""
MEAN_FEATURE_COLUMNS_SQL = "SELECT track_id, " + ", ".join(f'"{c}"::DOUBLE AS "{c}"' for c in MEAN_COLUMNS) + " FROM features"
TRACK_FEATURE_VECTORS_SQL = CLUSTER_SQL_PREFIX + "SELECT track_id, x AS features FROM vecs"
SMALL_SUBSET_TRACKS_SQL = CLUSTER_SQL_PREFIX + """
SELECT track_id, x AS features FROM vecs WHERE track_id IN (SELECT track_id FROM tracks WHERE subset = 'small')
"""
CLUSTER_CENTROIDS_SQL = CLUSTER_SQL_PREFIX + "SELECT cluster_id, n AS n_points, centroid FROM summ"
CLUSTER_RMS_RADIUS_SQL = CLUSTER_SQL_PREFIX + "SELECT cluster_id, n_points, radius FROM metrics"
CLUSTER_RMS_DIAMETER_SQL = CLUSTER_SQL_PREFIX + "SELECT cluster_id, n_points, diameter FROM metrics"
CLUSTER_DENSITIES_SQL = CLUSTER_SQL_PREFIX + "SELECT * FROM metrics"
ASSIGNMENT_QUALITY_SUMMARY_SQL = CLUSTER_SQL_PREFIX + """
SELECT count(*)::BIGINT AS n_clusters, avg(radius) AS avg_radius, avg(diameter) AS avg_diameter,
       avg(density_r) AS avg_density_r, avg(density_d) AS avg_density_d FROM metrics
"""
CLUSTER_SUMMARIES_SQL = CLUSTER_SQL_PREFIX + "SELECT cluster_id, n, s AS sum, q AS sumsq FROM summ"
POINT_CLUSTER_DISTANCES_SQL = CLUSTER_SQL_PREFIX + "SELECT track_id, cluster_id, distance FROM vdist"
POINT_CLUSTER_MAHALANOBIS_SQL = CLUSTER_SQL_PREFIX + f"""
SELECT track_id, cluster_id, distance, distance < {ALPHA} * sqrt({DIM}) AS within FROM mdist
"""
CENTROID_PAIR_DISTANCES_SQL = CLUSTER_SQL_PREFIX + f"""
SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, d AS distance, d < {ALPHA} * {DIM} AS mergeable FROM (
  SELECT a.cluster_id, b.cluster_id,
         sqrt({_sum_terms(lambda i: f"((a.c[{i}] - b.c[{i}]) / ((a.var[{i}] + b.var[{i}]) / 2.0)) * ((a.c[{i}] - b.c[{i}]) / ((a.var[{i}] + b.var[{i}]) / 2.0))")}) AS d
  FROM model a JOIN model b ON a.cluster_id < b.cluster_id) t(a_id, b_id, d)
  JOIN model a ON a.cluster_id = t.a_id JOIN model b ON b.cluster_id = t.b_id
"""
NEAREST_CLUSTER_WITHIN_LIMIT_SQL = CLUSTER_SQL_PREFIX + f"""
SELECT track_id, CASE WHEN distance < {ALPHA} * {DIM} THEN cluster_id END AS cluster_id, distance FROM vbest
"""
NEAREST_CLUSTER_MAHALANOBIS_SQL = CLUSTER_SQL_PREFIX + f"""
SELECT track_id, CASE WHEN distance < {ALPHA} * sqrt({DIM}) THEN cluster_id END AS cluster_id, distance FROM mbest
"""
MAHALANOBIS_OUTLIER_TRACKS_SQL = CLUSTER_SQL_PREFIX + f"""
SELECT track_id, cluster_id AS nearest_cluster_id, distance AS min_distance FROM mbest
WHERE distance >= {ALPHA} * sqrt({DIM})
"""
SMALL_CLUSTER_SPLIT_SQL = CLUSTER_SQL_PREFIX + """
SELECT a.cluster_id, a.track_id, s.n AS cluster_size, s.n <= 3 AS small
FROM assigned a JOIN summ s ON s.cluster_id = a.cluster_id
"""


def _vectors(spark: SparkSession, base: str) -> tuple[DataFrame, int]:
    return read_feature_vectors(spark, table_path(base, "features"))


def assigned_points(spark: SparkSession, base: str) -> tuple[DataFrame, int]:
    """``(cluster_id, track_id, features)`` for every member pair with a features row, and ``d``."""
    vectors, dim = _vectors(spark, base)
    pairs = member_pairs(read_member_table(spark, table_path(base, "member_lines")))
    return pairs.join(vectors, "track_id").select("cluster_id", "track_id", "features"), dim


def mean_feature_columns(spark: SparkSession, base: str) -> DataFrame:
    """``track_id`` and the mean-statistic feature columns as double."""
    return read_mean_features(spark, table_path(base, "features"))


def track_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """One vector of mean features per track."""
    return _vectors(spark, base)[0]


def small_subset_vectors(spark: SparkSession, base: str) -> tuple[DataFrame, int]:
    """Vectors of tracks whose catalogue subset is exactly ``small``, and ``d``."""
    vectors, dim = _vectors(spark, base)
    tracks = spark.read.schema("track_id bigint, subset string").parquet(table_path(base, "tracks"))
    return restrict_to(vectors, tracks, F.col("subset") == F.lit("small")), dim


def small_subset_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Vectors of small-subset tracks."""
    return small_subset_vectors(spark, base)[0]


def seeded_track_sample(spark: SparkSession, base: str, size: int = 8000, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of about ``size`` track vectors."""
    return sample_points(_vectors(spark, base)[0], size, seed)


def disjoint_track_batches(spark: SparkSession, base: str, batch_size: int = 8000, seed: int = 42) -> DataFrame:
    """Each track's batch among ``ceil(n / batch_size)`` disjoint seeded batches."""
    batched, _ = split_batches(_vectors(spark, base)[0], batch_size, seed)
    return batched.select("track_id", "batch")


def cluster_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Size and mean vector of each cluster."""
    assigned, dim = assigned_points(spark, base)
    return Q.cluster_moments(assigned, dim).select("cluster_id", "n_points", "centroid")


def _metrics(spark: SparkSession, base: str) -> DataFrame:
    assigned, dim = assigned_points(spark, base)
    return Q.cluster_metrics(assigned, dim)


def cluster_rms_radius(spark: SparkSession, base: str) -> DataFrame:
    """Root-mean-square radius of each cluster."""
    return _metrics(spark, base).select("cluster_id", "n_points", "radius")


def cluster_rms_diameter(spark: SparkSession, base: str) -> DataFrame:
    """Root-mean-square pairwise diameter of each cluster."""
    return _metrics(spark, base).select("cluster_id", "n_points", "diameter")


def cluster_densities(spark: SparkSession, base: str) -> DataFrame:
    """Size, radius, diameter and both densities of each cluster."""
    return _metrics(spark, base)


def assignment_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted means of the cluster metrics."""
    return Q.quality_summary(_metrics(spark, base))


def cluster_summaries(spark: SparkSession, base: str) -> DataFrame:
    """BFR summaries (n, sum, sumsq) of each cluster."""
    assigned, dim = assigned_points(spark, base)
    return S.summarize(assigned, dim).select(F.col("cluster_id").cast("int"), "n", "sum", "sumsq")


def _model(spark: SparkSession, base: str) -> tuple[S.SummaryModel, DataFrame, int]:
    assigned, dim = assigned_points(spark, base)
    model = S.collect_model(S.summarize(assigned, dim), dim=dim)
    return model, _vectors(spark, base)[0], dim


def point_cluster_distances(spark: SparkSession, base: str) -> DataFrame:
    """Variance-scaled distance of every track to every cluster summary."""
    model, vectors, _ = _model(spark, base)
    return S.point_distances(vectors, model, "variance")


def point_cluster_mahalanobis(spark: SparkSession, base: str, alpha: float = ALPHA) -> DataFrame:
    """Mahalanobis distance of every track to every summary, flagged when within the limit."""
    model, vectors, dim = _model(spark, base)
    d = S.point_distances(vectors, model, "mahalanobis")
    return d.withColumn("within", F.col("distance") < F.lit(alpha * math.sqrt(dim)))


def centroid_pair_distances(spark: SparkSession, base: str, alpha: float = ALPHA) -> DataFrame:
    """Variance-scaled centroid distance of every pair of clusters and whether they may merge."""
    assigned, dim = assigned_points(spark, base)
    return S.centroid_pair_distances(S.summarize(assigned, dim), alpha, dim).select(
        F.col("cluster_a").cast("int"), F.col("cluster_b").cast("int"), "distance", "mergeable"
    )


def _nearest(spark: SparkSession, base: str, metric: str, alpha: float) -> DataFrame:
    model, vectors, dim = _model(spark, base)
    return S.nearest(vectors, model, metric, S.distance_limit(metric, alpha, dim))


def nearest_cluster_within_limit(spark: SparkSession, base: str, alpha: float = ALPHA) -> DataFrame:
    """Nearest summary by variance distance, kept when below ``alpha * d``."""
    return _nearest(spark, base, "variance", alpha).select(
        "track_id", F.col("assigned_id").alias("cluster_id"), F.col("nearest_distance").alias("distance")
    )


def nearest_cluster_mahalanobis(spark: SparkSession, base: str, alpha: float = ALPHA) -> DataFrame:
    """Nearest summary by Mahalanobis distance, kept when below ``alpha * sqrt(d)``."""
    return _nearest(spark, base, "mahalanobis", alpha).select(
        "track_id", F.col("assigned_id").alias("cluster_id"), F.col("nearest_distance").alias("distance")
    )


def mahalanobis_outlier_tracks(spark: SparkSession, base: str, alpha: float = ALPHA) -> DataFrame:
    """Tracks outside the Mahalanobis limit of every cluster, with the nearest one."""
    near = _nearest(spark, base, "mahalanobis", alpha)
    return near.where(F.col("assigned_id").isNull()).select(
        "track_id", F.col("nearest_id").alias("nearest_cluster_id"), F.col("nearest_distance").alias("min_distance")
    )


def small_cluster_split(spark: SparkSession, base: str, max_small: int = 3) -> DataFrame:
    """Member rows flagged by whether their cluster has at most ``max_small`` members."""
    assigned, _ = assigned_points(spark, base)
    return split_by_cluster_size(assigned, max_small).select("cluster_id", "track_id", "cluster_size", "small")


SIMILAR_TRACKS_SQL = f"""
WITH v AS (SELECT track_id, {_vec_sql()} AS x FROM features),
pairs AS (SELECT a.track_id, b.track_id AS neighbour_id, list_distance(a.x, b.x) AS distance FROM v a JOIN v b ON a.track_id <> b.track_id),
ranked AS (SELECT track_id, (row_number() OVER (PARTITION BY track_id ORDER BY distance, neighbour_id))::INTEGER AS rank, neighbour_id, distance FROM pairs)
SELECT * FROM ranked WHERE rank <= 10
"""


def similar_tracks(spark: SparkSession, base: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` tracks whose mean features are nearest to those of each track."""
    return nearest_points(track_feature_vectors(spark, base), top_n)
