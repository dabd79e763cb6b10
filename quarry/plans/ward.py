"""Ward clustering of small-subset tracks, its cuts for k = 8..16, and compactness per k.

``run_ward_k_selection_job`` is the end-to-end job: it builds the Ward tree
once, cuts it at every k in the range, scores every cluster and reports the
unweighted mean compactness per k, the data for choosing k. The approximate
sweep runs the same on weighted k-means micro-clusters of all tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import quality as Q
from quarry.operators import ward as W
from quarry.operators.kmeans import kmeans_assign
from quarry.plans.clusters import small_subset_vectors
from quarry.plans.tables import table_path
from quarry.session import checkpointed, scratch_path
from quarry.sources.features import read_feature_vectors, restrict_to

K_RANGE = list(range(8, 17))


def _tree(spark: SparkSession, points: DataFrame) -> tuple[DataFrame, DataFrame]:
    clusters = checkpointed(W.points_as_clusters(points))
    merges = checkpointed(W.ward_tree(spark, clusters))
    return clusters, merges


def ward_merge_costs(spark: SparkSession, base: str) -> DataFrame:
    """Every merge of the Ward tree of small-subset tracks: rank, cost and size formed."""
    points, _ = small_subset_vectors(spark, base)
    _, merges = _tree(spark, points)
    return merges.select("merge_rank", "cost", F.col("size").alias("merged_size"))


def ward_merge_tree(spark: SparkSession, base: str) -> DataFrame:
    """Every merge of the Ward tree of small-subset tracks with both its children, named by smallest track and size."""
    points, _ = small_subset_vectors(spark, base)
    _, merges = _tree(spark, points)
    return merges.selectExpr("merge_rank", "cost", "a_rep AS left_track_id", "a_size AS left_size", "b_rep AS right_track_id", "b_size AS right_size")


def ward_cluster_labels(spark: SparkSession, base: str, k: int = 11) -> DataFrame:
    """The Ward cut of small-subset tracks into ``k`` clusters (capped at the number of points)."""
    points, _ = small_subset_vectors(spark, base)
    clusters, merges = _tree(spark, points)
    n = clusters.count()
    labels = W.cut_labels(spark, clusters, merges, [min(k, n)])
    return labels.select(F.col("rep").alias("track_id"), "cluster_id")


def _sweep(spark: SparkSession, points: DataFrame, dim: int, ks: list[int]) -> DataFrame:
    clusters, merges = _tree(spark, points)
    labels = W.cut_labels(spark, clusters, merges, ks)
    assigned = labels.select("k", F.col("rep").alias("track_id"), "cluster_id").join(points, "track_id")
    return Q.cluster_metrics(assigned, dim, ["k", "cluster_id"])


def ward_cluster_quality(spark: SparkSession, base: str) -> DataFrame:
    """Size, radius, diameter and densities of every cluster of the cuts k = 8..16."""
    points, dim = small_subset_vectors(spark, base)
    return _sweep(spark, points, dim, K_RANGE).select(
        F.col("k").cast("int"), "cluster_id", "n_points", "radius", "diameter", "density_r", "density_d"
    )


def run_ward_k_selection_job(
    spark: SparkSession,
    features_path: str,
    tracks_path: str,
    ks: list[int] | None = None,
    side_table_path: str | None = None,
) -> DataFrame:
    """Ward sweep of small-subset tracks: mean compactness per k; per-cluster metrics as a side table."""
    vectors, dim = read_feature_vectors(spark, features_path)
    tracks = spark.read.schema("track_id bigint, subset string").parquet(tracks_path)
    points = restrict_to(vectors, tracks, F.col("subset") == F.lit("small"))
    metrics = _sweep(spark, points, dim, ks or K_RANGE)
    side = side_table_path or scratch_path(spark, "ward-cluster-metrics")
    metrics.write.mode("errorifexists").parquet(side)
    per_cluster = spark.read.parquet(side)
    return Q.quality_summary(per_cluster, ["k"]).select(
        F.col("k").cast("int"), "avg_radius", "avg_diameter", "avg_density_r", "avg_density_d"
    )


def ward_k_selection_job(spark: SparkSession, base: str) -> DataFrame:
    """The k-selection job over ``features`` and ``tracks``."""
    return run_ward_k_selection_job(spark, table_path(base, "features"), table_path(base, "tracks"))


def approx_ward_sweep(
    spark: SparkSession, base: str, micro_clusters: int = 200, seed: int = 42, ks: list[int] | None = None
) -> DataFrame:
    """Ward sweep over weighted k-means micro-clusters of all tracks: mean compactness per k.

    Each track takes the label of its micro-cluster's subtree; the metrics are
    computed on the tracks themselves.
    """
    vectors, dim = read_feature_vectors(spark, table_path(base, "features"))
    labelled, _ = kmeans_assign(vectors, micro_clusters, seed, 100, dim)
    labelled = checkpointed(labelled)
    micro = checkpointed(W.weighted_clusters(labelled, dim))
    merges = checkpointed(W.ward_tree(spark, micro))
    labels = W.cut_labels(spark, micro, merges, ks or K_RANGE)
    reps = labelled.groupBy("cluster_id").agg(F.min("track_id").alias("rep"))
    point_labels = labelled.join(F.broadcast(reps), "cluster_id").select("track_id", "features", "rep")
    assigned = point_labels.join(labels.withColumnRenamed("cluster_id", "cut"), "rep").select(
        "k", F.col("cut").alias("cluster_id"), "track_id", "features"
    )
    metrics = Q.cluster_metrics(assigned, dim, ["k", "cluster_id"])
    return Q.quality_summary(metrics, ["k"]).select(
        F.col("k").cast("int"), "avg_radius", "avg_diameter", "avg_density_r", "avg_density_d"
    )
