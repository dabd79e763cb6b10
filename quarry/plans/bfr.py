"""k-means and BFR clustering of every track's mean audio features, and what builds on it.

``run_bfr_job`` is the end-to-end clustering job: it clusters the ``features``
table, writes the member lines and the final summaries, and returns the
assignment. The profiling and quality jobs hand its output on.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import quality as Q
from quarry.operators import profile as T
from quarry.operators.batches import split_batches
from quarry.operators.bfr import BFR, DEFAULTS
from quarry.operators.kmeans import kmeans_assign
from quarry.plans.profiles import TRACK_TAG_SCHEMA, parsed_track_tags
from quarry.plans.tables import table_path
from quarry.session import checkpoint_root, checkpointed, scratch_path
from quarry.sources.attempts import complete_attempt, new_attempt
from quarry.sources.dimensions import read_genre_table
from quarry.sources.features import read_feature_vectors
from quarry.sources.members import read_member_text_pairs, write_member_lines, write_member_table


def kmeans_track_labels(spark: SparkSession, base: str, k: int = 11, seed: int = 42) -> DataFrame:
    """Euclidean k-means labels of every track's mean feature vector."""
    vectors, dim = read_feature_vectors(spark, table_path(base, "features"))
    labelled, _ = kmeans_assign(vectors, k, seed, 100, dim)
    return labelled.select("track_id", F.col("cluster_id").cast("int"))


def default_state_dir(spark: SparkSession, output_path: str) -> str:
    """A state folder under the checkpoint root, stable for a given output location."""
    key = hashlib.sha1(output_path.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/bfr-state-{key}"


def run_bfr_job(
    spark: SparkSession,
    features_path: str,
    output_path: str,
    k: int = 11,
    state_dir: str | None = None,
    **params,
) -> DataFrame:
    """Cluster every features row with BFR and return the assignment ``(track_id, cluster_id)``.

    The outputs lie in an attempt folder under ``output_path`` (see :func:`bfr_outputs`):
    ``member_lines`` (text), ``members`` (a Parquet member table with bounded rows),
    ``summaries`` and ``assignment`` (Parquet).

    The state of each finished batch is checkpointed under ``state_dir``. Running again
    with the same output location resumes after the last finished batch, writes the
    outputs anew if a stop left them incomplete, and else returns those that are there.
    """
    if bfr_outputs(spark, output_path) is None:
        vectors, dim = read_feature_vectors(spark, features_path)
        bfr = BFR(spark, state_dir or default_state_dir(spark, output_path), dim, k=k, **params)
        assignment, summaries = bfr.run(vectors)
        assignment = checkpointed(assignment)
        out = new_attempt(output_path)
        write_member_lines(assignment, f"{out}/member_lines")
        write_member_table(assignment, f"{out}/members")
        summaries.to_frame(spark).coalesce(1).write.parquet(f"{out}/summaries")
        assignment.write.parquet(f"{out}/assignment")
    return spark.read.parquet(f"{bfr_outputs(spark, output_path)}/assignment")


def bfr_outputs(spark: SparkSession, output_path: str) -> str | None:
    """The folder with the complete outputs of :func:`run_bfr_job`, or None."""
    return complete_attempt(spark, output_path, last="assignment")


def bfr_track_clustering_job(spark: SparkSession, base: str) -> DataFrame:
    """BFR clustering of ``features`` with the default parameters, written to a scratch location."""
    return run_bfr_job(spark, table_path(base, "features"), scratch_path(spark, "bfr"))


def bfr_seed_state(spark: SparkSession, base: str) -> DataFrame:
    """The seeded state of the first batch: one row per point with its tier (DS, CS or RS) and cluster."""
    vectors, dim = read_feature_vectors(spark, table_path(base, "features"))
    bfr = BFR(spark, scratch_path(spark, "bfr-seed"), dim)
    batched, _ = split_batches(vectors, DEFAULTS["batch_size"], DEFAULTS["seed"])
    state = bfr.initialize(batched.where(F.col("batch") == 0).select("track_id", "features"))
    members = spark.read.parquet(state.members_path)
    rs = bfr._read_rs(state).select("track_id", F.lit("RS").alias("tier"), F.lit(None).cast("int").alias("cluster_id"))
    return members.unionByName(rs)


def run_clustering_and_profiling_job(
    spark: SparkSession, features_path: str, tracks_path: str, genres_path: str, output_path: str, k: int = 11, top_n: int = 10
) -> DataFrame:
    """Cluster with BFR, hand the written member lines to profiling, and profile the new clusters."""
    run_bfr_job(spark, features_path, output_path, k)
    pairs = read_member_text_pairs(spark, f"{bfr_outputs(spark, output_path)}/member_lines").distinct()
    tracks = spark.read.schema(TRACK_TAG_SCHEMA).parquet(tracks_path)
    return T.profile_clusters(pairs, parsed_track_tags(tracks), read_genre_table(spark, genres_path), top_n)


def track_clustering_and_profiling_job(spark: SparkSession, base: str) -> DataFrame:
    """Genre profiles of the BFR clusters of every track."""
    return run_clustering_and_profiling_job(
        spark,
        table_path(base, "features"),
        table_path(base, "tracks"),
        table_path(base, "genres"),
        scratch_path(spark, "bfr-profile"),
    )


def run_cluster_quality_job(spark: SparkSession, features_path: str, output_path: str, k: int = 11) -> DataFrame:
    """Cluster with BFR and score each cluster."""
    assignment = run_bfr_job(spark, features_path, output_path, k)
    vectors, dim = read_feature_vectors(spark, features_path)
    return Q.cluster_metrics(assignment.join(vectors, "track_id"), dim)


def bfr_cluster_quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Size, radius, diameter and densities of every BFR cluster of ``features``."""
    return run_cluster_quality_job(spark, table_path(base, "features"), scratch_path(spark, "bfr-quality"))


def kmeans_cluster_quality(spark: SparkSession, base: str, k: int = 11, seed: int = 42) -> DataFrame:
    """Size, radius, diameter and densities of every k-means cluster of all tracks.

    The same quality measures that score Ward cuts and BFR clusters, applied to
    plain k-means, so the three clusterings can be compared cluster by cluster.
    """
    vectors, dim = read_feature_vectors(spark, table_path(base, "features"))
    labelled, _ = kmeans_assign(vectors, k, seed, 100, dim)
    return Q.cluster_metrics(checkpointed(labelled), dim).select(
        F.col("cluster_id").cast("int"), "n_points", "radius", "diameter", "density_r", "density_d"
    )
