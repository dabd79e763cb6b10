"""Cluster profiles: the most frequent tag titles among each cluster's members.

Members join their tag lists; each tag becomes a row titled from the
dimension (null when unknown); rows are counted per cluster and exact title, so
ids sharing a title pool and null is one group. The per-cluster top-N is a
window with a group limit, and each profile holds at most N entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ranking import top_n_per_group
from quarry.functions.sizing import broadcast_if_small


def attach_tags(assignment: DataFrame, tagged: DataFrame, id_col: str = "track_id", tags_col: str = "genre_ids") -> DataFrame:
    """Join members to their tag lists; members without a tagged row drop."""
    return assignment.join(tagged.select(id_col, tags_col), id_col, "inner")


def resolve_tags(
    tagged_members: DataFrame, dimension: DataFrame, tags_col: str = "genre_ids", key: str = "genre_id", title: str = "title"
) -> DataFrame:
    """One row per list element with its title; empty lists give no rows, unknown ids a null title."""
    exploded = tagged_members.select("cluster_id", "track_id", F.explode(tags_col).alias(key))
    dim, _ = broadcast_if_small(dimension.select(key, title))
    return exploded.join(dim, key, "left").select("cluster_id", "track_id", key, title)


def tag_counts(resolved: DataFrame, title: str = "title") -> DataFrame:
    """Rows per cluster and title."""
    return resolved.groupBy("cluster_id", title).agg(F.count(F.lit(1)).alias("count"))


def top_tags(counts: DataFrame, top_n: int = 10, title: str = "title") -> DataFrame:
    """The ``top_n`` largest counts per cluster, ties by title ascending, null last."""
    ranked = top_n_per_group(counts, ["cluster_id"], [F.col("count").desc(), F.col(title).asc_nulls_last()], top_n)
    return ranked.select("cluster_id", F.col("rank").cast("int"), title, "count")


def collect_profiles(ranked: DataFrame, title: str = "title") -> DataFrame:
    """One row per cluster with ``top_genres``: its ``(title, count)`` structs in rank order."""
    grouped = ranked.groupBy("cluster_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", title, "count"))).alias("_ranked")
    )
    return grouped.select(
        "cluster_id",
        F.transform("_ranked", lambda r: F.struct(r[title].alias("title"), r["count"].alias("count"))).alias("top_genres"),
    ).orderBy("cluster_id")


def profile_clusters(
    assignment: DataFrame, tagged: DataFrame, dimension: DataFrame, top_n: int = 10
) -> DataFrame:
    """Attach, resolve, count, rank and collect: the profile of every cluster."""
    resolved = resolve_tags(attach_tags(assignment, tagged), dimension)
    return collect_profiles(top_tags(tag_counts(resolved), top_n))
