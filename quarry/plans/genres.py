"""Sizes of the branches of the genre tree, over ``genres`` and ``tracks``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.idlists import parse_int_list
from quarry.functions.sizing import broadcast_if_small
from quarry.plans.profiles import PROFILE_SQL_PREFIX
from quarry.plans.tables import table_path
from quarry.session import checkpointed
from quarry.sources.dimensions import read_genre_table

# DuckDB statement over the views genres and tracks.
GENRE_TREE_SQL = PROFILE_SQL_PREFIX.replace("WITH", "WITH RECURSIVE", 1) + """,
branch AS (
  SELECT genre_id AS top, genre_id AS id FROM genres
  UNION SELECT b.top, g.genre_id FROM branch b JOIN genres g ON g.parent = b.id AND g.parent <> 0),
own AS (SELECT DISTINCT track_id, unnest(genre_ids) AS id FROM parsed_ok),
own_counts AS (SELECT id, count(*) AS n FROM own GROUP BY id),
heard AS (SELECT track_id, max(listens) AS listens FROM tracks GROUP BY track_id),
branch_tracks AS (SELECT DISTINCT top, track_id FROM branch JOIN own USING (id)),
sizes AS (SELECT top, count(*) AS n, sum(listens) AS listens FROM branch_tracks JOIN heard USING (track_id) GROUP BY top)
SELECT g.genre_id, g.title, coalesce(o.n, 0)::BIGINT AS own_tracks, coalesce(s.n, 0)::BIGINT AS branch_tracks,
       coalesce(s.listens, 0)::BIGINT AS branch_listens
FROM genres g LEFT JOIN own_counts o ON o.id = g.genre_id LEFT JOIN sizes s ON s.top = g.genre_id
"""


def genre_branches(genres: DataFrame) -> DataFrame:
    """``(top, genre_id)`` for each genre and every genre below it over any number of steps, itself included.

    Each round joins the known steps to themselves, so depth doubles; circles of parents end as soon
    as a round finds nothing new.
    """
    ids = genres.select("genre_id").distinct()
    below = genres.where("parent <> 0").select(F.col("parent").alias("top"), "genre_id").join(ids.toDF("top"), "top", "left_semi")
    known = checkpointed(ids.select(F.col("genre_id").alias("top"), "genre_id").union(below).distinct())
    size, before = known.count(), 0
    while size > before:
        further = known.toDF("top", "via").join(known.toDF("via", "genre_id"), "via").select("top", "genre_id")
        known = checkpointed(further.distinct())
        size, before = known.count(), size
    return known


def genre_tree(spark: SparkSession, base: str) -> DataFrame:
    """Tracks and listens of every genre with all its subgenres, each track counted once per branch."""
    genres = read_genre_table(spark, table_path(base, "genres"))
    tracks = spark.read.schema("track_id bigint, genres string, listens bigint").parquet(table_path(base, "tracks"))
    tagged = tracks.select("track_id", "listens", F.explode(F.array_distinct(parse_int_list("genres"))).alias("genre_id"))
    branches, _ = broadcast_if_small(genre_branches(genres))
    per_track = tagged.join(branches, "genre_id").groupBy("top", "track_id").agg(
        F.max("listens").alias("listens"), F.max((F.col("top") == F.col("genre_id")).cast("int")).alias("own")
    )
    sizes = per_track.groupBy(F.col("top").alias("genre_id")).agg(
        F.sum("own").alias("own_tracks"), F.count(F.lit(1)).alias("branch_tracks"), F.sum("listens").alias("branch_listens")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("own_tracks", "branch_tracks", "branch_listens")]
    return genres.join(sizes, "genre_id", "left").select("genre_id", "title", *counts)
