"""Cluster membership lines: one line of comma-separated member ids per cluster.

In the table form each row carries its ``cluster_id``; in the text form the
cluster id is the zero-based line number. Lines of the text form are numbered
without collecting the file: each file split's first row id and row count give
its line offset, computed from a table of one row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.idlists import parse_member_ids
from quarry.functions.sizing import broadcast_if_small
from quarry.functions.text import strip_space

MEMBER_LINE_SCHEMA = "cluster_id int, members string"


def member_rows(lines: DataFrame) -> DataFrame:
    """One ``(cluster_id, track_id)`` row per integer entry; repeats stay."""
    return lines.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.explode(parse_member_ids(F.col("members"))).alias("track_id"),
    )


def member_pairs(lines: DataFrame) -> DataFrame:
    """Distinct ``(cluster_id, track_id)`` pairs: an assignment."""
    return member_rows(lines).distinct()


def read_member_table(spark: SparkSession, path: str) -> DataFrame:
    """Member lines stored as a ``(cluster_id, members)`` table."""
    return spark.read.schema(MEMBER_LINE_SCHEMA).parquet(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, value)`` for every line of the text files at ``path``, files in name order.

    Within a task, ``monotonically_increasing_id`` counts rows consecutively, so a
    line's position in its file split is its id minus the split's first id. The
    per-split counts then give each split's offset.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = lines.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return lines.join(F.broadcast(offsets), ["_file", "_block"]).select(
        (F.col("_offset") + F.col("_id") - F.col("_first")).alias("line_no"), "value"
    )


def read_member_text(spark: SparkSession, path: str) -> DataFrame:
    """Member lines from text: ``cluster_id`` is the line number; blank lines hold no members."""
    return numbered_lines(spark, path).select(
        F.col("line_no").cast("int").alias("cluster_id"), F.col("value").alias("members")
    )


def read_member_text_pairs(spark: SparkSession, path: str) -> DataFrame:
    """``(cluster_id, track_id)`` rows of member-line text, read as comma-separated tokens.

    Records are split at commas rather than line ends, so no line is ever held
    whole however large its cluster. A token carries the line breaks that fall
    inside it; the cluster of a token's part is the number of line breaks before
    it in the file, a prefix sum taken within each file split and offset by the
    totals of the earlier splits (one small row per split).
    """
    tokens = spark.read.option("lineSep", ",").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    tokens = tokens.withColumn("_nl", F.length("value") - F.length(F.regexp_replace("value", "\n", "")))
    in_split = Window.partitionBy("_file", "_block").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    tokens = tokens.withColumn("_before", F.coalesce(F.sum("_nl").over(in_split), F.lit(0)))
    splits = tokens.groupBy("_file", "_block").agg(F.sum("_nl").alias("_total"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    parts = tokens.join(F.broadcast(offsets), ["_file", "_block"]).select(
        (F.col("_offset") + F.col("_before")).alias("_base"),
        F.posexplode(F.split("value", "\n")).alias("_i", "entry"),
    )
    entries = parts.select((F.col("_base") + F.col("_i")).cast("int").alias("cluster_id"), strip_space("entry").alias("entry"))
    return entries.where(F.col("entry").rlike(r"^-?[0-9]+$")).select(
        "cluster_id", F.col("entry").try_cast("bigint").alias("track_id")
    ).where(F.col("track_id").isNotNull())


def write_member_table(assignment: DataFrame, path: str, max_ids_per_row: int = 5000) -> None:
    """Write an assignment as ``(cluster_id, members)`` rows of at most about ``max_ids_per_row`` ids.

    Large clusters are spread over several rows by hashing ids into chunks, so no
    row, and no task, holds a whole cluster. This is the hand-off for large runs.
    """
    pairs = assignment.select(F.col("cluster_id").cast("int"), F.col("track_id").cast("bigint")).distinct()
    sizes, _ = broadcast_if_small(pairs.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_n")))
    chunked = pairs.join(sizes, "cluster_id").withColumn(
        "_chunk", F.pmod(F.xxhash64("track_id"), F.ceil(F.col("_n") / F.lit(int(max_ids_per_row)))).cast("int")
    )
    rows = chunked.groupBy("cluster_id", "_chunk").agg(
        F.array_join(F.array_sort(F.collect_list("track_id")), ",").alias("members")
    )
    rows.select("cluster_id", "members").write.mode("errorifexists").parquet(path)


def member_line_text(assignment: DataFrame) -> DataFrame:
    """One ``(cluster_id, members)`` row per non-empty cluster: distinct ids ascending, joined by commas."""
    return assignment.groupBy("cluster_id").agg(
        F.array_join(F.array_sort(F.collect_set(F.col("track_id").cast("bigint"))), ",").alias("members")
    )


def write_member_lines(assignment: DataFrame, path: str) -> list[int]:
    """Write one ordered text file with a line of member ids per cluster; returns the cluster id of each line.

    The text has no cluster ids: lines are numbered from 0 when read back.
    The format puts a whole cluster on one line, so a line is built in one task;
    for large hand-offs :func:`write_member_table` is the carrier.
    """
    (
        member_line_text(assignment)
        .repartition(1)
        .sortWithinPartitions("cluster_id")
        .select(F.col("members").alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
    return [r[0] for r in assignment.select("cluster_id").distinct().orderBy("cluster_id").collect()]
