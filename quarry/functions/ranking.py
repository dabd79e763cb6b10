"""Top-N per group.

``row_number`` over a window followed by a filter on the rank is planned by
Spark as a WindowGroupLimit on both sides of the shuffle, so each map task sends
at most ``n`` rows per group: a hot group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Rank rows within each group by ``order_cols`` from 1 and keep ranks 1..n.

    ``n=None`` keeps every row with its rank.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(int(n)))
    return ranked


def global_rank(df: DataFrame, order_cols: Sequence[Column], rank_col: str = "rank", group_col: str | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order_cols`` order without a single-partition window.

    The rows are range-sorted, checkpointed, and each sorted partition's first row
    id and row count (one small row per partition) give its offset. With
    ``group_col`` (which must lead the order) numbering restarts in each group.
    """
    sorted_df = checkpointed(
        df.orderBy(*order_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_pid", F.spark_partition_id())
    )
    parts = sorted_df.groupBy("_pid").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col, (F.col("_off") + F.col("_rid") - F.col("_first") + F.lit(1)).cast("long")
    )
    if group_col is not None:
        starts = ranked.groupBy(group_col).agg(F.min(rank_col).alias("_start"))
        ranked = ranked.join(F.broadcast(starts), group_col).withColumn(
            rank_col, F.col(rank_col) - F.col("_start") + F.lit(1)
        ).drop("_start")
    return ranked.drop("_rid", "_pid", "_first", "_n", "_off")
