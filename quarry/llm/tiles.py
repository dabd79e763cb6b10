"""Comparing the rows of a key with each other when a key may hold very many rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_tiles(df: DataFrame, key: str, item: str, limit: int = 20_000, may_be_large: Column | None = None) -> DataFrame:
    """``df`` with a column ``tile`` instead of ``key``, arranged so that the rows of a tile lie together in one task.

    Any two rows of one ``key`` share a tile. A key of up to ``limit`` rows is one tile.
    A larger key is cut into parts by a hash of ``item`` and gets a tile for every two
    parts, so that its comparisons spread over tasks; its rows are repeated once per part.
    ``may_be_large`` can spare the search for large keys where it is known to be false.
    """
    large = df if may_be_large is None else df.where(may_be_large)
    hot = large.groupBy(key).agg(F.count(F.lit(1)).alias("__n__")).where(F.col("__n__") > limit)
    parts = hot.select(F.col(key).alias("__hot__"), F.ceil(F.col("__n__") / limit).cast("int").alias("__parts__"))
    own = F.pmod(F.xxhash64(item), F.col("__parts__")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("__parts__") - 1), lambda other: F.least(own, other) * F.col("__parts__") + F.greatest(own, other))
    tile = F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("int"))))
    spread = large.join(parts, F.col(key) == F.col("__hot__"), "left").withColumn("__tile__", tile)
    keyed = spread.withColumn("tile", F.xxhash64(key, "__tile__")).drop("__hot__", "__parts__", "__tile__")
    if may_be_large is not None:
        keyed = df.where(~may_be_large).withColumn("tile", F.xxhash64(key, F.lit(0))).union(keyed)
    return keyed.drop(key).repartition("tile").sortWithinPartitions("tile")


def grouped_tables(batches: Iterator[pa.RecordBatch], key: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows that never cut a run of equal ``key``; the last may be shorter."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        values = table[key].to_numpy()
        cut = int(np.flatnonzero(values != values[-1])[-1]) + 1 if values[0] != values[-1] else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        size = table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
