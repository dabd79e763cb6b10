"""Assign rows to shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a number from the row's key and its own name, scaled
by the weight below it, and the lowest draw wins. A child's draw depends on nothing but
its own weight, so a change of weights moves rows only between the subtree that changed
and its siblings. A shard added in a region of its own therefore only receives rows.

Everything is built from column expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def balanced_tree(shards: int, shards_per_rack: int = 2, racks_per_region: int = 2) -> list[Shard]:
    """Shards ``0 .. shards - 1`` of equal weight, filled into racks and regions in order."""
    return [Shard(s // (shards_per_rack * racks_per_region), s // shards_per_rack, s) for s in range(shards)]


def add_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a new region: rows move only into that shard."""
    return [*tree, Shard(max(s.region for s in tree) + 1, max(s.rack for s in tree) + 1, max(s.shard for s in tree) + 1, weight)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``; the lowest of several wins in proportion to the weights."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.lit(float(weight))


def _choose(key: Column, level: str, weights: dict[int, float]) -> Column:
    draws = [F.struct(_draw(key, f"{level} {i}", w).alias("draw"), F.lit(i).alias("child")) for i, w in sorted(weights.items()) if w > 0]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["child"]


def _descend(key: Column, tree: Sequence[Shard], levels: Sequence[str]) -> Column:
    level, rest = levels[0], levels[1:]
    children: dict[int, list[Shard]] = {}
    for s in tree:
        if s.weight > 0:
            children.setdefault(getattr(s, level), []).append(s)
    chosen = _choose(key, level, {i: sum(s.weight for s in below) for i, below in children.items()})
    if not rest:
        return chosen
    below = {i: _descend(key, shards, rest) for i, shards in sorted(children.items())}
    if len(below) == 1:
        return next(iter(below.values()))
    return F.coalesce(*(F.when(chosen == i, expr) for i, expr in below.items()))


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard (int) that ``key`` belongs to. Null keys share one shard; shards of weight 0 get nothing."""
    if not any(s.weight > 0 for s in tree):
        raise ValueError("no shard has a positive weight")
    return _descend(key, tree, ("region", "rack", "shard")).cast("int")


def with_slots(df: DataFrame, shard: str, order: Sequence[str], slot: str = "slot", buckets: int = 1024) -> DataFrame:
    """Number the rows of each shard 0, 1, 2, ... without gaps in column ``slot``.

    Rows are numbered within hash buckets of a shard and shifted by the sizes of the
    buckets before, so no task sorts a whole shard. The table of bucket sizes has at
    most ``shards * buckets`` rows. Rows that agree in all ``order`` columns are
    numbered in any order.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")
    keyed = df.withColumn("__bucket__", bucket)
    sizes = keyed.groupBy(shard, "__bucket__").agg(F.count(F.lit(1)).alias("__size__"))
    before = Window.partitionBy(shard).orderBy("__bucket__").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(shard).alias("__shard__"), F.col("__bucket__").alias("__b__"), F.coalesce(F.sum("__size__").over(before), F.lit(0)).alias("__offset__")
    )
    within = F.row_number().over(Window.partitionBy(shard, "__bucket__").orderBy(*order)) - 1
    joined = keyed.withColumn("__row__", within).join(F.broadcast(offsets), (F.col(shard) == F.col("__shard__")) & (F.col("__bucket__") == F.col("__b__")))
    return joined.withColumn(slot, (F.col("__offset__") + F.col("__row__")).cast("long")).drop(
        "__bucket__", "__row__", "__shard__", "__b__", "__offset__"
    )


def shard_documents(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """Where each document goes, and where it would go after the tree has grown.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``. ``size`` is the
    UTF-8 length of the text plus one; a null text counts as empty. Repeated rows get
    the same shard and slots of their own. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return with_slots(placed, "shard", ["doc_id"])
