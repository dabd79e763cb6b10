"""Connected components of a large graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed


def join_sets(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of each ``i`` and ``j``; ``parent`` leads every element to the first one of its set."""
    while len(i):
        a, b = parent[i], parent[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``: long, no loops) can reach: ``a, root``.

    Nodes that are the smallest of their component do not appear. Edges are rewired
    towards smaller nodes until every component is a star: first each node hands its
    larger neighbours to its smallest one, then its smaller neighbours. This takes about
    as many rounds as the logarithm of the longest path. Links never leave the executors.
    """
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _summary(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = checkpointed(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        after = _summary(edges)
        if after == before:
            break
        before = after
    return edges.withColumnRenamed("b", "root")
