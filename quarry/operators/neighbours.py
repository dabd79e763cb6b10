"""The nearest other points of every point, exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.blocks import close_candidates, search_blocks


def _top(n: int):
    def search(rep, size, vector, other_rep, other_size, other_vector, bound) -> pa.RecordBatch:
        i, j, squared = close_candidates(vector, other_vector, np.ones((len(rep), len(other_rep))), rep[:, None] != other_rep[None, :], n)
        near_enough = squared / 2 <= bound[i]
        i, j, squared = i[near_enough], j[near_enough], squared[near_enough]
        order = np.lexsort((other_rep[j], squared, i))
        i, j, squared = i[order], j[order], squared[order]
        starts = np.searchsorted(i, np.arange(len(rep) + 1))
        kept = np.arange(len(i)) - starts[i] < n
        cuts = pa.array(np.r_[0, np.cumsum(np.minimum(np.diff(starts), n))].astype(np.int32))
        near = pa.StructArray.from_arrays([pa.array(np.sqrt(squared[kept])), pa.array(other_rep[j[kept]])], names=["distance", "neighbour_id"])
        found = pa.RecordBatch.from_arrays([pa.array(rep), pa.array(size), pa.ListArray.from_arrays(cuts, near)], names=["rep", "size", "near"])
        return found.filter(pa.array(np.diff(starts) > 0))

    return search


def nearest_points(points: DataFrame, top_n: int = 10, id_col: str = "track_id", block_rows: int = 2048) -> DataFrame:
    """The ``top_n`` other points nearest to each of ``points`` (``id_col``: unique bigint, ``features``) by Euclidean distance.

    Returns ``id_col, rank, neighbour_id, distance``. Equal distances go by id; a point with fewer
    than ``top_n`` others gets all of them.
    """
    known = points.select(F.col(id_col).alias("rep"), F.lit(1).cast("bigint").alias("size"), F.col("features").alias("centroid"), F.lit(True).alias("open"))
    last = F.element_at("near", -1)["distance"]
    bound = F.when(F.size("near") == top_n, last * last / 2 * (1 + 1e-9))  # the Ward cost of two single points
    schema = "rep bigint, size bigint, near array<struct<distance: double, neighbour_id: bigint>>"
    found = search_blocks(known, points.count(), block_rows, _top(top_n), schema, bound)
    best = found.groupBy("rep").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, top_n).alias("near"))
    ranked = best.select(F.col("rep").alias(id_col), F.posexplode("near").alias("place", "n"))
    return ranked.select(id_col, (F.col("place") + 1).alias("rank"), "n.neighbour_id", "n.distance")
