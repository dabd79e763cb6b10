"""Search for near points that skips groups of points which are too far away.

Points lie in blocks around some of them, each with a centre and a radius, and large
blocks in several parts. A point looks in its own part first. What it finds there bounds
the distance to anything of interest, and it is sent only to blocks that reach that far.
Parts of near blocks are searched in one task, so that a point is sent there once for all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

_BLOCKED = "rep bigint, size bigint, centroid array<double>, open boolean, block int, radius double"
_ROUTED = "task int, place int, visits array<int>, rep bigint, size bigint, centroid array<double>, bound double"
PARTS_IN_TASK = 16  # at most; fewer while there are not enough parts for several tasks per core
SHARES = 4  # tasks that the visitors of the same parts are dealt to, as some parts are visited by nearly all points


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def close_candidates(centroid: np.ndarray, other: np.ndarray, weight: np.ndarray, allowed: np.ndarray, n: int = 1) -> tuple[np.ndarray, ...]:
    """Rows ``i, j`` that may be among the ``n`` least of ``weight * |centroid[i] - other[j]| ** 2``, and that value.

    Distances from dot products pick the candidates; those within their rounding error are computed exactly.
    """
    centre = other.mean(axis=0)
    x, y = centroid - centre, other - centre
    squares = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :]
    cost = weight * (squares - 2 * (x @ y.T))
    error = weight * squares * (4 * (x.shape[1] + 4) * np.finfo(float).eps)
    cost[~allowed] = np.inf
    most = cost + error
    limit = np.partition(most, n - 1, axis=1)[:, n - 1 : n] if n < most.shape[1] else np.inf
    i, j = np.nonzero((cost - error <= limit) & allowed)
    exact = np.empty(len(i))
    for k in range(0, len(i), 65_536):
        at = slice(k, k + 65_536)
        exact[at] = weight[i[at], j[at]] * ((centroid[i[at]] - other[j[at]]) ** 2).sum(1)
    return i, j, exact


def _search_parts(search: Callable):
    """``search`` for the visitors of a task in the parts that they visit; the points of the parts come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own = [], {}
        for batch in batches:
            members = batch["visits"].null_count
            held += [batch.slice(0, members)] if members else []
            if members == batch.num_rows or not held:
                continue
            if not own:
                table = pa.Table.from_batches(held).combine_chunks()
                place, columns = table["place"].to_numpy(), (table["rep"].to_numpy(), table["size"].to_numpy(), _vectors(table["centroid"].combine_chunks()))
                own = {int(p): [c[slice(*np.searchsorted(place, [p, p + 1]))] for c in columns] for p in np.unique(place)}
            visitors = batch.slice(members)
            visitor = np.repeat(np.arange(visitors.num_rows), pc.list_value_length(visitors["visits"]).to_numpy())
            visited = visitors["visits"].flatten().to_numpy()
            for p in np.unique(visited):
                rows = visitor[visited == p]
                for part in (visitors.take(pa.array(rows[k : k + 512])) for k in range(0, len(rows), 512)):
                    yield search(part["rep"].to_numpy(), part["size"].to_numpy(), _vectors(part["centroid"]), *own[int(p)], part["bound"].to_numpy())

    return run


def _in_blocks(centres: np.ndarray):
    """Adds the nearest of ``centres`` and the distance to it."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 512) for k in range(0, batch.num_rows, 512)):
                x = _vectors(part["centroid"])
                middle = centres.mean(axis=0)
                far = ((centres - middle) ** 2).sum(1) - 2 * (x - middle) @ (centres - middle).T
                block = far.argmin(axis=1)
                radius = np.sqrt(((x - centres[block]) ** 2).sum(1))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(block.astype(np.int32)), pa.array(radius)], names=[*part.schema.names, "block", "radius"])

    return place


def _near_together(centres: np.ndarray, most: int) -> np.ndarray:
    """Numbers of groups of at most ``most`` near ``centres``, halved where they are spread most."""
    group, n, left = np.zeros(len(centres), dtype=np.int32), 0, [np.arange(len(centres))]
    while left:
        at = left.pop()
        if len(at) <= most:
            group[at], n = n, n + 1
            continue
        at = at[np.argsort(centres[at, centres[at].var(axis=0).argmax()], kind="stable")]
        left += [at[: len(at) // 2], at[len(at) // 2 :]]
    return group


def _visits(blocks: list[tuple], centres: np.ndarray, task: np.ndarray):
    """Sends each cluster with the cost ``bound`` to all tasks with parts of blocks that may hold a nearer one."""
    number, radius, least_size, parts = (np.array(c) for c in zip(*blocks))
    begin = np.cumsum(parts) - parts

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 64) for k in range(0, batch.num_rows, 64)):
                x, size = _vectors(part["centroid"]), part["size"].to_numpy()[:, None]
                far = np.sqrt(((x[:, None, :] - centres[number][None, :, :]) ** 2).sum(2))
                gap = np.maximum(far * (1 - 1e-9) - radius * (1 + 1e-9), 0)
                may = size * least_size / (size + least_size) * gap**2 <= part["bound"].to_numpy()[:, None]
                i, j = np.nonzero(may)
                copy = np.repeat(np.arange(len(i)), parts[j])
                place = np.arange(len(copy)) - np.repeat(np.cumsum(parts[j]) - parts[j] - begin[j], parts[j])
                i = i[copy]
                away = place != part["place"].to_numpy()[i]
                i, place = i[away], place[away]
                order = np.lexsort((task[place], i))
                i, place = i[order], place[order]
                first = np.flatnonzero((np.diff(i, prepend=-1) != 0) | (np.diff(task[place], prepend=-1) != 0))
                visits = pa.ListArray.from_arrays(pa.array(np.r_[first, len(i)].astype(np.int32)), pa.array(place.astype(np.int32)))
                kept = part.select(["rep", "size", "centroid", "bound"]).take(pa.array(i[first]))
                columns = [pa.array(task[place[first]]), pa.nulls(len(first), pa.int32()), visits, *kept.columns]
                yield pa.RecordBatch.from_arrays(columns, names=["task", "place", "visits", "rep", "size", "centroid", "bound"])

    return visit


def _by_number(blocks: list[tuple], values: Iterable[int]) -> Column:
    """The one of ``values``, which belong to ``blocks``, for the column ``block``."""
    known = dict(zip((b[0] for b in blocks), values))
    return F.element_at(F.array(*[F.lit(int(known.get(i, 1))) for i in range(max(known) + 1)]), F.col("block") + 1)


def search_blocks(points: DataFrame, n_points: int, block_rows: int, search: Callable, schema: str, bound) -> DataFrame:
    """What ``search`` finds for every ``open`` point of ``points`` (``rep, size, centroid, open``) in all blocks that matter.

    ``search(rep, size, centroid, other_rep, other_size, other_centroid, bound)`` returns rows like ``schema``, with
    ``rep`` and ``size`` of the point, and may leave out what costs more than ``bound``. The column ``bound`` over these
    rows is the greatest Ward cost ``na * nb / (na + nb) * distance ** 2`` of interest; null for no bound. A point may
    get several rows, one per part.
    """
    routed = points.select(F.lit(0).alias("place"), "rep", "size", "centroid", "open")
    blocks, centres, task = [], None, None
    if n_points > block_rows:
        share = F.pmod(F.xxhash64("rep", "size"), F.lit(1_000_000_000)) < 1_000_000_000 // block_rows
        chosen = points.where(share).select("centroid").toArrow()
        some = chosen["centroid"].combine_chunks() if chosen.num_rows else pa.array([points.first()["centroid"]], pa.list_(pa.float64()))
        centres = _vectors(some)
        placed = checkpointed(points.select("rep", "size", "centroid", "open").mapInArrow(_in_blocks(centres), _BLOCKED))
        stats = placed.groupBy("block").agg(F.max("radius"), F.min("size"), F.ceil(F.count(F.lit(1)) / block_rows).cast("int"))
        blocks = sorted(tuple(r) for r in stats.collect())
        parts = np.array([b[3] for b in blocks])
        tasks_wanted = 4 * points.sparkSession.sparkContext.defaultParallelism
        task = _near_together(np.repeat(centres[[b[0] for b in blocks]], parts, axis=0), min(PARTS_IN_TASK, max(1, int(parts.sum()) // tasks_wanted)))
        place = _by_number(blocks, np.cumsum(parts) - parts) + F.pmod(F.xxhash64("rep"), _by_number(blocks, parts))
        routed = placed.select(place.cast("int").alias("place"), "rep", "size", "centroid", "open")

    def among(visitors: DataFrame, of_place: Column, tasks: int, shares: int = 1) -> DataFrame:
        members = routed.select(of_place.alias("task"), "place", F.lit(None).cast("array<int>").alias("visits"), "rep", "size", "centroid", F.lit(None).cast("double").alias("bound"))
        members = members.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
        together = members.union(visitors.withColumn("share", F.pmod(F.xxhash64("rep"), F.lit(shares)).cast("int")))
        together = together.repartition(tasks * shares, "task", "share").sortWithinPartitions("task", "share", F.col("visits").isNotNull(), "place")
        return together.groupBy("task", "share").applyInArrow(_search_parts(search), schema)

    own = routed.where("open").select("place", F.lit(None).cast("int"), F.array("place"), "rep", "size", "centroid", F.lit(float("inf")))
    found = among(own, F.col("place"), sum(b[3] for b in blocks) or 1)
    if not blocks:
        return found
    found = checkpointed(found)
    bounds = found.select("rep", "size", bound.alias("bound"))
    asking = routed.where("open").join(bounds, ["rep", "size"], "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
    visitors = asking.select("rep", "size", "centroid", "place", "bound").mapInArrow(_visits(blocks, centres, task), _ROUTED)
    return found.union(among(visitors, F.element_at(F.array(*[F.lit(int(t)) for t in task]), F.col("place") + 1), int(task.max() + 1), SHARES))
