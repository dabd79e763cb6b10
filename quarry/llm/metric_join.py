"""Near-duplicate embeddings by an exact range join in a metric space.

On unit vectors a least cosine is a greatest distance, for which the triangle inequality
holds. Some vectors of each label serve as pivots, and every vector is at home with its
nearest pivot, in an inner or an outer cell. Distances to pivots then tell where the
partners of a vector can be at home:

- If the cell lies farther from the vector than the limit, the two never meet.
- If all of the cell lies within the limit, the vector is linked to each of its members
  and only counted. Groups of copies, however large, are therefore never compared in pairs.
- Otherwise a copy of the vector is sent to the cell.

Cells are joined independently of each other. The links of a vector are counted in its own
cell alone, where all its partners have been counted or sent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components, join_sets
from quarry.session import checkpointed

CELL_ROWS = 4096
MAX_PIVOTS = 10_000
BLOCK = 256  # vectors compared at once
SLACK = 1e-6  # covers the rounding of distances; whatever is this close to a bound is compared

_HOMED = "row long, space string, vector array<float>, pivot int, near double, cell string, own int"
_SENT = "cell string, part int, kind int, row long, sure boolean, n long, vector array<float>"
_FOUND = "row long, n_links long, partner long"
_MEMBER, _COUNTED, _VISITOR = 0, 1, 2


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision; all have the same length."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _by_space(batch: pa.RecordBatch, rows: int = BLOCK) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Parts of a batch that each lie in one space (a label and a number of dimensions)."""
    spaces = batch["space"].dictionary_encode()
    codes = spaces.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
        for i in range(0, len(own), rows):
            yield spaces.dictionary[int(codes[own[0]])].as_py(), batch.take(pa.array(own[i : i + rows]))


def _at_home(pivots: dict[str, np.ndarray], inner: float):
    """Adds to each vector its nearest pivot, the distance to it, and its cell."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, part in _by_space(batch) if batch.num_rows else ():
                nearest, near = np.zeros(part.num_rows, np.int32), np.zeros(part.num_rows)
                if space in pivots:
                    far = _distances(_matrix(part["vector"]), pivots[space])
                    nearest = far.argmin(axis=1).astype(np.int32)
                    near = far[np.arange(len(far)), nearest]
                own = 2 * nearest + (near > inner)
                cells = pa.array([f"{space}/{k}" for k in own], pa.string())
                columns = [*part.columns, pa.array(nearest), pa.array(near), cells, pa.array(own.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "space", "vector", "pivot", "near", "cell", "own"])

    return place


class _Cells:
    """The cells of one space: their pivots, how far their members lie from them, and their parts."""

    def __init__(self, pivots: np.ndarray, stats: list[tuple[int, float, float, int]]):
        own, self.least, self.most, rows = (np.array(c) for c in zip(*stats))
        self.own, self.pivots = own, pivots
        self.pivot = own // 2
        self.parts = -(-rows // CELL_ROWS)


def _send(spaces: dict[str, _Cells], limit: float):
    """Sends each vector to its own cell and to all others that may hold a partner."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(space, own, part, kind, row, sure, n, vectors):
            cells = pa.array([f"{space}/{k}" for k in own], pa.string())
            columns = [cells, pa.array(part, pa.int32()), pa.array(np.full(len(own), kind), pa.int32()), row, pa.array(sure), pa.array(n, pa.int64()), vectors]
            return pa.RecordBatch.from_arrays(columns, names=["cell", "part", "kind", "row", "sure", "n", "vector"])

        for batch in batches:
            for space, part in _by_space(batch) if batch.num_rows else ():
                size, home = part.num_rows, part["own"].to_numpy()
                row, ones = part["row"].to_numpy(), np.ones(part.num_rows, np.int64)
                if space not in spaces:  # one cell without a pivot
                    yield rows(space, home, 0 * home, _MEMBER, part["row"], ones == 0, ones, part["vector"])
                    continue
                cells = spaces[space]
                at_home = np.searchsorted(cells.own, home)
                vectors = _matrix(part["vector"])
                to_pivot = _distances(vectors, cells.pivots)
                far = to_pivot[:, cells.pivot]
                linked = far + cells.most <= limit - SLACK
                # Members of a cell are nearer to its pivot than to the vector's own, so they lie on their side of the
                # plane between the two.
                nearest = part["pivot"].to_numpy()
                between = _distances(cells.pivots[nearest], cells.pivots)[:, cells.pivot]
                behind = far**2 - to_pivot[np.arange(size), nearest][:, None] ** 2 <= 2 * (limit + SLACK) * between + SLACK
                reached = (far >= cells.least - limit - SLACK) & (far <= cells.most + limit + SLACK) & behind & ~linked

                own_part = row % cells.parts[at_home]
                sure = linked[np.arange(size), at_home]
                yield rows(space, home, own_part, _MEMBER, part["row"], sure, ones, part["vector"])
                # Vectors of one cell that are linked to all of it and all of another are counted together.
                i, j = np.nonzero(linked)
                group = np.where(sure[i], at_home[i], len(cells.own) + i) * len(cells.own) + j
                _, first, n = np.unique(group, return_index=True, return_counts=True)
                for kind, i, j, n in ((_COUNTED, i[first], j[first], n), (_VISITOR, *np.nonzero(reached), None)):
                    parts = cells.parts[j]
                    copy = np.repeat(np.arange(len(i)), parts)
                    to = np.arange(len(copy)) - np.repeat(np.cumsum(parts) - parts, parts)
                    away = (kind == _COUNTED) | (j[copy] != at_home[i[copy]]) | (to != own_part[i[copy]])
                    copy, to = copy[away], to[away]
                    i, j = i[copy], j[copy]
                    for k in range(0, len(i), 8192):
                        at = slice(k, k + 8192)
                        picked = pa.array(i[at])
                        sent = part["vector"].take(picked) if kind == _VISITOR else pa.nulls(len(picked), part["vector"].type)
                        counted = np.ones(len(picked), np.int64) if n is None else n[copy[at]]
                        yield rows(space, cells.own[j[at]], to[at], kind, part["row"].take(picked), np.zeros(len(picked), bool), counted, sent)

    return send


def _links(row: np.ndarray, partner: np.ndarray, n_links: np.ndarray | None = None) -> pa.RecordBatch:
    counts = pa.nulls(len(row), pa.int64()) if n_links is None else pa.array(n_links, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(row), counts, pa.array(partner)], names=["row", "n_links", "partner"])


class _CellPart:
    """Members of a cell, their numbers of links, and which of them are joined by links."""

    def __init__(self, members: list[pa.RecordBatch], least: float):
        table = pa.Table.from_batches(members).combine_chunks()
        self.row, self.sure = table["row"].to_numpy(), table["sure"].to_numpy()
        self.vectors, self.least = _matrix(table["vector"].combine_chunks()), least
        self.links, self.parent = np.zeros(len(self.row), np.int64), np.arange(len(self.row))
        compared = np.flatnonzero(~self.sure)  # the others are linked to all and come as counted groups
        for k in range(0, len(compared), BLOCK):
            i = compared[k : k + BLOCK]
            close = self._close(self.vectors[i], i)
            a, b = np.nonzero(close)
            join_sets(self.parent, i[a], b)

    def _close(self, vectors: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        """Which members each vector is linked to; ``own`` are the vectors' own places, if they are members."""
        close = vectors @ self.vectors.T >= self.least
        if own is not None:
            close[np.arange(len(own)), own] = False
        self.links += close.sum(axis=0)
        return close

    def count(self, groups: pa.RecordBatch) -> pa.RecordBatch:
        """Groups that are linked to all members."""
        self.links += int(groups["n"].to_numpy().sum())
        self.parent[:] = 0
        return _links(groups["row"].to_numpy(), np.full(groups.num_rows, self.row[0]))

    def compare(self, visitors: pa.RecordBatch) -> pa.RecordBatch:
        """One link for each visitor that has any."""
        a, b = np.nonzero(self._close(_matrix(visitors["vector"])))
        new = np.r_[True, a[1:] != a[:-1]][: len(a)]
        join_sets(self.parent, b[new][np.cumsum(new) - 1], b)
        return _links(visitors["row"].to_numpy()[a[new]], self.row[b[new]])

    def result(self) -> pa.RecordBatch:
        return _links(self.row, self.row[self.parent], self.links - self.sure)  # a counted group includes the vector itself


def _join_cell(least: float):
    """Links of the members of a part of a cell with each other and with all that was sent there, members first."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, part = [], None
        for batch in batches:
            kind = batch["kind"].to_numpy()
            counted, visiting = np.searchsorted(kind, [_COUNTED, _VISITOR]).tolist()
            if counted:
                members.append(batch.slice(0, counted))
            if counted == len(kind) or not members:
                continue
            part = part or _CellPart(members, least)
            if visiting > counted:
                yield part.count(batch.slice(counted, visiting - counted))
            for k in range(visiting, len(kind), BLOCK):
                yield part.compare(batch.slice(k, BLOCK))
        if members:
            yield (part or _CellPart(members, least)).result()

    return join


def link_vectors(points: DataFrame, min_cosine: float) -> DataFrame:
    """Links between ``points`` (``row``: unique long, ``space``, ``vector`` without nulls or zero length) of one space.

    Returns ``row, n_links, partner``: one row per vector with its number of links, and
    more with null ``n_links``; following ``partner`` joins all that links join.
    """
    limit, total = math.sqrt(2 - 2 * min_cosine), points.count()
    rate = min(1 / CELL_ROWS, MAX_PIVOTS / max(total, 1))
    chosen = points.where(F.pmod(F.xxhash64("row", F.lit("pivot")), F.lit(1_000_000_000)) < int(rate * 1_000_000_000)).select("space", "vector").toArrow()
    drawn = chosen.combine_chunks().to_batches() if chosen.num_rows else []
    pivots = {space: _matrix(part["vector"]) for batch in drawn for space, part in _by_space(batch, batch.num_rows)}
    homed = checkpointed(points.select("row", "space", "vector").mapInArrow(_at_home(pivots, limit / 2 - SLACK), _HOMED))
    stats: dict[str, list] = {}
    with_pivots = homed.where(F.col("space").isin(list(pivots))) if pivots else homed.limit(0)
    for r in with_pivots.groupBy("space", "own").agg(F.min("near"), F.max("near"), F.count(F.lit(1))).collect():
        stats.setdefault(r[0], []).append(tuple(r[1:]))
    cells = {space: _Cells(pivots[space], sorted(own)) for space, own in stats.items()}
    sent = homed.select("row", "space", "vector", "pivot", "own").mapInArrow(_send(cells, limit), _SENT)
    by_cell = sent.repartition("cell", "part").sortWithinPartitions("cell", "part", "kind")

    return checkpointed(by_cell.groupBy("cell", "part").applyInArrow(_join_cell(min_cosine), _FOUND))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Vectors of the same label whose cosine is at least ``min_cosine``, counted and grouped.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are not used. Cosines are taken in double
    precision. Rows with a null label, and embeddings that are null, empty, zero or hold a null
    or non-finite number, link with nothing; neither do those of different lengths.

    Returns a row for each row: ``vec_id``, ``n_links`` (linked other rows), ``component_id`` (the smallest
    ``vec_id`` among all that links lead to, itself included) and ``kept``, whether that is its own. Rows that repeat a
    ``vec_id`` are separate vectors; a null one never names a component that has others.
    """
    keyed = checkpointed(vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("vector")).withColumn("row", F.monotonically_increasing_id()))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    points = keyed.where(usable).select("row", F.concat_ws("/", F.size("vector"), F.col("label").cast("string")).alias("space"), "vector")
    found = link_vectors(points, min_cosine)
    roots = components(found.where("row <> partner").select(F.col("row").alias("a"), F.col("partner").alias("b"))).withColumnRenamed("a", "row")
    counted = found.where("n_links IS NOT NULL").select("row", "n_links")
    named = keyed.select("row", "vec_id").join(roots, "row", "left").withColumn("root", F.coalesce("root", "row"))
    names = named.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return named.join(names, "root").join(counted, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
