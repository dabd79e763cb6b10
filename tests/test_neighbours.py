"""Nearest points against the distances of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from quarry.operators.blocks import _near_together, _visits
from quarry.operators.neighbours import nearest_points


@pytest.mark.parametrize("block_rows", [10_000, 25])
def test_equals_all_pairs_with_ties_and_equal_points(spark, block_rows):
    rng = np.random.default_rng(4)
    groups = [c + rng.normal(size=(60, 3)) * s for c, s in (([0, 0, 0], 1), ([50, 0, 0], 0.01), ([1e4, 1e4, 0], 1e-3))]
    pts = np.vstack([*groups, [[7.0, 7.0, 7.0]] * 40, [[float(i), 0, 0] for i in range(-20, 0)]])
    ids = rng.permutation(len(pts)) * 3
    rows = [(int(i), p.tolist()) for i, p in zip(ids, pts)]
    got = nearest_points(spark.createDataFrame(rows, "track_id long, features array<double>").repartition(3), 5, block_rows=block_rows).collect()
    expected = {}
    for i, p in rows:
        near = sorted((float(np.sqrt(((pts[k] - p) ** 2).sum())), int(ids[k])) for k in range(len(pts)) if ids[k] != i)[:5]
        expected |= {(i, rank): n for rank, n in enumerate(near, 1)}
    assert len(got) == 5 * len(pts)
    for r in got:
        distance, neighbour = expected[r.track_id, r.rank]
        assert r.distance == pytest.approx(distance, rel=1e-12) and r.neighbour_id == neighbour


def test_few_points(spark):
    rows = [(1, [0.0]), (2, [3.0]), (3, [1.0])]
    frame = spark.createDataFrame(rows, "track_id long, features array<double>")
    assert sorted(map(tuple, nearest_points(frame, 10).collect())) == [(1, 1, 3, 1.0), (1, 2, 2, 3.0), (2, 1, 3, 2.0), (2, 2, 1, 3.0), (3, 1, 1, 1.0), (3, 2, 2, 2.0)]
    assert nearest_points(frame.limit(1)).count() == 0 and nearest_points(frame.limit(0)).count() == 0


def test_a_point_is_sent_once_to_all_parts_that_are_searched_together():
    centres = np.array([[0.0], [1.0], [50.0], [51.0]])
    task = _near_together(np.repeat(centres, 2, axis=0), 4)
    assert [len(set(task[:4])), len(set(task[4:])), len(set(task))] == [1, 1, 2]
    point = pa.RecordBatch.from_pydict({"rep": [7], "size": [1], "centroid": [[0.0]], "place": [0], "bound": [float("inf")]})
    (sent,) = _visits([(i, 1.0, 1, 2) for i in range(4)], centres, task)(iter([point]))
    assert sorted(sent["visits"].to_pylist()) == [[1, 2, 3], [4, 5, 6, 7]]
