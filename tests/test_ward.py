"""Ward clustering: golden merges, sequential equality with distributed rounds, nested cuts."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import ward as W


def _clusters(spark, pts):
    rows = [(int(i), 1, [float(x) for x in p]) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "rep long, size long, centroid array<double>")


def _naive(pts):
    cl = {i: (1.0, np.array(p, dtype=float), [i]) for i, p in enumerate(pts)}
    merges, cuts = [], {}
    while len(cl) > 1:
        keys = sorted(cl)
        best = None
        for ai, a in enumerate(keys):
            for b in keys[ai + 1 :]:
                na, ca, _ = cl[a]
                nb, cb, _ = cl[b]
                c = na * nb / (na + nb) * float(((ca - cb) ** 2).sum())
                if best is None or c < best[0]:
                    best = (c, a, b)
        c, a, b = best
        na, ca, ma = cl.pop(a)
        nb, cb, mb = cl.pop(b)
        cl[min(a, b)] = (na + nb, (na * ca + nb * cb) / (na + nb), ma + mb)
        merges.append((c, int(na + nb)))
        cuts[len(cl)] = {m: idx for idx, (_, v) in enumerate(sorted(cl.items())) for m in v[2]}
    return merges, cuts


def test_golden_merge_costs_and_cuts(spark):
    pts = [[0.0], [1.0], [5.0], [7.0], [20.0]]
    clusters = _clusters(spark, pts)
    merges = W.ward_tree(spark, clusters, driver_bound=2, block_rows=2).checkpoint()
    costs = [r["cost"] for r in merges.orderBy("merge_rank").collect()]
    assert costs == pytest.approx([0.5, 2.0, 30.25, 224.45])
    labels = {(r["k"], r["rep"]): r["cluster_id"] for r in W.cut_labels(spark, clusters, merges, [2, 3]).collect()}
    assert [labels[(3, i)] for i in range(5)] == [0, 0, 1, 1, 2]
    assert [labels[(2, i)] for i in range(5)] == [0, 0, 0, 0, 1]


@pytest.mark.parametrize("bound", [8, 1000])
def test_equals_sequential_ward(spark, bound):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(c, 1.0, size=(15, 3)) for c in ([0, 0, 0], [6, 0, 0], [0, 9, 3])])
    merges_seq, cuts = _naive(pts)
    clusters = _clusters(spark, pts)
    merges = W.ward_tree(spark, clusters, driver_bound=bound, block_rows=8).checkpoint()
    got = merges.orderBy("merge_rank").collect()
    assert [r["size"] for r in got] == [s for _, s in merges_seq]
    assert np.allclose([r["cost"] for r in got], [c for c, _ in merges_seq], rtol=1e-9)
    ks = list(range(2, 10))
    labels = W.cut_labels(spark, clusters, merges, ks).collect()
    for k in ks:
        assert {r["rep"]: r["cluster_id"] for r in labels if r["k"] == k} == cuts[k]
    # Cuts nest: each cluster at k lies inside one cluster at k - 1.
    by_k = {k: {r["rep"]: r["cluster_id"] for r in labels if r["k"] == k} for k in ks}
    for k in ks[1:]:
        for c in set(by_k[k].values()):
            members = [p for p, v in by_k[k].items() if v == c]
            assert len({by_k[k - 1][p] for p in members}) == 1


def _rounds(monkeypatch):
    """Counts the rounds that run on Spark."""
    seen, pairs = [], W._reciprocal_pairs
    monkeypatch.setattr(W, "_reciprocal_pairs", lambda live: seen.append(1) or pairs(live))
    return seen


def test_equal_points_need_no_rounds_and_grow_from_the_smallest_id(spark, monkeypatch):
    rounds = _rounds(monkeypatch)
    points = [[1.0, 2.0]] * 1000 + [[3.0, 2.0], [3.0, 2.0]]
    merges = W.ward_tree(spark, _clusters(spark, points), driver_bound=5).orderBy("merge_rank").collect()
    assert not rounds
    assert [(r.a_rep, r.a_size, r.b_rep, r.b_size, r.cost) for r in merges[:1000]] == [(0, i, i, 1, 0.0) for i in range(1, 1000)] + [(1000, 1, 1001, 1, 0.0)]
    assert merges[-1].size == 1002 and merges[-1].cost == pytest.approx(1000 * 2 / 1002 * 4)


def test_evenly_spaced_points_merge_many_at_a_time(spark, monkeypatch):
    rounds = _rounds(monkeypatch)
    merges = W.ward_tree(spark, _clusters(spark, [[float(i)] for i in range(200)]), driver_bound=20, block_rows=60)
    assert merges.count() == 199 and len(rounds) <= 12


def test_nearly_equal_points_far_from_the_origin(spark):
    rng = np.random.default_rng(2)
    pts = np.vstack([c + rng.normal(scale=1e-4, size=(14, 3)) for c in ([1e4, 1e4, -1e4], [-1e4, 1e4, 1e4])])
    expected, cuts = _naive(pts)
    clusters = _clusters(spark, pts)
    merges = W.ward_tree(spark, clusters, driver_bound=4, block_rows=9).checkpoint()
    got = merges.orderBy("merge_rank").collect()
    assert np.allclose([r["cost"] for r in got], [c for c, _ in expected], rtol=1e-6) and [r["size"] for r in got] == [n for _, n in expected]
    labels = W.cut_labels(spark, clusters, merges, [3]).collect()
    assert {r["rep"]: r["cluster_id"] for r in labels} == cuts[3]


def test_micro_cluster_sweep_covers_every_point(spark):
    from pyspark.sql import functions as F

    from quarry.operators import quality as Q
    from quarry.operators.kmeans import kmeans_assign

    rng = np.random.default_rng(9)
    pts = np.vstack([rng.normal(c, 0.5, size=(40, 2)) for c in ([0, 0], [10, 0], [0, 10], [10, 10])])
    points = spark.createDataFrame(
        [(int(i), [float(x) for x in p]) for i, p in enumerate(pts)], "track_id long, features array<double>"
    )
    labelled, _ = kmeans_assign(points, 12, 42, 100, 2)
    micro = W.weighted_clusters(labelled, 2)
    merges = W.ward_tree(spark, micro, driver_bound=4, block_rows=4)
    labels = W.cut_labels(spark, micro, merges, [2, 4, 6])
    reps = labelled.groupBy("cluster_id").agg(F.min("track_id").alias("rep"))
    assigned = (
        labelled.join(reps, "cluster_id")
        .select("track_id", "features", "rep")
        .join(labels.withColumnRenamed("cluster_id", "cut"), "rep")
        .select("k", F.col("cut").alias("cluster_id"), "track_id", "features")
    )
    metrics = Q.cluster_metrics(assigned, 2, ["k", "cluster_id"]).collect()
    for k in (2, 4, 6):
        rows = [r for r in metrics if r["k"] == k]
        assert len(rows) == k and sum(r["n_points"] for r in rows) == len(pts)
    # The four planted groups are the four clusters of the cut at k = 4.
    four = {r["track_id"]: r["cluster_id"] for r in assigned.where("k = 4").collect()}
    for g in range(4):
        assert len({four[i] for i in range(g * 40, (g + 1) * 40)}) == 1
