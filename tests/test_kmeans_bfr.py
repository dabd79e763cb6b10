"""k-means fixed point and BFR invariants on planted clusters."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.bfr import BFR, collect_summaries, merge_compressed
from quarry.operators.kmeans import kmeans_assign
from quarry.session import scratch_path

CENTRES = np.array([[0, 0, 0, 0], [40, 40, 0, 0], [0, 40, 40, 40]], dtype=float)


def _blobs(spark, n_per=200, outliers=5, seed=7):
    rng = np.random.default_rng(seed)
    rows, truth = [], {}
    tid = 1
    for c, centre in enumerate(CENTRES):
        for _ in range(n_per):
            rows.append((tid, [float(x) for x in centre + rng.normal(size=4)]))
            truth[tid] = c
            tid += 1
    for j in range(outliers):
        rows.append((tid, [float(x) for x in [500.0 * (j + 1), -300.0, 200.0 * j, 700.0]]))
        truth[tid] = -1
        tid += 1
    return spark.createDataFrame(rows, "track_id long, features array<double>"), truth


def test_kmeans_is_a_fixed_point(spark):
    pts, _ = _blobs(spark, 60, 3)
    labelled, centres = kmeans_assign(pts, 4, 42, 100, 4)
    rows = labelled.collect()
    x = np.array([r["features"] for r in rows])
    lab = np.array([r["cluster_id"] for r in rows])
    assert sorted(set(lab)) == list(range(len(centres)))
    means = np.array([x[lab == j].mean(0) for j in range(len(centres))])
    d = ((x[:, None, :] - means[None]) ** 2).sum(2)
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(1) * (1 + 1e-9) + 1e-12)


def test_kmeans_caps_k_at_distinct_points(spark):
    pts = spark.createDataFrame([(1, [1.0]), (2, [1.0]), (3, [2.0])], "track_id long, features array<double>")
    labelled, centres = kmeans_assign(pts, 5, 42, 100, 1)
    assert len(centres) == 2 and labelled.select("cluster_id").distinct().count() == 2


def _check_bfr_result(spark, pts, truth, assignment, summaries, k):
    rows = assignment.collect()
    ids = [r["track_id"] for r in rows]
    assert len(ids) == len(set(ids)) == len(truth)
    labels = {r["track_id"]: r["cluster_id"] for r in rows}
    assert sorted(set(labels.values())) == list(range(k))
    firsts = {}
    for t, c in labels.items():
        firsts[c] = min(firsts.get(c, t), t)
    assert [firsts[c] for c in range(k)] == sorted(firsts.values())
    for c in range(len(CENTRES)):
        assert len({labels[t] for t, g in truth.items() if g == c}) == 1
    expected = collect_summaries(assignment.join(pts, "track_id"), 4)
    assert list(expected.ids) == list(summaries.ids)
    assert np.allclose(expected.n, summaries.n) and np.allclose(expected.sum, summaries.sum)
    assert np.allclose(expected.sumsq, summaries.sumsq)
    assert summaries.n.sum() == len(truth)


def test_bfr_over_batches_recovers_planted_clusters(spark):
    pts, truth = _blobs(spark)
    bfr = BFR(spark, scratch_path(spark, "test-bfr"), 4, k=3, batch_size=200)
    assignment, summaries = bfr.run(pts)
    _check_bfr_result(spark, pts, truth, assignment, summaries, 3)


def test_bfr_without_outliers(spark):
    pts, truth = _blobs(spark, 100, 0)
    bfr = BFR(spark, scratch_path(spark, "test-bfr-clean"), 4, k=3, batch_size=150)
    assignment, summaries = bfr.run(pts)
    _check_bfr_result(spark, pts, truth, assignment, summaries, 3)


def test_bfr_restart_resumes_with_the_same_result(spark):
    import uuid

    from quarry.operators.batches import split_batches

    pts, truth = _blobs(spark, 100, 3, seed=11)
    batched, nb = split_batches(pts, 100, 42)
    assert nb == 4
    batches_path = f"{scratch_path(spark, 'test-bfr-batches')}/attempt={uuid.uuid4().hex[:10]}"
    batched.write.partitionBy("batch").parquet(batches_path)
    stored = spark.read.parquet(batches_path)

    def batch(b):
        return stored.where(f"batch = {b}").select("track_id", "features")

    whole = BFR(spark, scratch_path(spark, "test-bfr-whole"), 4, k=3, batch_size=100)
    state = whole.initialize(batch(0), batches_path)
    for b in range(1, nb):
        state = whole.step(state, batch(b), b)
    a1, s1 = whole.finalize(state)
    # An interrupted run: seed and one batch commit, then a new run resumes after batch 1.
    path = scratch_path(spark, "test-bfr-resume")
    first = BFR(spark, path, 4, k=3, batch_size=100)
    first.step(first.initialize(batch(0), batches_path), batch(1), 1)
    resumed = BFR(spark, path, 4, k=3, batch_size=100)
    assert resumed.last_state().batch == 1
    a2, s2 = resumed.run(pts)
    assert sorted(tuple(r) for r in a2.collect()) == sorted(tuple(r) for r in a1.collect())
    assert np.allclose(s1.sum, s2.sum) and list(s1.n) == list(s2.n)
    _check_bfr_result(spark, pts, truth, a2, s2, 3)


def test_untouched_summaries_carry_over(spark):
    pts, truth = _blobs(spark, 100, 0)
    bfr = BFR(spark, scratch_path(spark, "test-bfr-carry"), 4, k=3, batch_size=10_000)
    state = bfr.initialize(pts.where("track_id % 2 = 0"))
    missing = [t for t, g in truth.items() if g in (0, 1) and t % 2 == 1]
    batch = pts.where(F.col("track_id").isin(missing))
    after = bfr.step(state, batch, 1)
    before_n = dict(zip(state.ds.ids, state.ds.n))
    after_n = dict(zip(after.ds.ids, after.ds.n))
    assert set(before_n) == set(after_n)
    assert sum(after_n.values()) - sum(before_n.values()) == len(missing)
    assert sum(1 for i in before_n if before_n[i] == after_n[i]) >= 1


def test_greedy_cs_merge_in_id_order():
    from quarry.operators.summaries import SummaryModel

    # Three one-dimensional sets: 0 and 1 are close, 2 is close to the merged 0+1 only through its growth.
    n = np.array([2.0, 2.0, 2.0])
    s = np.array([[0.0], [2.0], [100.0]])
    q = np.array([[2.0], [4.0], [5002.0]])
    model = SummaryModel(np.array([0, 1, 2]), n, s, q)
    merged, mapping = merge_compressed(model, 1.96, 1)
    assert mapping == {1: 0}
    assert list(merged.ids) == [0, 2] and merged.n[0] == 4.0


def test_kmeans_cluster_quality_matches_its_labels(spark, sf0001):
    from quarry.operators import quality as Q
    from quarry.plans import bfr as plans
    from quarry.sources.features import read_feature_vectors

    got = {r["cluster_id"]: r for r in plans.kmeans_cluster_quality(spark, sf0001).collect()}
    labels = plans.kmeans_track_labels(spark, sf0001)
    vectors, dim = read_feature_vectors(spark, f"{sf0001}/features.parquet")
    expected = {r["cluster_id"]: r for r in Q.cluster_metrics(labels.join(vectors, "track_id"), dim).collect()}
    assert set(got) == set(expected)
    assert sum(r["n_points"] for r in got.values()) == vectors.count()
    for c, r in expected.items():
        assert got[c]["n_points"] == r["n_points"]
        assert got[c]["radius"] == pytest.approx(r["radius"], rel=1e-9)


def test_state_records_stay_flat_over_many_batches(spark):
    import glob
    import os

    centres = [[0.0, 0.0], [100.0, 0.0], [0.0, 100.0]]
    points = lambda first, n: spark.createDataFrame([(i, [c + float(i % 7) for c in centres[i % 3]]) for i in range(first, first + n)], "track_id long, features array<double>").coalesce(1)
    path = scratch_path(spark, "test-bfr-log")
    bfr = BFR(spark, path, 2, k=3)
    state = bfr.initialize(points(0, 60))
    for b in range(1, 21):
        state = (BFR(spark, path, 2, k=3) if b == 11 else bfr).step(bfr.last_state(), points(60 * b, 6), b)
    size = {int(f.split("batch=")[1].split("/")[0]): os.path.getsize(f) for f in glob.glob(f"{path.removeprefix('file:')}/state/batch=*/*/part-*")}
    assert sorted(size) == list(range(21)) and size[20] <= 1.1 * size[1]
    assert len(bfr.history(state)) == 21
    assignment, summaries = bfr.finalize(state)
    assert assignment.select("track_id").distinct().count() == assignment.count() == 180 and sorted(summaries.n) == [60, 60, 60]


def test_merged_sets_are_followed_over_batches(spark):
    from quarry.operators.bfr import BFRState
    from quarry.operators.summaries import SummaryModel

    bfr = BFR(spark, scratch_path(spark, "test-bfr-merged"), 1, k=1)
    model = lambda ids: SummaryModel(np.array(ids), np.ones(len(ids)), np.zeros((len(ids), 1)), np.zeros((len(ids), 1)))
    previous = None
    for b, (merged, members) in enumerate([({}, [(1, "DS", 0), (2, "CS", 3)]), ({3: 2}, [(3, "CS", 2)]), ({2: 1}, [(4, "CS", 1)])]):
        path = bfr._write_members(spark.createDataFrame(members, "track_id long, tier string, cluster_id int"), b)
        state = BFRState(b, model([0]), model([1]), 4, merged, path, previous=previous)
        bfr._commit(state)
        previous = state.record
    assignment, _ = bfr.finalize(bfr.last_state())
    assert sorted(map(tuple, assignment.collect())) == [(1, 0), (2, 0), (3, 0), (4, 0)]


def test_an_empty_cluster_starts_anew_at_the_farthest_point(spark, monkeypatch):
    from types import SimpleNamespace

    from quarry.operators import kmeans

    start = SimpleNamespace(clusterCenters=lambda: [[0.5], [900.0], [20.0]], summary=SimpleNamespace(numIter=100))
    monkeypatch.setattr(kmeans, "KMeans", lambda **_: SimpleNamespace(fit=lambda _: start))
    pts = spark.createDataFrame([(i, [x]) for i, x in enumerate([0.0, 1.0, 20.0, 21.0, 60.0])], "track_id long, features array<double>")
    labelled, centres = kmeans.kmeans_assign(pts, 3)
    assert sorted(centres[:, 0]) == [0.5, 20.5, 60.0] and labelled.select("cluster_id").distinct().count() == 3


def test_a_round_takes_few_jobs(spark):
    pts, _ = _blobs(spark, 100, 40)
    bfr = BFR(spark, scratch_path(spark, "test-bfr-jobs"), 4, k=3)
    state = bfr.initialize(pts.where("track_id % 2 = 0"))
    context, group = spark.sparkContext, "test-bfr-round"
    context.setJobGroup(group, "one round")
    try:
        bfr.step(state, pts.where("track_id % 2 = 1"), 1)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(context.statusTracker().getJobIdsForGroup(group)) <= 15


def test_kmeans_in_one_task_gives_each_point_its_nearest_mean(spark):
    from quarry.operators.kmeans import kmeans_in_one_task

    pts, _ = _blobs(spark, 60, 3)
    rows = kmeans_in_one_task(pts, 6, dim=4).collect()
    again = kmeans_in_one_task(pts.orderBy(F.desc("track_id")), 6, dim=4).collect()
    assert {r["track_id"]: r["cluster_id"] for r in rows} == {r["track_id"]: r["cluster_id"] for r in again}
    x, label = np.array([r["features"] for r in rows]), np.array([r["cluster_id"] for r in rows])
    means = np.array([x[label == j].mean(axis=0) for j in range(6)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(axis=2)
    assert len(rows) == 183 and np.all(d[np.arange(len(x)), label] <= d.min(axis=1) * (1 + 1e-9) + 1e-9)
    few = spark.createDataFrame([(1, [1.0]), (2, [1.0]), (3, [2.0])], "track_id long, features array<double>")
    assert sorted(r["cluster_id"] for r in kmeans_in_one_task(few, 5, dim=1).collect()) in ([0, 0, 1], [0, 1, 1])
    assert kmeans_in_one_task(few.limit(0), 5, dim=1).count() == 0


def test_merging_measures_only_changed_sets_anew():
    from quarry.operators import bfr
    from quarry.operators.summaries import SummaryModel

    rng = np.random.default_rng(3)
    n, centre = np.full(60, 4.0), rng.uniform(0, 20, size=(60, 2))
    first, _ = merge_compressed(SummaryModel(np.arange(60), n, centre * 4, (centre**2 + 1) * 4), 1.0, 2)
    apart, absorbed = merge_compressed(first, 1.0, 2)
    while absorbed:
        apart, absorbed = merge_compressed(apart, 1.0, 2)
    new = rng.uniform(0, 20, size=(5, 2))
    sets = bfr.add_models(apart, SummaryModel(np.arange(60, 65), n[:5], new * 4, (new**2 + 1) * 4), 2)
    (full, mapping), (part, same) = merge_compressed(sets, 1.0, 2), merge_compressed(sets, 1.0, 2, set(range(60, 65)))
    assert mapping and mapping == same and np.array_equal(full.ids, part.ids) and np.array_equal(full.sum, part.sum)
