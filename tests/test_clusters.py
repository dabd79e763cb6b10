"""Feature preparation, summaries, distances and cluster quality."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import quality as Q
from quarry.operators import summaries as S
from quarry.operators.batches import sample_points, split_batches
from quarry.plans import clusters
from quarry.sources.features import read_multiheader_csv
from tests.conftest import assert_matches_sql


def _assigned(spark, rows):
    return spark.createDataFrame(rows, "cluster_id int, track_id long, features array<double>")


GOLDEN = [(0, 1, [0.0, 0.0]), (0, 2, [4.0, 0.0]), (0, 3, [0.0, 2.0]), (0, 4, [4.0, 2.0]), (1, 5, [10.0, 10.0])]


def test_golden_summaries_and_quality(spark):
    a = _assigned(spark, GOLDEN)
    summ = {r["cluster_id"]: r for r in S.summarize(a, 2).collect()}
    assert summ[0]["n"] == 4 and summ[0]["sum"] == [8.0, 4.0] and summ[0]["sumsq"] == [32.0, 8.0]
    assert summ[1]["sumsq"] == [100.0, 100.0]
    m = {r["cluster_id"]: r for r in Q.cluster_metrics(a, 2).collect()}
    assert m[0]["radius"] ** 2 == pytest.approx(5.0)
    assert m[0]["diameter"] ** 2 == pytest.approx(40 / 3)
    assert m[0]["density_r"] == pytest.approx(0.8) and m[0]["density_d"] == pytest.approx(0.3)
    assert (m[1]["radius"], m[1]["diameter"], m[1]["density_r"], m[1]["density_d"]) == (0.0, 0.0, 0.0, 0.0)


def test_diameter_equals_all_pairs(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(30, 4)) * [1, 10, 100, 0.1]
    a = _assigned(spark, [(0, i, [float(x) for x in p]) for i, p in enumerate(pts)])
    d = Q.cluster_metrics(a, 4).first()["diameter"]
    pairs = [np.sum((pts[i] - pts[j]) ** 2) for i in range(30) for j in range(i + 1, 30)]
    assert d == pytest.approx(math.sqrt(np.mean(pairs)), rel=1e-9)


def test_golden_distances(spark):
    a = _assigned(spark, GOLDEN[:4])
    model = S.collect_model(S.summarize(a, 2))
    pt = spark.createDataFrame([(9, [10.0, 1.0])], "track_id long, features array<double>")
    var = S.point_distances(pt, model, "variance").first()["distance"]
    mah = S.point_distances(pt, model, "mahalanobis").first()["distance"]
    assert var == pytest.approx(2.0) and mah == pytest.approx(4.0)
    assert var < S.distance_limit("variance", 1.96, 2)
    assert mah > S.distance_limit("mahalanobis", 1.96, 2)
    near = S.nearest(pt, model, "mahalanobis", S.distance_limit("mahalanobis", 1.96, 2)).first()
    assert near["nearest_id"] == 0 and near["assigned_id"] is None


def test_absorb_and_merge_add_up(spark):
    a = _assigned(spark, GOLDEN)
    base = S.summarize(a.where("track_id <= 2"), 2)
    full = {r["cluster_id"]: (r["n"], r["sum"], r["sumsq"]) for r in S.summarize(a, 2).collect()}
    absorbed = {r["cluster_id"]: (r["n"], r["sum"], r["sumsq"]) for r in S.absorb_points(base, a.where("track_id > 2"), 2).collect()}
    assert absorbed == full
    mapping = spark.createDataFrame([(1, 0)], "cluster_id int, target int")
    merged = S.merge_summaries(S.summarize(a, 2), mapping).collect()
    assert len(merged) == 1 and merged[0]["n"] == 5 and merged[0]["sum"] == [18.0, 14.0]


def test_sample_and_batches_laws(spark):
    pts = spark.range(20000).select(F.col("id").alias("track_id"), F.array(F.lit(0.0)).alias("features"))
    s = sample_points(pts, 8000, 42)
    n, f = 20000, 0.4
    assert abs(s.count() - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert sorted(r[0] for r in s.collect()) == sorted(r[0] for r in sample_points(pts, 8000, 42).collect())
    b, nb = split_batches(pts, 8000, 42)
    assert nb == 3
    sizes = [r["count"] for r in b.groupBy("batch").count().collect()]
    assert sum(sizes) == n and all(abs(x - n / 3) <= 4 * math.sqrt(n / 3) for x in sizes)


def test_multiheader_csv(spark, tmp_path):
    path = tmp_path / "features.csv"
    path.write_text(
        "feature,tone,tone,beat\nstatistics,mean,std,mean\nnumber,01,01,01\ntrack_id,,,\n2,1.5,2.0,3.0\n3,4.5,5.0,6.0\n"
    )
    wide = read_multiheader_csv(spark, str(path), levels=3)
    from quarry.functions.vectors import feature_columns, pack_vectors

    cols = feature_columns(wide)
    assert cols == ["tone__mean__01", "beat__mean__01"]
    got = {r[0]: r[1] for r in pack_vectors(wide, "track_id", cols).collect()}
    assert got == {2: [1.5, 3.0], 3: [4.5, 6.0]}


def test_multiheader_csv_keeps_text(spark, tmp_path):
    path = tmp_path / "tracks.csv"
    path.write_text('set,track,track\n,subset,genres\ntrack_id,,\n2,small,"[1, 2]"\n3,,[]\n')
    wide = read_multiheader_csv(spark, str(path), levels=2, types={"track__subset": "string", "track__genres": "string"})
    assert sorted(tuple(r) for r in wide.collect()) == [(2, "small", "[1, 2]"), (3, None, "[]")]


def test_multiheader_csv_quoted_newline(spark, tmp_path):
    path = tmp_path / "f.csv"
    path.write_text('g,a,b\ns,mean,mean\n1,"1.0","2.0"\n2,3.0,"4.0"\n')
    wide = read_multiheader_csv(spark, str(path), levels=2, multiline=True)
    assert sorted(tuple(r) for r in wide.collect()) == [(1, 1.0, 2.0), (2, 3.0, 4.0)]


SQL_CASES = [
    (clusters.similar_tracks, clusters.SIMILAR_TRACKS_SQL),
    (clusters.mean_feature_columns, clusters.MEAN_FEATURE_COLUMNS_SQL),
    (clusters.track_feature_vectors, clusters.TRACK_FEATURE_VECTORS_SQL),
    (clusters.small_subset_tracks, clusters.SMALL_SUBSET_TRACKS_SQL),
    (clusters.cluster_centroids, clusters.CLUSTER_CENTROIDS_SQL),
    (clusters.cluster_rms_radius, clusters.CLUSTER_RMS_RADIUS_SQL),
    (clusters.cluster_rms_diameter, clusters.CLUSTER_RMS_DIAMETER_SQL),
    (clusters.cluster_densities, clusters.CLUSTER_DENSITIES_SQL),
    (clusters.assignment_quality_summary, clusters.ASSIGNMENT_QUALITY_SUMMARY_SQL),
    (clusters.cluster_summaries, clusters.CLUSTER_SUMMARIES_SQL),
    (clusters.point_cluster_distances, clusters.POINT_CLUSTER_DISTANCES_SQL),
    (clusters.point_cluster_mahalanobis, clusters.POINT_CLUSTER_MAHALANOBIS_SQL),
    (clusters.centroid_pair_distances, clusters.CENTROID_PAIR_DISTANCES_SQL),
    (clusters.nearest_cluster_within_limit, clusters.NEAREST_CLUSTER_WITHIN_LIMIT_SQL),
    (clusters.nearest_cluster_mahalanobis, clusters.NEAREST_CLUSTER_MAHALANOBIS_SQL),
    (clusters.mahalanobis_outlier_tracks, clusters.MAHALANOBIS_OUTLIER_TRACKS_SQL),
    (clusters.small_cluster_split, clusters.SMALL_CLUSTER_SPLIT_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CASES)
def test_matches_sql_on_dirty_tables(spark, odd, fn, sql):
    assert_matches_sql(fn(spark, odd), sql, odd)
