"""Sketch-based distinct counts stay within 5% of the exact counts."""

from __future__ import annotations

from quarry.plans import baskets
from quarry.sources.conditions import read_condition_table, valid_transactions


def test_patient_estimates_within_five_percent(spark, sf001):
    est = {r["code"]: r["patients"] for r in baskets.approx_condition_patient_counts(spark, sf001).collect()}
    tx = valid_transactions(read_condition_table(spark, f"{sf001}/conditions.parquet"))
    exact = {r[0]: r[1] for r in tx.distinct().groupBy("code").count().collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_approx_frequent_respects_the_band(spark, sf001):
    ms = 30
    got = {r["code"] for r in baskets.approx_frequent_conditions(spark, sf001, min_support=ms).collect()}
    tx = valid_transactions(read_condition_table(spark, f"{sf001}/conditions.parquet"))
    exact = {r[0]: r[1] for r in tx.distinct().groupBy("code").count().collect()}
    assert {c for c, s in exact.items() if s >= 1.05 * ms} <= got
    assert not {c for c, s in exact.items() if s < 0.95 * ms} & got
