"""Frequent itemsets and rules: golden baskets, brute force, reports and the SQL statements."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.operators import itemsets as I
from quarry.plans import baskets
from quarry.sources import reports
from quarry.sources.conditions import rejected_rows, valid_transactions
from tests.conftest import assert_matches_sql

# Twelve rows: p1: 1,2,3,1; p2: 1,2,3; p3: 1,2; p4: 1,4; p5: 3.
ROWS = [("p1", 1), ("p1", 2), ("p1", 3), ("p1", 1), ("p2", 1), ("p2", 2), ("p2", 3), ("p3", 1), ("p3", 2), ("p4", 1), ("p4", 4), ("p5", 3)]


def _tx(spark, rows=ROWS):
    return spark.createDataFrame(rows, "basket string, item long")


def test_golden_supports(spark):
    sets = {(tuple(r["items"]), r["support"]) for r in I.frequent_itemsets(_tx(spark), 2).collect()}
    assert sets == {((1,), 4), ((2,), 3), ((3,), 3), ((1, 2), 3), ((1, 3), 2), ((2, 3), 2), ((1, 2, 3), 2)}


def _brute(baskets_, min_support):
    out = {}
    for size in (1, 2, 3):
        counts = {}
        for items in baskets_.values():
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] = counts.get(combo, 0) + 1
        out.update({k: v for k, v in counts.items() if v >= min_support})
    return out


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(1, 7)), min_size=1, max_size=60),
    st.integers(1, 4),
)
def test_miner_equals_brute_force(spark, rows, min_support):
    baskets_ = {}
    for b, i in rows:
        baskets_.setdefault(str(b), set()).add(i)
    got = {tuple(r["items"]): r["support"] for r in I.frequent_itemsets(_tx(spark, [(str(b), i) for b, i in rows]), min_support).collect()}
    assert got == _brute(baskets_, min_support)


def test_reader_quarantines_headers_and_bad_codes(spark):
    # Made-up condition rows, including a repeated header and dirty codes.
    rows = [
        (None, None, "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION"),
        (None, None, "p", "e", " 123 ", "d"),
        (None, None, "p", "e", "unknown", "d"),
        (None, None, "p", "e", "", "d"),
        (None, None, "p", "e", None, "d"),
        (None, None, "p", "e", "67811000119102", "d"),
        (None, None, "p", "e", "1.5", "d"),
    ]
    raw = spark.createDataFrame(rows, "start timestamp, stop timestamp, patient string, encounter string, code string, description string")
    assert sorted(tuple(r) for r in valid_transactions(raw).collect()) == [("p", 123), ("p", 67811000119102)]
    reasons = sorted(r["reason"] for r in rejected_rows(raw).collect())
    assert reasons == ["bad_code", "bad_code", "bad_code", "bad_code", "header"]


SQL_CASES = [
    (baskets.read_condition_rows, baskets.READ_CONDITION_ROWS_SQL, {}),
    (baskets.patient_condition_baskets, baskets.PATIENT_CONDITION_BASKETS_SQL, {}),
    (baskets.frequent_conditions, baskets.FREQUENT_CONDITIONS_SQL, {"min_support": 25}),
    (baskets.frequent_condition_pairs, baskets.FREQUENT_CONDITION_PAIRS_SQL, {"min_support": 25}),
    (baskets.frequent_condition_triples, baskets.FREQUENT_CONDITION_TRIPLES_SQL, {"min_support": 25}),
    (baskets.frequent_itemset_counts, baskets.FREQUENT_ITEMSET_COUNTS_SQL, {"min_support": 25}),
    (baskets.top_frequent_itemsets, baskets.TOP_FREQUENT_ITEMSETS_SQL, {"min_support": 25}),
    (baskets.condition_row_probabilities, baskets.CONDITION_ROW_PROBABILITIES_SQL, {}),
    (baskets.condition_basket_probabilities, baskets.CONDITION_BASKET_PROBABILITIES_SQL, {}),
    (baskets.candidate_condition_rules, baskets.CANDIDATE_CONDITION_RULES_SQL, {"min_support": 25}),
    (baskets.scored_condition_rules, baskets.SCORED_CONDITION_RULES_SQL, {"min_support": 25}),
    (baskets.normalized_rule_lift, baskets.NORMALIZED_RULE_LIFT_SQL, {"min_support": 25}),
    (baskets.selected_condition_rules, baskets.SELECTED_CONDITION_RULES_SQL, {"min_support": 25}),
    (baskets.basket_basis_rules, baskets.BASKET_BASIS_RULES_SQL, {"min_support": 25}),
]


@pytest.mark.parametrize("fn,sql,kw", SQL_CASES)
def test_matches_sql_on_dirty_tables(spark, odd, fn, sql, kw):
    sql = sql.replace(baskets._sql_prefix(), baskets._sql_prefix(kw.get("min_support", baskets.DEFAULT_MIN_SUPPORT)))
    assert_matches_sql(fn(spark, odd, **kw), sql, odd)


def test_rejected_rows_match_sql(spark, odd):
    got = baskets.rejected_condition_rows(spark, odd).select("patient", "encounter", "code", "description", "reason")
    sql = "SELECT patient, encounter, code, description, reason FROM (" + baskets.REJECTED_CONDITION_ROWS_SQL + ")"
    assert_matches_sql(got, sql, odd)


def test_job_and_reports_at_default_support(spark, data_root):
    base = f"{data_root}/sf0.1"
    assert_matches_sql(baskets.condition_basket_mining_job(spark, base), baskets.CONDITION_BASKET_MINING_JOB_SQL, base)
    assert_matches_sql(baskets.write_itemset_report(spark, base), baskets.WRITE_ITEMSET_REPORT_SQL, base)
    assert_matches_sql(baskets.write_rule_report(spark, base), baskets.WRITE_RULE_REPORT_SQL, base)


def test_csv_export_with_quoted_commas(spark, tmp_path):
    from quarry.sources.conditions import read_transactions

    # A made-up export: a quoted description holds a comma, and the header line repeats.
    path = tmp_path / "conditions.csv"
    path.write_text(
        "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION\n"
        '2001-01-01T00:00:00Z,,p1,e1,123,"Fever, high"\n'
        "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION\n"
        "2001-01-02T00:00:00Z,,p2,e2, 456 ,Cough\n"
    )
    quarantine = str(tmp_path / "quarantine")
    rows = sorted(tuple(r) for r in read_transactions(spark, str(path), "csv", quarantine).collect())
    assert rows == [("p1", 123), ("p2", 456)]
    assert [r["reason"] for r in spark.read.parquet(quarantine).collect()] == ["header"]


def test_reader_query_writes_its_quarantine(spark, odd, tmp_path):
    q = str(tmp_path / "q")
    valid = baskets.read_condition_rows(spark, odd, quarantine_path=q).count()
    rejected = spark.read.parquet(q)
    total = spark.read.parquet(f"{odd}/conditions.parquet").count()
    assert valid + rejected.count() == total
    assert set(r["reason"] for r in rejected.select("reason").distinct().collect()) == {"header", "bad_code"}
