"""Basket mining over the ``conditions`` table: patients are baskets, codes are items.

Each function reads ``conditions`` under ``base``. ``condition_basket_mining_job``
is the end-to-end job: it mines itemsets of size 1 to 3, derives rules scored by
normalised lift, and writes the itemset and rule reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.sizing import broadcast_if_small
from quarry.operators import itemsets as I
from quarry.operators import rules as R
from quarry.operators.sketches import approx_distinct_per_key, approx_frequent
from quarry.plans.tables import table_path
from quarry.session import checkpointed, scratch_path
from quarry.sources import reports
from quarry.sources.conditions import parsed_code, read_condition_table, read_transactions, rejected_rows, valid_transactions

DEFAULT_MIN_SUPPORT = 1000
DEFAULT_TOP_N = 10
DEFAULT_MIN_NORM_LIFT = 0.2


def _sql_prefix(min_support: int = DEFAULT_MIN_SUPPORT) -> str:
    """DuckDB CTEs over the view ``conditions``: valid rows, itemsets and scored rules."""
    ms = int(min_support)
    return rf"""
WITH raw AS (SELECT *, regexp_replace(code, '^\s+|\s+$', '', 'g') AS sc FROM conditions),
cls AS (
  SELECT *, CASE
    WHEN patient = 'PATIENT' AND encounter = 'ENCOUNTER' AND code = 'CODE' AND description = 'DESCRIPTION'
      THEN 'header'
    WHEN sc IS NULL OR NOT regexp_full_match(sc, '[0-9]+') OR TRY_CAST(sc AS BIGINT) IS NULL
      THEN 'bad_code' END AS reason
  FROM raw),
tx AS (SELECT patient, CAST(sc AS BIGINT) AS code FROM cls WHERE reason IS NULL),
items AS (SELECT DISTINCT patient, code FROM tx),
f1 AS (SELECT code, count(*)::BIGINT AS support FROM items GROUP BY code HAVING count(*) >= {ms}),
fi AS (SELECT * FROM items WHERE code IN (SELECT code FROM f1)),
f2 AS (
  SELECT a.code AS code_a, b.code AS code_b, count(*)::BIGINT AS support
  FROM fi a JOIN fi b ON a.patient = b.patient AND a.code < b.code
  GROUP BY 1, 2 HAVING count(*) >= {ms}),
f3 AS (
  SELECT a.code AS code_a, b.code AS code_b, c.code AS code_c, count(*)::BIGINT AS support
  FROM fi a JOIN fi b ON a.patient = b.patient AND a.code < b.code
            JOIN fi c ON c.patient = a.patient AND b.code < c.code
  GROUP BY 1, 2, 3 HAVING count(*) >= {ms}),
sets AS (
  SELECT 1 AS size, [code] AS items, support FROM f1
  UNION ALL SELECT 2, [code_a, code_b], support FROM f2
  UNION ALL SELECT 3, [code_a, code_b, code_c], support FROM f3),
cand AS (
  SELECT 2 AS size, [code_a] AS antecedent, code_b AS consequent, support FROM f2
  UNION ALL SELECT 2, [code_b], code_a, support FROM f2
  UNION ALL SELECT 3, [code_b, code_c], code_a, support FROM f3
  UNION ALL SELECT 3, [code_a, code_c], code_b, support FROM f3
  UNION ALL SELECT 3, [code_a, code_b], code_c, support FROM f3),
cand2 AS (SELECT c.*, s.support AS antecedent_support FROM cand c JOIN sets s ON s.items = c.antecedent),
row_probs AS (
  SELECT code, count(*)::BIGINT AS row_count,
         count(*)::DOUBLE / (SELECT count(*) FROM tx) AS probability
  FROM tx GROUP BY code),
basket_probs AS (
  SELECT code, count(*)::BIGINT AS baskets,
         count(*)::DOUBLE / (SELECT count(DISTINCT patient) FROM tx) AS probability
  FROM items GROUP BY code),
scored AS (
  SELECT c.size, c.antecedent, c.consequent, c.support,
         c.support::DOUBLE / c.antecedent_support AS confidence,
         c.support::DOUBLE / c.antecedent_support - p.probability AS interest,
         (c.support::DOUBLE / c.antecedent_support) / p.probability AS lift
  FROM cand2 c JOIN row_probs p ON p.code = c.consequent),
normed AS (
  SELECT *, CASE WHEN max(lift) OVER w > min(lift) OVER w
                 THEN (lift - min(lift) OVER w) / (max(lift) OVER w - min(lift) OVER w)
                 ELSE 1.0 END AS norm_lift
  FROM scored WINDOW w AS (PARTITION BY size)),
scored_b AS (
  SELECT c.size, c.antecedent, c.consequent, c.support,
         c.support::DOUBLE / c.antecedent_support AS confidence,
         c.support::DOUBLE / c.antecedent_support - p.probability AS interest,
         (c.support::DOUBLE / c.antecedent_support) / p.probability AS lift
  FROM cand2 c JOIN basket_probs p ON p.code = c.consequent),
normed_b AS (
  SELECT *, CASE WHEN max(lift) OVER w > min(lift) OVER w
                 THEN (lift - min(lift) OVER w) / (max(lift) OVER w - min(lift) OVER w)
                 ELSE 1.0 END AS norm_lift
  FROM scored_b WINDOW w AS (PARTITION BY size)),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY size ORDER BY norm_lift DESC, antecedent, consequent) AS rank
  FROM normed WHERE norm_lift >= {DEFAULT_MIN_NORM_LIFT})
"""


READ_CONDITION_ROWS_SQL = _sql_prefix() + "SELECT patient, code FROM tx"
REJECTED_CONDITION_ROWS_SQL = (
    _sql_prefix()
    + "SELECT timezone('UTC', start) AS start, timezone('UTC', stop) AS stop, patient, encounter, code, description,"
    + " reason FROM cls WHERE reason IS NOT NULL"
)
PATIENT_CONDITION_BASKETS_SQL = _sql_prefix() + "SELECT patient, list_sort(list(code)) AS codes FROM items GROUP BY patient"
FREQUENT_CONDITIONS_SQL = _sql_prefix() + "SELECT code, support FROM f1"
FREQUENT_CONDITION_PAIRS_SQL = _sql_prefix() + "SELECT code_a, code_b, support FROM f2"
FREQUENT_CONDITION_TRIPLES_SQL = _sql_prefix() + "SELECT code_a, code_b, code_c, support FROM f3"
FREQUENT_ITEMSET_COUNTS_SQL = _sql_prefix() + """
SELECT s.size::INTEGER AS size, count(t.size)::BIGINT AS itemsets
FROM (VALUES (1), (2), (3)) s(size) LEFT JOIN sets t ON t.size = s.size GROUP BY s.size
"""
TOP_FREQUENT_ITEMSETS_SQL = _sql_prefix() + f"""
SELECT size::INTEGER AS size, rank::INTEGER AS rank, items, support FROM (
  SELECT *, row_number() OVER (PARTITION BY size ORDER BY support DESC, items) AS rank FROM sets)
WHERE rank <= {DEFAULT_TOP_N}
"""
CONDITION_ROW_PROBABILITIES_SQL = _sql_prefix() + "SELECT code, row_count, probability FROM row_probs"
CONDITION_BASKET_PROBABILITIES_SQL = _sql_prefix() + "SELECT code, baskets, probability FROM basket_probs"
CANDIDATE_CONDITION_RULES_SQL = (
    _sql_prefix() + "SELECT size::INTEGER AS size, antecedent, consequent, support, antecedent_support FROM cand2"
)
SCORED_CONDITION_RULES_SQL = (
    _sql_prefix()
    + "SELECT size::INTEGER AS size, antecedent, consequent, support, confidence, interest, lift FROM scored"
)
NORMALIZED_RULE_LIFT_SQL = (
    _sql_prefix() + "SELECT size::INTEGER AS size, antecedent, consequent, support, lift, norm_lift FROM normed"
)
SELECTED_CONDITION_RULES_SQL = _sql_prefix() + """
SELECT size::INTEGER AS size, antecedent, consequent, support, rank::INTEGER AS rank,
       confidence, interest, lift, norm_lift FROM kept
"""
BASKET_BASIS_RULES_SQL = _sql_prefix() + f"""
SELECT size::INTEGER AS size, antecedent, consequent, support, confidence, interest, lift, norm_lift
FROM normed_b WHERE norm_lift >= {DEFAULT_MIN_NORM_LIFT}
"""
CONDITION_BASKET_MINING_JOB_SQL = _sql_prefix() + """
SELECT size::INTEGER AS size, antecedent, consequent, support, confidence, interest, lift, norm_lift FROM kept
"""
PATIENT_CONDITION_SUGGESTIONS_SQL = _sql_prefix() + """,
held AS (SELECT patient, list(code) AS codes FROM items GROUP BY patient)
SELECT patient, consequent AS code, count(*)::BIGINT AS rule_count, max(confidence) AS confidence
FROM held JOIN kept ON list_has_all(codes, antecedent) AND NOT list_contains(codes, consequent)
GROUP BY 1, 2
"""
CONDITION_ONSET_ORDER_SQL = _sql_prefix() + """,
onsets AS (
  SELECT patient, CAST(sc AS BIGINT) AS code, min(start) AS onset
  FROM cls WHERE reason IS NULL AND start IS NOT NULL GROUP BY 1, 2)
SELECT a.code AS code_a, b.code AS code_b, count(*)::BIGINT AS patients,
       count_if(a.onset < b.onset)::BIGINT AS a_first, count_if(b.onset < a.onset)::BIGINT AS b_first,
       count_if(a.onset = b.onset)::BIGINT AS same_time
FROM onsets a JOIN onsets b ON a.patient = b.patient AND a.code < b.code GROUP BY 1, 2
"""
WRITE_ITEMSET_REPORT_SQL = _sql_prefix() + f"""
SELECT size::INTEGER AS size, rank::INTEGER AS rank,
       CASE WHEN size = 1 THEN items[1]::VARCHAR
            ELSE '(' || array_to_string(items, ', ') || ')' END AS itemset,
       support FROM (
  SELECT *, row_number() OVER (PARTITION BY size ORDER BY support DESC, items) AS rank FROM sets)
WHERE rank <= {DEFAULT_TOP_N}
"""
WRITE_RULE_REPORT_SQL = _sql_prefix() + """
SELECT size::INTEGER AS size, rank::INTEGER AS rank,
       CASE WHEN size = 2 THEN '(' || antecedent[1]::VARCHAR || ',)'
            ELSE '(' || array_to_string(antecedent, ', ') || ')' END || '->' || consequent::VARCHAR AS rule,
       norm_lift, lift, confidence, interest FROM kept
"""


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_condition_table(spark, table_path(base, "conditions"))


def _tx(spark: SparkSession, base: str) -> DataFrame:
    return valid_transactions(_raw(spark, base))


def _itemsets(tx: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    return I.frequent_itemsets(tx, min_support, 3, "patient", "code")


def _rule_probabilities(tx: DataFrame, basis: str = "rows") -> DataFrame:
    return R.item_probabilities(tx, basis, "patient", "code")


def read_condition_rows(spark: SparkSession, base: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid ``(patient, code)`` transactions; the rejected rows are written to a quarantine table first."""
    quarantine = quarantine_path or scratch_path(spark, "condition-quarantine")
    return read_transactions(spark, table_path(base, "conditions"), "parquet", quarantine)


def rejected_condition_rows(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine side output: rejected rows with their reason."""
    return rejected_rows(_raw(spark, base))


def patient_condition_baskets(spark: SparkSession, base: str) -> DataFrame:
    """One basket of distinct codes per patient."""
    return I.build_baskets(_tx(spark, base), "patient", "code").select(
        F.col("basket").alias("patient"), F.col("items").alias("codes")
    )


def frequent_conditions(spark: SparkSession, base: str, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Codes in at least ``min_support`` baskets."""
    items = I.basket_items(_tx(spark, base), "patient", "code")
    return I.frequent_items(items, min_support).select(F.col("item").alias("code"), "support")


def frequent_condition_pairs(spark: SparkSession, base: str, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Code pairs in at least ``min_support`` baskets."""
    items = checkpointed(I.basket_items(_tx(spark, base), "patient", "code"))
    pairs = I.frequent_pairs(items, I.frequent_items(items, min_support), min_support)
    return pairs.select(F.col("item_a").alias("code_a"), F.col("item_b").alias("code_b"), "support")


def frequent_condition_triples(spark: SparkSession, base: str, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Code triples in at least ``min_support`` baskets."""
    items = checkpointed(I.basket_items(_tx(spark, base), "patient", "code"))
    pairs = checkpointed(I.frequent_pairs(items, I.frequent_items(items, min_support), min_support))
    triples = I.frequent_triples(items, pairs, min_support)
    return triples.select(
        F.col("item_a").alias("code_a"), F.col("item_b").alias("code_b"), F.col("item_c").alias("code_c"), "support"
    )


def _sizes(spark: SparkSession) -> DataFrame:
    return spark.range(1, 4).select(F.col("id").cast("int").alias("size"))


def frequent_itemset_counts(spark: SparkSession, base: str, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Number of frequent code sets of each size 1 to 3."""
    return I.itemset_counts(_itemsets(_tx(spark, base), min_support), _sizes(spark))


def top_frequent_itemsets(
    spark: SparkSession, base: str, min_support: int = DEFAULT_MIN_SUPPORT, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """The ``top_n`` most frequent code sets of each size."""
    return I.top_itemsets(_itemsets(_tx(spark, base), min_support), top_n)


def condition_row_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Each code's share of valid rows."""
    return _rule_probabilities(_tx(spark, base), "rows").select(
        F.col("item").alias("code"), F.col("count").alias("row_count"), "probability"
    )


def condition_basket_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Each code's share of patient baskets."""
    return _rule_probabilities(_tx(spark, base), "baskets").select(
        F.col("item").alias("code"), F.col("count").alias("baskets"), "probability"
    )


def _candidates(spark: SparkSession, base: str, min_support: int) -> tuple[DataFrame, DataFrame]:
    tx = checkpointed(_tx(spark, base))
    return tx, R.candidate_rules(_itemsets(tx, min_support))


def candidate_condition_rules(spark: SparkSession, base: str, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Every single-consequent rule of frequent pairs and triples."""
    return _candidates(spark, base, min_support)[1]


def scored_condition_rules(spark: SparkSession, base: str, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Candidate rules with confidence, interest and row-based lift."""
    tx, cand = _candidates(spark, base, min_support)
    scored = R.score_rules(cand, _rule_probabilities(tx, "rows"))
    return scored.select("size", "antecedent", "consequent", "support", "confidence", "interest", "lift")


def normalized_rule_lift(spark: SparkSession, base: str, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Candidate rules with lift scaled to 0..1 within each size."""
    tx, cand = _candidates(spark, base, min_support)
    normed = R.normalize_lift(R.score_rules(cand, _rule_probabilities(tx, "rows")))
    return normed.select("size", "antecedent", "consequent", "support", "lift", "norm_lift")


def _selected(spark: SparkSession, base: str, min_support: int, min_norm_lift: float, basis: str) -> DataFrame:
    tx, cand = _candidates(spark, base, min_support)
    return R.select_rules(R.normalize_lift(R.score_rules(cand, _rule_probabilities(tx, basis))), min_norm_lift)


def selected_condition_rules(
    spark: SparkSession, base: str, min_support: int = DEFAULT_MIN_SUPPORT, min_norm_lift: float = DEFAULT_MIN_NORM_LIFT
) -> DataFrame:
    """Rules reaching the normalised-lift threshold, ranked within each size."""
    sel = _selected(spark, base, min_support, min_norm_lift, "rows")
    return sel.select(
        "size", "antecedent", "consequent", "support", "rank", "confidence", "interest", "lift", "norm_lift"
    )


def basket_basis_rules(
    spark: SparkSession, base: str, min_support: int = DEFAULT_MIN_SUPPORT, min_norm_lift: float = DEFAULT_MIN_NORM_LIFT
) -> DataFrame:
    """Selected rules with lift from basket-based probabilities."""
    sel = _selected(spark, base, min_support, min_norm_lift, "baskets")
    return sel.select("size", "antecedent", "consequent", "support", "confidence", "interest", "lift", "norm_lift")


def run_condition_basket_mining_job(
    spark: SparkSession,
    input_path: str,
    itemset_report_path: str,
    rule_report_path: str,
    min_support: int = DEFAULT_MIN_SUPPORT,
    top_n: int = DEFAULT_TOP_N,
    min_norm_lift: float = DEFAULT_MIN_NORM_LIFT,
    quarantine_path: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Mine code sets of size 1 to 3, derive and select rules, and write both reports.

    Rejected rows are written to ``quarantine_path`` (default: beside the rule report).
    Returns the kept rules.
    """
    quarantine = quarantine_path or rule_report_path.rstrip("/") + "-quarantine"
    tx = checkpointed(read_transactions(spark, input_path, fmt, quarantine))
    sets = checkpointed(_itemsets(tx, min_support))
    reports.write_itemset_report(spark, I.top_itemsets(sets, top_n), itemset_report_path, top_n, [1, 2, 3])
    rules = checkpointed(R.association_rules(sets, _rule_probabilities(tx, "rows"), min_norm_lift))
    reports.write_rule_report(spark, rules, rule_report_path, [2, 3])
    return rules.select("size", "antecedent", "consequent", "support", "confidence", "interest", "lift", "norm_lift")


def condition_basket_mining_job(spark: SparkSession, base: str) -> DataFrame:
    """The mining job over ``conditions`` with default thresholds, reports in scratch locations."""
    return run_condition_basket_mining_job(
        spark,
        table_path(base, "conditions"),
        scratch_path(spark, "itemset-report"),
        scratch_path(spark, "rule-report"),
    )


def write_itemset_report(spark: SparkSession, base: str) -> DataFrame:
    """The itemset report written and parsed back."""
    path = scratch_path(spark, "itemset-report")
    sets = _itemsets(_tx(spark, base))
    reports.write_itemset_report(spark, I.top_itemsets(sets, DEFAULT_TOP_N), path, DEFAULT_TOP_N, [1, 2, 3])
    return reports.read_itemset_report(spark, path)


def write_rule_report(spark: SparkSession, base: str) -> DataFrame:
    """The rule report written and parsed back."""
    path = scratch_path(spark, "rule-report")
    reports.write_rule_report(spark, _selected(spark, base, DEFAULT_MIN_SUPPORT, DEFAULT_MIN_NORM_LIFT, "rows"), path, [2, 3])
    return reports.read_rule_report(spark, path)


def approx_condition_patient_counts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct patients of every code, from per-code sketches."""
    return approx_distinct_per_key(_tx(spark, base), "code", "patient", "patients")


def approx_frequent_conditions(spark: SparkSession, base: str, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Codes whose estimated patient count reaches ``min_support``, in one pass."""
    return approx_frequent(_tx(spark, base), "code", "patient", min_support, "support")


def patient_condition_suggestions(
    spark: SparkSession, base: str, min_support: int = DEFAULT_MIN_SUPPORT, min_norm_lift: float = DEFAULT_MIN_NORM_LIFT
) -> DataFrame:
    """Conditions that the selected rules suggest for a patient who has no record of them.

    A rule applies if the patient has its whole antecedent but not its consequent.
    Returns ``patient, code``, the number of applying rules and their greatest confidence.
    """
    rules = checkpointed(_selected(spark, base, min_support, min_norm_lift, "rows").select("antecedent", "consequent", "confidence"))
    by_antecedent, _ = broadcast_if_small(rules.groupBy("antecedent").agg(F.collect_list(F.struct("consequent", "confidence")).alias("rules")))
    baskets = I.build_baskets(_tx(spark, base), "patient", "code").select("basket", F.array_sort("items").alias("items"))
    # A basket looks up its own codes and pairs of codes, so it meets only rules whose antecedent it holds.
    pairs = F.flatten(F.transform("items", lambda a: F.transform(F.filter("items", lambda b: b > a), lambda b: F.array(a, b))))
    held = baskets.select("basket", "items", F.explode(F.concat(F.transform("items", lambda a: F.array(a)), pairs)).alias("antecedent"))
    new = F.filter("rules", lambda rule: ~F.array_contains("items", rule["consequent"]))
    applying = held.join(by_antecedent, "antecedent").select("basket", F.inline(new))
    return applying.groupBy(F.col("basket").alias("patient"), F.col("consequent").alias("code")).agg(
        F.count(F.lit(1)).alias("rule_count"), F.max("confidence").alias("confidence")
    )


def condition_onset_order(spark: SparkSession, base: str) -> DataFrame:
    """For every two codes with an onset in the same patients, how often each comes first.

    An onset is the earliest start of a code in a patient's valid rows. Rows are reduced
    to one per patient and code before codes meet, so repeated rows change nothing.
    """
    dated = _raw(spark, base).select("patient", parsed_code("code").alias("code"), "start").dropna(subset=["code", "start"])
    onsets = checkpointed(dated.groupBy("patient", "code").agg(F.min("start").alias("onset")))
    a = onsets.select("patient", F.col("code").alias("code_a"), F.col("onset").alias("onset_a"))
    b = onsets.select("patient", F.col("code").alias("code_b"), F.col("onset").alias("onset_b"))
    return a.join(b, "patient").where("code_a < code_b").groupBy("code_a", "code_b").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("onset_a") < F.col("onset_b")).alias("a_first"),
        F.count_if(F.col("onset_b") < F.col("onset_a")).alias("b_first"),
        F.count_if(F.col("onset_a") == F.col("onset_b")).alias("same_time"),
    )
