"""Plan checks: relational jobs stay in the JVM, scans read only what they use, and
FPGrowth agrees with the level-wise miner."""

from __future__ import annotations

import pytest
from pyspark.ml.fpm import FPGrowth

from quarry.operators import itemsets as I
from quarry.plans import baskets


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, b: baskets.top_frequent_itemsets(s, b, min_support=25),
    ],
)
def test_no_python_in_relational_plans(spark, sf0001, build):
    plan = _plan(build(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_transaction_scan_reads_two_columns(spark, sf0001):
    plan = _plan(baskets.read_condition_rows(spark, sf0001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "patient" in scan and "code" in scan and "description" not in scan and "encounter" not in scan


def test_fpgrowth_agrees(spark, sf001):
    from quarry.sources.conditions import read_condition_table, valid_transactions

    tx = valid_transactions(read_condition_table(spark, f"{sf001}/conditions.parquet"))
    ms = 25
    ours = {tuple(r["items"]): r["support"] for r in I.frequent_itemsets(tx, ms, 3, "patient", "code").collect()}
    baskets_df = I.build_baskets(tx, "patient", "code")
    n = baskets_df.count()
    fp = FPGrowth(itemsCol="items", minSupport=(ms - 0.5) / n, minConfidence=1.0).fit(baskets_df)
    theirs = {tuple(sorted(r["items"])): r["freq"] for r in fp.freqItemsets.collect() if len(r["items"]) <= 3}
    assert ours == theirs
