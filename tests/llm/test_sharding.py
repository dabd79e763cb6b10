"""Sharding: slots have no gaps, weights are respected, and growth moves rows only into the new shard."""

import zlib

from pyspark.sql import functions as F

from quarry.llm.sharding import Shard, add_region, balanced_tree, shard_documents, shard_of

SCHEMA = "doc_id long, text string, shard string, slot string"


def test_growth_moves_rows_only_into_the_new_shard_and_slots_have_no_gaps(spark):
    texts = [None, "", "é", "a" * 70_000] + [f"text {i % 40}" for i in range(2000)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(5, "again", "x", "y"), (None, "z", "x", "y")] * 2, SCHEMA)
    tree = balanced_tree(8)
    rows = shard_documents(docs, tree, add_region(tree)).collect()
    assert len(rows) == docs.count()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    assert 0.05 < sum(r.grown_shard == 8 for r in rows) / len(rows) < 0.18
    for s in range(8):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots))) and len(slots) > 150
    by_id = {r.doc_id: r for r in rows if r.doc_id not in (None, 5)}
    assert all((by_id[i].size, by_id[i].text_crc32) == (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts) if i != 5)


def test_a_changed_weight_moves_rows_only_at_the_levels_above_it(spark):
    tree = balanced_tree(8)
    heavier = [Shard(s.region, s.rack, s.shard, 3.0 if s.shard == 0 else 1.0) for s in tree]
    ids = spark.range(4000)
    rows = ids.select(shard_of(F.col("id"), tree).alias("old"), shard_of(F.col("id"), heavier).alias("new")).collect()
    moved = {(r.old, r.new) for r in rows if r.old != r.new}
    assert moved and all(new in (0, 1, 2, 3) for _, new in moved)  # into the region whose weight rose
    assert not any(old in (2, 3) and new in (2, 3) for old, new in moved)  # the untouched rack keeps its draws
    assert 0.2 < sum(r.new == 0 for r in rows) / len(rows) < 0.4


def test_empty_table(spark):
    tree = balanced_tree(8)
    assert shard_documents(spark.createDataFrame([], SCHEMA), tree, add_region(tree)).count() == 0
