"""SimHash groups against comparing every pair, and the bit-sliced comparison on planted distances."""

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash
from quarry.llm.tiles import in_tiles


def plain_fingerprint(text, size=4):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """Smallest reachable id for each id of ``{id: fingerprint}``."""
    name = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if name[b] < name[a] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    name[a], changed = name[b], True
    return name


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 500, n)) for n in (30, 80, 200, 400, 5, 3)]
    texts = [None, "", " \n", "One", "one", "Ünï Ünï", "A b\tC\x0bd e"] + base
    for t in base:
        for k in range(8):  # near copies with a changed word
            words = t.split()
            words[int(rng.integers(len(words)))] = f"new{k}"
            texts += [" ".join(words), t.upper()]
    docs = spark.createDataFrame([(i * 3 % 1000, t, "x") for i, t in enumerate(texts, 1)], "doc_id long, text string, fingerprint string")
    prints = {i * 3 % 1000: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    want = plain_components(prints, 4)
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert 1 < len(set(want.values())) < len(prints) - 20
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_close_pairs_equal_a_comparison_of_all_pairs():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**63, 300, dtype=np.uint64)
    for i in range(0, 300, 3):
        for bit in rng.integers(0, 64, i % 8):
            prints[i] = prints[i // 2] ^ (np.uint64(1) << np.uint64(bit))
    for radius in (0, 1, 4, 7):
        found = {(int(i), int(j)) for a, b in simhash.close_pairs(prints, np.zeros(300, int), radius, blocks=50) for i, j in zip(a, b)}
        assert found == {(i, j) for i in range(300) for j in range(i + 1, 300) if int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_band_masks_share_a_band_for_any_close_pair():
    rng = np.random.default_rng(2)
    for count in (10, 10**8, 10**12):
        masks = simhash._band_masks(count, 4)
        for _ in range(500):
            flipped = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(not flipped & m for m in masks)


def test_a_large_key_is_cut_into_tiles_that_join_all_its_rows(spark):
    df = spark.range(60).select((F.col("id") % 2 * 5).alias("key"), F.col("id").alias("item")).where("key = 0 or item < 4")
    tiles = {}
    for r in in_tiles(df, "key", "item", limit=7).collect():
        tiles.setdefault(r.tile, set()).add((r["item"] % 2 * 5, r["item"]))
    together = {(a, b) for t in tiles.values() for a in t for b in t}
    rows = [(r.key, r["item"]) for r in df.collect()]
    assert all((a, b) in together for a in rows for b in rows if a[0] == b[0]) and len(tiles) > 2
    assert all(len({k for k, _ in t}) == 1 for t in tiles.values())


def test_repeated_rows_nulls_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicates(spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "a b c"), (None, "q r s t u v")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4), (4, 4)]


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_null(spark):
    one, two, three = "a b c d e f", "q r s t u v", "k l m n o p"
    rows = [(4, one, 1), (4, one, 2), (9, one, 3), (None, one, 4), (None, two, 5), (None, two, 6), (4, three, 7), (5, three, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, two), (4, one), (4, three)]
