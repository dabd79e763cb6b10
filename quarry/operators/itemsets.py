"""Frequent itemsets of size 1 to 3 over baskets, by levels with Apriori pruning.

Support is an absolute number of baskets and thresholds are inclusive. Each
level counts candidates with a partial (map-side) aggregation, so a hot item
never lands on one task whole. Baskets are pruned to frequent items before pairs
are formed, and triples are only formed from items whose every pair is frequent:
a basket holding a frequent triple holds its three frequent pairs, so the counts
stay exact.

A pruned basket is an array of frequent items; its length is bounded by the
number of frequent items, not by the number of rows of its basket key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ranking import top_n_per_group
from quarry.functions.sizing import broadcast_if_small
from quarry.session import checkpointed


def basket_items(tx: DataFrame, basket_col: str = "basket", item_col: str = "item") -> DataFrame:
    """Distinct ``(basket, item)`` rows."""
    return tx.select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item")).distinct()


def build_baskets(tx: DataFrame, basket_col: str = "basket", item_col: str = "item") -> DataFrame:
    """One row per basket with its distinct items ascending."""
    return tx.groupBy(F.col(basket_col).alias("basket")).agg(
        F.array_sort(F.collect_set(F.col(item_col))).alias("items")
    )


def frequent_items(items: DataFrame, min_support: int) -> DataFrame:
    """``(item, support)`` for items in at least ``min_support`` baskets; ``items`` is distinct."""
    return (
        items.groupBy("item")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= F.lit(int(min_support)))
    )


def pruned_baskets(items: DataFrame, keep: DataFrame) -> DataFrame:
    """Baskets restricted to the items of ``keep``, as ascending arrays of two or more items."""
    keep_side, _ = broadcast_if_small(keep.select("item").distinct())
    kept = items.join(keep_side, "item", "left_semi")
    return (
        kept.groupBy("basket")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
        .where(F.size("items") >= 2)
    )


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """Every ascending pair ``(item_a, item_b)`` of each basket, one row per basket and pair."""
    first = baskets.select("basket", "items", F.posexplode("items").alias("i", "item_a"))
    return first.select(
        "basket",
        "item_a",
        F.explode(F.slice("items", F.col("i") + 2, F.size("items") - F.col("i") - 1)).alias("item_b"),
    )


def frequent_pairs(items: DataFrame, freq_items: DataFrame, min_support: int) -> DataFrame:
    """``(item_a, item_b, support)``, ``item_a < item_b``, in at least ``min_support`` baskets."""
    pairs = basket_pairs(pruned_baskets(items, freq_items))
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= F.lit(int(min_support)))
    )


def _neighbours(freq_pairs: DataFrame) -> DataFrame:
    """For each item, the larger items it forms a frequent pair with."""
    return freq_pairs.groupBy(F.col("item_a").alias("item")).agg(
        F.array_sort(F.collect_list("item_b")).alias("nbrs")
    )


def frequent_triples(items: DataFrame, freq_pairs: DataFrame, min_support: int) -> DataFrame:
    """``(item_a, item_b, item_c, support)``, ascending, in at least ``min_support`` baskets.

    Only candidates whose three pairs are frequent are generated: ``b`` is a
    frequent partner of ``a`` and ``c`` a frequent partner of both, all in the basket.
    """
    paired_items = freq_pairs.select(F.col("item_a").alias("item")).union(
        freq_pairs.select(F.col("item_b").alias("item"))
    )
    baskets = pruned_baskets(items, paired_items).where(F.size("items") >= 3)
    nb, _ = broadcast_if_small(_neighbours(freq_pairs))
    first = baskets.select("basket", "items", F.explode("items").alias("item"))
    with_a = first.join(nb, "item").select(
        "basket", F.col("item").alias("item_a"), F.array_intersect("nbrs", "items").alias("na")
    )
    second = with_a.select("basket", "item_a", "na", F.explode("na").alias("item"))
    with_b = second.join(nb, "item").select(
        "basket", "item_a", F.col("item").alias("item_b"), F.array_intersect("na", "nbrs").alias("cs")
    )
    triples = with_b.select("item_a", "item_b", F.explode("cs").alias("item_c"))
    return (
        triples.groupBy("item_a", "item_b", "item_c")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= F.lit(int(min_support)))
    )


def frequent_itemsets(
    tx: DataFrame, min_support: int = 1000, max_size: int = 3, basket_col: str = "basket", item_col: str = "item"
) -> DataFrame:
    """All frequent itemsets up to ``max_size`` as ``(size, items array, support)``.

    The distinct basket items and each level's result are read by the next
    level, so they are checkpointed: written once, with their lineage cut.
    """
    items = checkpointed(basket_items(tx, basket_col, item_col))
    ones = checkpointed(frequent_items(items, min_support))
    levels = [ones.select(F.lit(1).alias("size"), F.array("item").alias("items"), "support")]
    if max_size >= 2:
        twos = checkpointed(frequent_pairs(items, ones, min_support))
        levels.append(twos.select(F.lit(2).alias("size"), F.array("item_a", "item_b").alias("items"), "support"))
        if max_size >= 3:
            threes = frequent_triples(items, twos, min_support)
            levels.append(
                threes.select(F.lit(3).alias("size"), F.array("item_a", "item_b", "item_c").alias("items"), "support")
            )
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def itemset_counts(itemsets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Number of frequent itemsets of each size in ``sizes`` (a one-column ``size`` table), 0 when none."""
    counts = itemsets.groupBy("size").agg(F.count(F.lit(1)).alias("itemsets"))
    return F.broadcast(sizes).join(counts, "size", "left").select(
        F.col("size").cast("int"), F.coalesce("itemsets", F.lit(0)).cast("bigint").alias("itemsets")
    )


def top_itemsets(itemsets: DataFrame, top_n: int | None = 10) -> DataFrame:
    """The ``top_n`` most frequent sets of each size, ties by ascending items."""
    ranked = top_n_per_group(itemsets, ["size"], [F.col("support").desc(), F.col("items").asc()], top_n)
    return ranked.select("size", F.col("rank").cast("int"), "items", "support")
