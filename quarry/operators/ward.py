"""Ward hierarchical clustering, exact, by rounds of reciprocal nearest neighbours.

The Ward cost of merging clusters a and b is ``na*nb/(na+nb) * |ca - cb|^2``.
Ward linkage is reducible, so merging every pair of clusters that are each
other's nearest neighbour in the same round yields the same tree as merging one
pair at a time. Equal points are merged ahead of the rounds. A round runs on Spark:

1. Live clusters ``(rep, size, centroid)`` lie in blocks around some of their
   centroids. Every cluster that has no neighbour yet looks for the nearest one in
   its own block first. That cost then rules out blocks that are too far away, and
   only the others are searched. No pair rows are emitted; a task holds one block.
2. Reciprocal pairs merge. Merging never brings a cluster closer than its
   neighbour, so a neighbour is kept until one of the two merges.

Pairs of equal cost are ordered by a hash that both sides share, so that many of
them merge in one round.

A cluster is identified by ``(rep, size)``: ``rep`` is its smallest point id, and
the cluster holding a given point only grows, so the pair is unique over the
tree. Once the live set is at most ``driver_bound`` clusters (model-sized), the
remaining merges run on the driver with the nearest-neighbour chain algorithm.

Cuts: removing the top ``k - 1`` merges by cost leaves ``k`` subtrees. Each
point finds its subtree root for the largest ``k`` by pointer jumping over the
parent table (logarithmic in the tree depth), and smaller cuts are unions of
those subtrees, worked out from the few top merges. Clusters of a cut are
numbered by their smallest point id, which is their ``rep``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ranking import global_rank
from quarry.functions.vectors import dim_aggs
from quarry.operators.blocks import close_candidates, search_blocks
from quarry.session import checkpointed, scratch_path

MERGE_SCHEMA = (
    "a_rep bigint, a_size bigint, b_rep bigint, b_size bigint, cost double, rep bigint, size bigint"
)
_NEIGHBOUR = "rep bigint, size bigint, cost double, tie bigint, nn_rep bigint, nn_size bigint"


def _pair_order(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number for each pair of clusters that does not depend on which of them comes first."""
    with np.errstate(over="ignore"):
        low, high = np.minimum(a, b).astype(np.uint64), np.maximum(a, b).astype(np.uint64)
        mixed = (low * np.uint64(0x9E3779B97F4A7C15) ^ high) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) >> np.uint64(1)).astype(np.int64)


def _nearest(rep, size, centroid, other_rep, other_size, other_centroid, bound) -> pa.RecordBatch:
    """For each cluster the nearest other one, if there is any that costs no more than ``bound``."""
    weight = size[:, None] * other_size[None, :] / (size[:, None] + other_size[None, :])
    i, j, cost = close_candidates(centroid, other_centroid, weight, rep[:, None] != other_rep[None, :])
    near_enough = cost <= bound[i]
    i, j, cost = i[near_enough], j[near_enough], cost[near_enough]
    tie = _pair_order(rep[i], other_rep[j])
    order = np.lexsort((tie, cost, i))
    first = order[np.r_[True, np.diff(i[order]) > 0][: len(order)]]
    i, j = i[first], j[first]
    columns = [rep[i], size[i], cost[first], tie[first], other_rep[j], other_size[j]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["rep", "size", "cost", "tie", "nn_rep", "nn_size"])


def nearest_neighbours(live: DataFrame, n_live: int, block_rows: int = 2048) -> DataFrame:
    """``(rep, size, cost, tie, nn_rep, nn_size)``: the Ward-nearest other cluster of each live cluster that is ``open``.

    ``live`` has ``rep, size, centroid, open``. Among equal costs the least ``tie`` counts.
    """
    found = search_blocks(live, n_live, block_rows, _nearest, _NEIGHBOUR, F.col("cost"))
    best = found.groupBy("rep", "size").agg(F.min(F.struct("cost", "tie", "nn_rep", "nn_size")).alias("b"))
    return best.select("rep", "size", "b.*")


def _reciprocal_pairs(live: DataFrame) -> DataFrame:
    """The merges of a round: clusters that are each other's nearest neighbour."""
    a, b = live.alias("a"), live.alias("b")
    mutual = (
        (F.col("a.nn_rep") == F.col("b.rep")) & (F.col("a.nn_size") == F.col("b.size"))
        & (F.col("b.nn_rep") == F.col("a.rep")) & (F.col("b.nn_size") == F.col("a.size")) & (F.col("a.rep") < F.col("b.rep"))
    )
    return a.join(b, mutual).select(
        F.col("a.rep").alias("a_rep"), F.col("a.size").alias("a_size"), F.col("b.rep").alias("b_rep"), F.col("b.size").alias("b_size"),
        F.col("a.cost").alias("cost"), F.col("a.rep").alias("rep"), (F.col("a.size") + F.col("b.size")).alias("size"),
    )


def _merge(live: DataFrame, merges: DataFrame, dim: int) -> DataFrame:
    """The live clusters after ``merges``; those whose neighbour has merged are without one."""
    merged = merges.selectExpr("a_rep AS rep", "a_size AS size", "a_rep AS to_rep").union(merges.selectExpr("b_rep", "b_size", "a_rep"))
    lost = merged.selectExpr("rep AS nn_rep", "size AS nn_size", "true AS lost")
    moved = live.join(merged, ["rep", "size"], "left").join(lost, ["nn_rep", "nn_size"], "left")
    kept = [F.when(F.col("lost").isNull(), F.col(c)).alias(c) for c in ("cost", "nn_rep", "nn_size")]
    stay = moved.where("to_rep IS NULL").select("rep", "size", "centroid", *kept)
    total = F.sum("size").cast("double")
    means = F.array(*[F.sum(F.col("centroid")[i] * F.col("size")) / total for i in range(dim)])
    new = moved.where("to_rep IS NOT NULL").groupBy("to_rep").agg(F.sum("size").alias("size"), means.alias("centroid"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("cost", "double"), ("nn_rep", "bigint"), ("nn_size", "bigint"))]
    return stay.union(new.select(F.col("to_rep").alias("rep"), "size", "centroid", *nothing))


def merge_equal_points(clusters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merges at cost 0 that join equal points one by one to the one with the smallest id, and the clusters left.

    Clusters of more than one point are left alone.
    """
    points = clusters.where("size = 1")
    groups = points.groupBy("centroid").agg(F.min("rep").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = checkpointed(groups)
    if not groups.head(1):
        return clusters.sparkSession.createDataFrame([], MERGE_SCHEMA), clusters
    equal = points.join(groups, "centroid").select("first", "rep")
    ranked = checkpointed(global_rank(equal, [F.col("first"), F.col("rep")], "place", "first"))
    merges = ranked.where("place > 1").selectExpr(
        "first AS a_rep", "place - 1 AS a_size", "rep AS b_rep", "1L AS b_size", "0D AS cost", "first AS rep", "place AS size"
    )
    rest = clusters.join(ranked.where("place > 1").select("rep"), "rep", "left_anti").join(groups.selectExpr("first AS rep", "n"), "rep", "left")
    return merges, rest.select("rep", F.coalesce("n", "size").alias("size"), "centroid")


def _nn_chain(reps: np.ndarray, sizes: np.ndarray, cents: np.ndarray) -> list[tuple]:
    """Sequential Ward merges of a model-sized set by the nearest-neighbour chain algorithm."""
    m = len(reps)
    rep = reps.astype(np.int64).copy()
    size = sizes.astype(np.float64).copy()
    cent = cents.astype(np.float64).copy()
    active = np.ones(m, dtype=bool)
    out = []

    def costs(i):
        diff = cent - cent[i]
        c = size * size[i] / (size + size[i]) * (diff * diff).sum(1)
        c[~active] = np.inf
        c[i] = np.inf
        return c

    def nearest(i):
        c = costs(i)
        best = c.min()
        cand = np.nonzero(c == best)[0]
        return int(cand[np.argmin(rep[cand])]), float(best)

    chain: list[int] = []
    remaining = m
    while remaining > 1:
        if not chain:
            chain.append(int(np.nonzero(active)[0][0]))
        i = chain[-1]
        j, cij = nearest(i)
        if len(chain) > 1 and j == chain[-2]:
            chain.pop()
            chain.pop()
            a, b = (i, j) if rep[i] < rep[j] else (j, i)
            out.append((int(rep[a]), int(size[a]), int(rep[b]), int(size[b]), cij, int(rep[a]), int(size[a] + size[b])))
            cent[a] = (size[a] * cent[a] + size[b] * cent[b]) / (size[a] + size[b])
            size[a] = size[a] + size[b]
            active[b] = False
            remaining -= 1
        else:
            chain.append(j)
    return out


def ward_tree(
    spark: SparkSession,
    clusters: DataFrame,
    driver_bound: int = 1024,
    block_rows: int = 2048,
    work_dir: str | None = None,
) -> DataFrame:
    """All merges of the Ward tree over ``clusters(rep, size, centroid)``, ranked by cost.

    Starting clusters may be points (size 1) or weighted micro-clusters. Returns
    ``(merge_rank, cost, a_rep, a_size, b_rep, b_size, rep, size)``.
    """
    work = work_dir or scratch_path(spark, "ward")

    def stored(table: DataFrame, name: str) -> DataFrame:
        """Written and read again; unlike a checkpoint, this also frees the planner of the sizes it has guessed over all rounds."""
        table.write.parquet(f"{work}/{name}")
        return spark.read.schema(table.schema).parquet(f"{work}/{name}")

    equal, clusters = merge_equal_points(checkpointed(clusters.select("rep", "size", "centroid")))
    equal.write.parquet(f"{work}/merges/round=-1")
    unknown = {"cost": "double", "nn_rep": "bigint", "nn_size": "bigint"}
    live = stored(clusters.select("*", *[F.lit(None).cast(t).alias(c) for c, t in unknown.items()]), "start")
    n_live, searched_all, rounds = live.count(), True, 0
    dim = len(live.first()["centroid"]) if n_live else 0
    while n_live > driver_bound:
        found = nearest_neighbours(live.withColumn("open", F.col("nn_rep").isNull()), n_live, block_rows).drop("tie")
        new = {c: F.coalesce(F.col(f"f.{c}"), F.col(f"l.{c}")).alias(c) for c in unknown}
        same = (F.col("l.rep") == F.col("f.rep")) & (F.col("l.size") == F.col("f.size"))
        live = stored(live.alias("l").join(found.alias("f"), same, "left").select("l.rep", "l.size", "l.centroid", *new.values()), f"searched-{rounds}")
        merges = stored(_reciprocal_pairs(live), f"merges/round={rounds}")
        live, before, rounds = stored(_merge(live, merges, dim), f"merged-{rounds}"), n_live, rounds + 1
        n_live = live.count()
        if n_live == before:  # kept neighbours of equal cost can go round in circles, new ones cannot
            if searched_all:
                raise RuntimeError("no clusters merged; are there coordinates that are not finite?")
            live = live.select("rep", "size", "centroid", *[F.lit(None).cast(t).alias(c) for c, t in unknown.items()])
        searched_all = n_live == before
    rows = live.select("rep", "size", "centroid").collect()
    if len(rows) > 1:
        final = _nn_chain(*(np.array([r[i] for r in rows]) for i in range(3)))
        spark.createDataFrame(final, MERGE_SCHEMA).write.parquet(f"{work}/merges/round={rounds}")
    all_merges = spark.read.schema(MERGE_SCHEMA).parquet(f"{work}/merges").select(equal.columns)
    # Equal points by id; among other equal costs, smaller clusters first, as larger ones may consist of them.
    order = [F.col("cost"), F.when(F.col("cost") == 0, F.col("rep")), F.col("size"), F.col("rep")]
    ranked = global_rank(all_merges, order, "merge_rank")
    return ranked.withColumn("merge_rank", F.col("merge_rank").cast("int"))


def points_as_clusters(points: DataFrame, id_col: str = "track_id") -> DataFrame:
    """Single points as clusters of size 1."""
    return points.select(F.col(id_col).alias("rep"), F.lit(1).cast("bigint").alias("size"), F.col("features").alias("centroid"))


def weighted_clusters(labelled: DataFrame, dim: int, id_col: str = "track_id") -> DataFrame:
    """Micro-clusters of a labelling as weighted clusters: smallest id, size and centroid."""
    return labelled.groupBy("cluster_id").agg(
        F.min(id_col).alias("rep"), F.count(F.lit(1)).alias("size"), dim_aggs("features", dim, F.avg).alias("centroid")
    ).select("rep", "size", "centroid")


def _cut_roots(top: list, n_clusters: int, ks: list[int]) -> tuple[set, dict]:
    """From the top merges (highest cost first), the subtree roots at each cut k.

    Returns the roots at the largest k and, for every k, a map root -> cut root.
    """
    kmax = max(ks)
    removed = top[: kmax - 1]
    removed_keys = {(m["rep"], m["size"]) for m in removed}
    roots_max = set()
    for m in removed:
        for child in ((m["a_rep"], m["a_size"]), (m["b_rep"], m["b_size"])):
            if child not in removed_keys:
                roots_max.add(child)
    if not removed:
        roots_max = set()
    parent = {}
    for m in removed:
        parent[(m["a_rep"], m["a_size"])] = (m["rep"], m["size"])
        parent[(m["b_rep"], m["b_size"])] = (m["rep"], m["size"])
    per_k = {}
    for k in ks:
        kept_removed = {(m["rep"], m["size"]) for m in top[: k - 1]}
        mapping = {}
        for r in roots_max:
            x = r
            # Climb while the parent merge is not removed at this k.
            while x in parent and parent[x] not in kept_removed:
                x = parent[x]
            mapping[r] = x
        per_k[k] = mapping
    return roots_max, per_k


def cut_labels(spark: SparkSession, clusters: DataFrame, merges: DataFrame, ks: list[int], id_col: str = "track_id") -> DataFrame:
    """``(k, id, cluster_id)`` for every starting cluster and every k in ``ks``.

    ``clusters`` holds the starting clusters ``(rep, size)``; cuts are numbered
    0..k-1 by smallest id (their rep).
    """
    n = clusters.count()
    ks = sorted({k for k in ks if 1 <= k <= n})
    if not ks:
        return spark.createDataFrame([], f"k int, rep bigint, cluster_id int")
    kmax = max(ks)
    top = [r.asDict() for r in merges.orderBy(F.col("merge_rank").desc()).limit(max(kmax - 1, 0)).collect()]
    if kmax == 1 or not top:
        every_k = F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k")
        return clusters.select(every_k, "rep", F.lit(0).alias("cluster_id"))
    roots_max, per_k = _cut_roots(top, n, ks)
    removed_keys = {(m["rep"], m["size"]) for m in top}
    # Parent table of every node except those of the removed top merges.
    child = merges.select(F.col("a_rep").alias("c_rep"), F.col("a_size").alias("c_size"), "rep", "size").unionByName(
        merges.select(F.col("b_rep").alias("c_rep"), F.col("b_size").alias("c_size"), "rep", "size")
    )
    roots_df = spark.createDataFrame([(int(a), int(b)) for a, b in roots_max], "r_rep bigint, r_size bigint")
    parent = child.join(
        F.broadcast(roots_df), (F.col("c_rep") == F.col("r_rep")) & (F.col("c_size") == F.col("r_size")), "left"
    ).select(
        "c_rep",
        "c_size",
        F.when(F.col("r_rep").isNotNull(), F.col("c_rep")).otherwise(F.col("rep")).alias("a_rep"),
        F.when(F.col("r_rep").isNotNull(), F.col("c_size")).otherwise(F.col("size")).alias("a_size"),
    )
    # Drop the nodes of removed merges: their ancestors are removed merges too.
    removed_df = spark.createDataFrame([(int(a), int(b)) for a, b in removed_keys], "x_rep bigint, x_size bigint")
    jump = checkpointed(
        parent.join(
            F.broadcast(removed_df), (F.col("c_rep") == F.col("x_rep")) & (F.col("c_size") == F.col("x_size")), "left_anti"
        )
    )
    for _ in range(64):
        nxt = checkpointed(
            jump.alias("j")
            .join(
                jump.alias("p"),
                (F.col("j.a_rep") == F.col("p.c_rep")) & (F.col("j.a_size") == F.col("p.c_size")),
                "left",
            )
            .select(
                F.col("j.c_rep").alias("c_rep"),
                F.col("j.c_size").alias("c_size"),
                F.coalesce(F.col("p.a_rep"), F.col("j.a_rep")).alias("a_rep"),
                F.coalesce(F.col("p.a_size"), F.col("j.a_size")).alias("a_size"),
            )
        )
        changed = nxt.alias("n").join(jump.alias("o"), ["c_rep", "c_size"]).where(
            (F.col("n.a_rep") != F.col("o.a_rep")) | (F.col("n.a_size") != F.col("o.a_size"))
        ).limit(1).count()
        jump = nxt
        if changed == 0:
            break
    leaves = clusters.select(F.col("rep").alias("c_rep"), F.col("size").alias("c_size"))
    leaf_root = leaves.join(jump, ["c_rep", "c_size"], "left").select(
        F.col("c_rep").alias("rep"),
        F.coalesce("a_rep", "c_rep").alias("root_rep"),
        F.coalesce("a_size", "c_size").alias("root_size"),
    )
    rows = []
    for k, mapping in per_k.items():
        cut_reps = sorted({v[0] for v in mapping.values()})
        number = {r: i for i, r in enumerate(cut_reps)}
        for root, top_node in mapping.items():
            rows.append((k, int(root[0]), int(root[1]), number[top_node[0]]))
    table = spark.createDataFrame(rows, "k int, root_rep bigint, root_size bigint, cluster_id int")
    return leaf_root.join(F.broadcast(table), ["root_rep", "root_size"]).select("k", "rep", F.col("cluster_id").cast("int"))
