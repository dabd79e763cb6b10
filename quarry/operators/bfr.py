"""BFR clustering over disjoint batches of points, keeping clusters as (N, SUM, SUMSQ).

State between batches:

- DS, the k discard sets, and CS, the compression sets (mini-clusters), as
  summaries. They are model-sized and kept on the driver as NumPy arrays.
- Members ``(track_id, tier, cluster_id)`` of the points settled in each batch,
  written to the checkpoint folder; they never pass through the driver.
- RS, the retained points, written to the checkpoint folder after each batch.

A batch is routed against fixed summaries: a point joins its nearest DS if the
distance is below the limit, else its nearest CS if below the limit, else RS.
Then RS is compressed by k-means with 4k centres (groups of two or more become
new CS), and CS closer than the limit merge in one greedy pass in id order.
At the end every CS and then every RS point moves to its nearest DS with no
limit, and DS ids are renumbered 0..k-1 by their smallest member.

Each finished batch commits a state record with the current summaries and what the
batch has changed: its members and the CS that it merged. Earlier records are only read
again at the end, so a record does not grow with the number of batches. A restarted run
resumes after the last committed batch and gives the same result. Untouched summaries carry
over, every point is assigned exactly once, and each final summary equals the
statistics of its members.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.sizing import broadcast_if_small
from quarry.functions.vectors import VARIANCE_FLOOR
from quarry.operators.batches import split_batches
from quarry.operators.kmeans import kmeans_assign, kmeans_in_one_task
from quarry.operators.summaries import SummaryModel, distance_limit, nearest, partition_summaries, split_by_cluster_size
from quarry.session import checkpointed

MEMBER_SCHEMA = "track_id bigint, tier string, cluster_id int"
DEFAULTS = dict(k=11, alpha=1.96, batch_size=8000, seed=42, over_factor=4, max_small=3, metric="variance")
ONE_TASK_POINTS = 1 << 16  # more retained points than this, from very large batches, are clustered by all tasks


def _model_from_rows(rows, dim: int) -> SummaryModel:
    if not rows:
        return SummaryModel.empty(dim)
    rows = sorted(rows, key=lambda r: r[0])
    return SummaryModel(
        np.array([r[0] for r in rows], dtype=np.int64),
        np.array([r[1] for r in rows], dtype=np.float64),
        np.array([r[2] for r in rows], dtype=np.float64).reshape(len(rows), dim),
        np.array([r[3] for r in rows], dtype=np.float64).reshape(len(rows), dim),
    )


def collect_summaries(assigned: DataFrame, dim: int, cluster_col: str = "cluster_id") -> SummaryModel:
    """Summaries of ``assigned`` collected to the driver (one row per cluster)."""
    return _model_from_rows(partition_summaries(assigned, dim, cluster_col), dim)


def add_models(a: SummaryModel, b: SummaryModel, dim: int) -> SummaryModel:
    """Add summaries sharing an id; ids present in only one side carry over."""
    acc: dict[int, list] = {}
    for m in (a, b):
        for j in range(len(m)):
            i = int(m.ids[j])
            if i in acc:
                acc[i][0] += m.n[j]
                acc[i][1] = acc[i][1] + m.sum[j]
                acc[i][2] = acc[i][2] + m.sumsq[j]
            else:
                acc[i] = [float(m.n[j]), m.sum[j].copy(), m.sumsq[j].copy()]
    return _model_from_rows([(i, v[0], v[1], v[2]) for i, v in acc.items()], dim)


def centroid_distances(c: np.ndarray, v: np.ndarray, others: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Variance-scaled distances of one centroid to others, dividing by the mean of both variances."""
    q = (c - others) / ((v + variances) / 2.0)
    return np.sqrt((q * q).sum(axis=1))


def merge_compressed(cs: SummaryModel, alpha: float, dim: int, changed: set[int] | None = None) -> tuple[SummaryModel, dict[int, int]]:
    """One greedy pass in id order: each present CS absorbs every later present CS closer than ``alpha * d``.

    The absorbing summary grows as it goes. Returns the merged summaries and the
    mapping of every absorbed id to its absorber. ``changed`` names the CS that are new or have grown since
    they were last measured (all by default); two others are known to be apart and are not measured again.
    """
    limit, ids = alpha * dim, cs.ids.astype(int)
    n, total, squares = cs.n.astype(float), cs.sum.copy(), cs.sumsq.copy()
    present, mapping = np.ones(len(ids), dtype=bool), {}

    def moments(i):
        centroid = total[i] / n[i, None]
        return centroid, np.maximum(squares[i] / n[i, None] - centroid * centroid, VARIANCE_FLOOR)

    worth = np.full(len(ids), changed is None)
    if changed:
        centroids, spreads = moments(np.arange(len(ids)))
        for j in np.flatnonzero(np.isin(ids, list(changed))):
            worth[:j] |= centroid_distances(centroids[j], spreads[j], centroids[:j], spreads[:j]) < limit
            worth[j] = True
    for i in np.flatnonzero(worth):
        later = i + 1 if present[i] else len(ids)
        while later < len(ids):
            others = later + np.flatnonzero(present[later:])
            (own, spread), rest = moments(np.array([i])), moments(others)
            close = np.flatnonzero(centroid_distances(own[0], spread[0], *rest) < limit)
            if not len(close):
                break
            j = others[close[0]]  # the later ones are measured again from the grown summary
            n[i], total[i], squares[i] = n[i] + n[j], total[i] + total[j], squares[i] + squares[j]
            present[j], mapping[int(ids[j])], later = False, int(ids[i]), j + 1
    return SummaryModel(cs.ids[present], n[present], total[present], squares[present]), mapping


def nearest_ds_of_cs(cs: SummaryModel, ds: SummaryModel) -> dict[int, int]:
    """Each CS id to the DS at the least centroid-pair distance (ties to the smaller id)."""
    out = {}
    dc, dv = ds.centroid, ds.variance
    cc, cv = cs.centroid, cs.variance
    for j in range(len(cs)):
        out[int(cs.ids[j])] = int(ds.ids[int(np.argmin(centroid_distances(cc[j], cv[j], dc, dv)))])
    return out


@dataclass
class BFRState:
    """Driver-side state after a committed batch.

    ``merged`` (CS ids and what absorbed them) and ``members_path`` are the batch's own;
    ``previous`` names the record of the batch before.
    """

    batch: int
    ds: SummaryModel
    cs: SummaryModel
    next_cs: int
    merged: dict[int, int] = field(default_factory=dict)
    members_path: str | None = None
    rs_path: str | None = None
    batches_path: str | None = None
    previous: str | None = None
    record: str = field(default_factory=lambda: uuid.uuid4().hex)

    def to_json(self) -> str:
        def m(x: SummaryModel):
            return [x.ids.tolist(), x.n.tolist(), x.sum.tolist(), x.sumsq.tolist()]

        return json.dumps(
            {
                "batch": self.batch,
                "ds": m(self.ds),
                "cs": m(self.cs),
                "next_cs": self.next_cs,
                "merged": [[int(a), int(b)] for a, b in self.merged.items()],
                "members_path": self.members_path,
                "rs_path": self.rs_path,
                "batches_path": self.batches_path,
                "previous": self.previous,
                "record": self.record,
            }
        )

    @staticmethod
    def from_json(text: str, dim: int) -> "BFRState":
        d = json.loads(text)

        def m(x):
            rows = list(zip(x[0], x[1], x[2], x[3]))
            return _model_from_rows(rows, dim)

        models = {name: m(d[name]) for name in ("ds", "cs")}
        return BFRState(**{**d, **models, "merged": dict(d["merged"])})


class BFR:
    """BFR clustering of ``points(track_id, features)`` with state under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, dim: int, **params):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.dim = dim
        self.p = {**DEFAULTS, **params}
        self.limit = distance_limit(self.p["metric"], self.p["alpha"], dim)

    # -- persistence -------------------------------------------------------
    def _attempt(self, kind: str, batch: int) -> str:
        return f"{self.state_dir}/{kind}/batch={batch}/attempt={uuid.uuid4().hex[:10]}"

    def _commit(self, state: BFRState) -> None:
        rec = self.spark.range(0, 1, 1, 1).select(F.lit(state.to_json()).alias("value"))
        rec.write.mode("errorifexists").text(self._attempt("state", state.batch))

    def last_state(self) -> BFRState | None:
        """The most recent committed state, or None for a fresh run."""
        try:
            recs = self.spark.read.text(f"{self.state_dir}/state")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if "batch" not in recs.columns:
            return None
        row = recs.orderBy(F.col("batch").desc(), F.col("attempt").desc()).select("value").first()
        return None if row is None else BFRState.from_json(row[0], self.dim)

    def history(self, state: BFRState) -> list[tuple[str, dict[int, int]]]:
        """Members' path and merged CS of every batch up to ``state``, the last one first."""
        fields = F.json_tuple("value", "record", "previous", "members_path", "merged").alias("record", "previous", "path", "merged")
        records = {r["record"]: r for r in self.spark.read.text(f"{self.state_dir}/state").select(fields).collect()}
        out, at = [], state.record
        while at is not None:
            out.append((records[at]["path"], dict(json.loads(records[at]["merged"]))))
            at = records[at]["previous"]
        return out

    def _write_members(self, members: DataFrame, batch: int) -> str:
        path = self._attempt("members", batch)
        members.select("track_id", "tier", F.col("cluster_id").cast("int")).write.mode("errorifexists").parquet(path)
        return path

    def _write_rs(self, rs: DataFrame, batch: int) -> str:
        path = self._attempt("rs", batch)
        rs.select("track_id", "features").write.mode("errorifexists").parquet(path)
        return path

    def _read_rs(self, state: BFRState) -> DataFrame:
        if state.rs_path is None:
            return self.spark.createDataFrame([], "track_id bigint, features array<double>")
        return self.spark.read.schema("track_id bigint, features array<double>").parquet(state.rs_path)

    # -- steps ---------------------------------------------------------------
    def compress(self, rs: DataFrame, next_cs: int, labelled: DataFrame | None = None) -> tuple[SummaryModel, DataFrame, DataFrame, int]:
        """k-means with 4k centres on RS: groups of two or more become CS; singletons stay in RS.

        Returns new CS summaries, their member rows, the remaining RS and the next free CS id.
        ``labelled`` is RS with its k-means clusters, if they are known already.
        """
        if labelled is None:
            if rs.limit(2).count() < 2:
                empty = self.spark.createDataFrame([], MEMBER_SCHEMA)
                return SummaryModel.empty(self.dim), empty, rs, next_cs
            k4 = self.p["over_factor"] * self.p["k"]
            labelled = checkpointed(kmeans_assign(rs, k4, self.p["seed"], 100, self.dim)[0])
        sets = collect_summaries(labelled, self.dim)
        several = sets.n > 1
        model = SummaryModel(sets.ids[several] + next_cs, sets.n[several], sets.sum[several], sets.sumsq[several])
        alone = F.col("cluster_id").isin(sets.ids[~several].tolist())
        members = labelled.where(~alone).select("track_id", F.lit("CS").alias("tier"), (F.col("cluster_id") + F.lit(next_cs)).alias("cluster_id"))
        remaining = labelled.where(alone).select("track_id", "features")
        top = int(model.ids.max()) + 1 if len(model) else next_cs
        return model, members, remaining, max(top, next_cs)

    @property
    def seed_size(self) -> int:
        """With this many points, the clusters that seeding starts from are more than small ones on average."""
        return self.p["over_factor"] * self.p["k"] * (self.p["max_small"] + 1)

    def initialize(self, batch: DataFrame, batches_path: str | None = None, number: int = 0) -> BFRState:
        """Seed DS, CS and RS from the first batch, committed under its ``number``."""
        k = self.p["k"]
        batch = checkpointed(batch)
        over, _ = kmeans_assign(batch, self.p["over_factor"] * k, self.p["seed"], 100, self.dim)
        sized = split_by_cluster_size(checkpointed(over), self.p["max_small"])
        inliers = sized.where(~F.col("small")).select("track_id", "features")
        outliers = sized.where(F.col("small")).select("track_id", "features")
        if inliers.count() < k:
            inliers = batch.select("track_id", "features")
            outliers = batch.select("track_id", "features").limit(0)
        ds_labels, _ = kmeans_assign(inliers, k, self.p["seed"], 100, self.dim)
        ds_labels = checkpointed(ds_labels)
        ds = collect_summaries(ds_labels, self.dim)
        ds_members = ds_labels.select("track_id", F.lit("DS").alias("tier"), "cluster_id")
        cs, cs_members, rs, next_cs = self.compress(outliers, 0)
        members_path = self._write_members(ds_members.unionByName(cs_members), number)
        state = BFRState(number, ds, cs, next_cs, {}, members_path, self._write_rs(rs, number), batches_path)
        self._commit(state)
        return state

    def _routed(self, batch: DataFrame, ds: SummaryModel, cs: SummaryModel) -> DataFrame:
        """The batch with ``ds_id``, or else ``cs_id``, of the set that each point joins; both are null in RS."""
        metric = self.p["metric"]
        to_ds = nearest(batch, ds, metric, self.limit).select("track_id", "features", F.col("assigned_id").alias("ds_id"))
        left = to_ds.withColumn("left", F.when(F.col("ds_id").isNull(), F.col("features")))
        return nearest(left, cs, metric, self.limit, "left").select("track_id", "features", "ds_id", F.col("assigned_id").alias("cs_id"))

    def route(self, batch: DataFrame, ds: SummaryModel, cs: SummaryModel) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Route a batch against fixed summaries: DS members, CS members and the new RS points."""
        return self._tiers(self._routed(batch, ds, cs))

    def _tiers(self, routed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        ds_pts, cs_pts = (routed.where(F.col(c).isNotNull()).select("track_id", "features", F.col(c).alias("cluster_id")) for c in ("ds_id", "cs_id"))
        return ds_pts, cs_pts, routed.where("ds_id IS NULL AND cs_id IS NULL").select("track_id", "features")

    def step(self, state: BFRState, batch: DataFrame, b: int) -> BFRState:
        """Route batch ``b``, absorb, compress RS, merge CS and commit."""
        routed = self._routed(batch, state.ds, state.cs).persist()
        ds_pts, cs_pts, rs_new = self._tiers(routed)
        ds = add_models(state.ds, collect_summaries(ds_pts, self.dim), self.dim)
        grown = collect_summaries(cs_pts, self.dim)
        rs = self._read_rs(state).unionByName(rs_new)
        labelled = None
        if rs.count() <= ONE_TASK_POINTS:
            k4 = self.p["over_factor"] * self.p["k"]
            labelled = kmeans_in_one_task(rs, k4, self.p["seed"], 100, self.dim).persist()
        new_cs, new_members, rs_left, next_cs = self.compress(rs, state.next_cs, labelled)
        cs = add_models(add_models(state.cs, grown, self.dim), new_cs, self.dim)
        # The CS of the seed have not been measured against each other yet.
        changed = None if state.previous is None else {*grown.ids.tolist(), *new_cs.ids.tolist(), *state.merged.values()}
        cs, merged = merge_compressed(cs, self.p["alpha"], self.dim, changed)
        members = (
            ds_pts.select("track_id", F.lit("DS").alias("tier"), "cluster_id")
            .unionByName(cs_pts.select("track_id", F.lit("CS").alias("tier"), "cluster_id"))
            .unionByName(new_members)
        )
        new_state = BFRState(
            b, ds, cs, next_cs, merged, self._write_members(members, b), self._write_rs(rs_left, b), state.batches_path, previous=state.record
        )
        self._commit(new_state)
        for df in (labelled, routed):
            if df is not None:
                df.unpersist()
        return new_state

    def finalize(self, state: BFRState) -> tuple[DataFrame, SummaryModel]:
        """Move CS, then RS, to the nearest DS with no limit; renumber DS by smallest member.

        Returns the assignment ``(track_id, cluster_id)`` and the final summaries.
        """
        ds = state.ds
        cs_to_ds = nearest_ds_of_cs(state.cs, ds) if len(state.cs) else {}
        # Every CS id ever created leads to the CS that survived it, and so to a DS.
        history, cs_final = self.history(state), dict(cs_to_ds)
        for _, merged in history:
            cs_final |= {a: cs_final[b] for a, b in merged.items()}
        rs = self._read_rs(state)
        rs_pts = nearest(rs, ds, self.p["metric"], None).select("track_id", "features", F.col("nearest_id").alias("cluster_id"))
        members = self.spark.read.schema(MEMBER_SCHEMA).parquet(*[path for path, _ in history])
        mapping = self.spark.createDataFrame(
            [(int(a), int(b)) for a, b in cs_final.items()] or [], "cs_id int, ds_id int"
        )
        mapping_side, _ = broadcast_if_small(mapping)
        ds_rows = members.where(F.col("tier") == "DS").select("track_id", "cluster_id")
        cs_rows = (
            members.where(F.col("tier") == "CS")
            .join(mapping_side, F.col("cluster_id") == F.col("cs_id"))
            .select("track_id", F.col("ds_id").alias("cluster_id"))
        )
        assignment = ds_rows.unionByName(cs_rows).unionByName(rs_pts.select("track_id", "cluster_id"))
        firsts = assignment.groupBy("cluster_id").agg(F.min("track_id").alias("first")).collect()
        order = sorted(firsts, key=lambda r: r[1])
        renumber = self.spark.createDataFrame([(int(r[0]), i) for i, r in enumerate(order)], "cluster_id int, final int")
        final = assignment.join(F.broadcast(renumber), "cluster_id").select(
            "track_id", F.col("final").cast("int").alias("cluster_id")
        )
        # Summaries: DS plus absorbed CS plus RS points, then renumbered.
        rename = {int(r[0]): i for i, r in enumerate(order)}
        cs_as_ds = SummaryModel(
            np.array([cs_to_ds[int(i)] for i in state.cs.ids], dtype=np.int64), state.cs.n, state.cs.sum, state.cs.sumsq
        ) if len(state.cs) else SummaryModel.empty(self.dim)
        total = add_models(add_models(ds, cs_as_ds, self.dim), collect_summaries(rs_pts, self.dim), self.dim)
        total = SummaryModel(
            np.array([rename[int(i)] for i in total.ids], dtype=np.int64), total.n, total.sum, total.sumsq
        )
        return final, _model_from_rows(list(zip(total.ids, total.n, total.sum, total.sumsq)), self.dim)

    def run(self, points: DataFrame) -> tuple[DataFrame, SummaryModel]:
        """Cluster all points, resuming after the last committed batch if there is one."""
        state = self.last_state()
        if state is None:
            # Points are written once, partitioned by batch, so each round reads only its own batch.
            batches_path = f"{self.state_dir}/batches/attempt={uuid.uuid4().hex[:10]}"
            batched, _ = split_batches(points.select("track_id", "features"), self.p["batch_size"], self.p["seed"])
            batched.write.mode("errorifexists").partitionBy("batch").parquet(batches_path)
        else:
            batches_path = state.batches_path
        stored = self.spark.read.parquet(batches_path)
        nb = int(stored.agg(F.max("batch")).first()[0]) + 1
        if state is None:
            state = self.initialize(stored.where(F.col("batch") == 0).select("track_id", "features"), batches_path)
        for b in range(state.batch + 1, nb):
            state = self.step(state, stored.where(F.col("batch") == b).select("track_id", "features"), b)
        return self.finalize(state)
