"""The tree of common conversation starts, and how many tokens sharing them would save.

Conversations are split into shards of neighbouring ids. In a shard every (position, turn)
has a bitmap of the conversations with that turn there. A node of the tree is the bitmap of
the conversations that begin alike; its intersections with the bitmaps of the next position
are its children, and the conversations that have no next turn end in it.

Shards meet in nodes that stand for the same turns. What is summed over a node's subtree
is counted only in the shard that holds the node's smallest conversation, so that the
shards' sums can simply be added.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 100_000
ROOT = bytes(16)

_NODES = "shard long, place int, parent int, size int, path binary, depth long, words long, members long, conv_id long, inner boolean, ends string"


def _shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> dict[str, list]:
    """The nodes of one shard in depth-first order.

    ``size`` is the number of nodes in a node's subtree, which follow it directly;
    ``ends`` names the conversations that end in it.
    """
    postings: list[dict[bytes, int]] = []
    longer: list[int] = []  # by position: conversations that have a turn there
    for i, conversation in enumerate(turns):
        while len(postings) < len(conversation):
            postings.append(defaultdict(int))
            longer.append(0)
        for at, (turn, _) in enumerate(conversation):
            postings[at][turn] |= 1 << i
            longer[at] |= 1 << i
    out = {c: [] for c in ("parent", "size", "path", "depth", "words", "members", "conv_id", "inner", "ends")}
    left = [((1 << len(ids)) - 1, 0, -1, ROOT, 0)]
    while left:
        members, depth, parent, path, words = left.pop()
        place = len(out["path"])
        going_on = members & longer[depth] if depth < len(longer) else 0
        ending, ends = members & ~going_on, []
        while ending:
            low = ending & -ending
            ends.append(str(ids[low.bit_length() - 1]))
            ending ^= low
        first = ids[(members & -members).bit_length() - 1]
        node = (parent, 1, path, depth, words, members.bit_count(), first, going_on > 0, ",".join(ends))
        for column, value in zip(out.values(), node):
            column.append(value)
        while going_on:
            turn, words = turns[(going_on & -going_on).bit_length() - 1][depth]
            child = going_on & postings[depth][turn]
            left.append((child, depth + 1, place, hashlib.blake2b(path + turn, digest_size=16).digest(), words))
            going_on ^= child
    for place in range(len(out["size"]) - 1, 0, -1):
        out["size"][out["parent"][place]] += out["size"][place]
    return out


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard, from rows sorted by conversation and turn; a null ``key`` marks a conversation without adding a turn."""
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0

    def nodes() -> pa.RecordBatch:
        found = _shard_nodes(ids, turns)
        n = len(found["path"])
        columns = {"shard": pa.array([ids[0]] * n, pa.int64()), "place": pa.array(range(n), pa.int32())}
        types = (pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string())
        columns |= {name: pa.array(values, kind) for (name, values), kind in zip(found.items(), types)}
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        for conv_id, key, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "key", "words"))):
            if not ids or ids[-1] != conv_id:
                if len(ids) >= SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                    yield nodes()
                    ids.clear(), turns.clear()
                    held = 0
                ids.append(conv_id)
                turns.append([])
            if key is not None:
                turns[-1].append((key, words))
                held += 1
    if ids:
        yield nodes()


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per path over its lists of ids, which come one after the other, as if they were one list."""
    path, digest = None, None
    for batch in batches:
        done: dict[bytes, str] = {}
        for found, ends in zip(batch["path"].to_pylist(), batch["ends"].to_pylist()):
            if found == path:
                digest.update(b"," + ends.encode())
                continue
            if path is not None:
                done[path] = digest.hexdigest()
            path, digest = found, hashlib.sha256(ends.encode())
        yield pa.RecordBatch.from_pydict({"path": pa.array(list(done), pa.binary()), "ends_sha256": pa.array(list(done.values()), pa.string())})
    if path is not None:
        yield pa.RecordBatch.from_pydict({"path": pa.array([path], pa.binary()), "ends_sha256": pa.array([digest.hexdigest()], pa.string())})


_SUMS = "path binary, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


def _sum_subtrees(shard: pa.Table) -> pa.Table:
    """For each node of a shard, the sums over its subtree of what this shard owns."""
    shard = shard.sort_by("place")
    column = lambda name: shard[name].to_numpy()
    parent, size, first = column("parent"), column("size"), column("first")
    owned = column("conv_id") == first  # the smallest conversation of the whole node stands in this shard
    ends = np.arange(len(size)) + size

    def below(values: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(np.where(owned, values, 0))]
        return total[ends] - total[:-1]

    children = np.bincount(parent[1:][owned[1:]], minlength=len(size))
    return pa.table({
        "path": shard["path"],
        "parent_conv_id": pa.array(np.where(parent < 0, 0, first[parent]), pa.int64(), mask=parent < 0),
        "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(below(~column("any_inner")), pa.int64()),
        "saved_tokens": pa.array(below((column("n_convs") - 1) * column("words")), pa.int64()),
    })


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every distinct start of the conversations in ``turns`` (``conv_id, turn, role, text``), the empty one included.

    Turns are equal if role and text are; null is read as empty. They are ordered by
    ``turn``, null first; rows with equal numbers by a hash of their content. Repeated rows are
    repeated turns. ``ids`` may add conversations that have no turn (``conv_id``). Rows
    without a ``conv_id`` belong to no conversation and are left out; other columns are not used.

    Returns one row per node: ``conv_id`` (the smallest that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree),
    ``saved_tokens`` (the words that need not be read again if each node of the subtree is read once),
    and ``ends_sha256`` of the ids, ascending and joined by commas, that consist of just these turns.
    Without conversations the result is empty. A task holds one shard: 16 bytes and a count for
    each turn of up to ``SHARD_CONVERSATIONS`` conversations.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    keyed = turns.select("conv_id", "turn", F.substring(digest, 1, 16).alias("key"), F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("words"))
    if ids is not None:
        keyed = keyed.union(ids.selectExpr("conv_id", "CAST(NULL AS long)", "CAST(NULL AS binary)", "0L"))
    ranged = keyed.where("conv_id IS NOT NULL").repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "key")
    nodes = checkpointed(ranged.mapInArrow(_build_shards, _NODES))

    whole = nodes.groupBy("path").agg(
        F.first("depth").alias("depth"), F.sum("members").alias("n_convs"), F.min("conv_id").alias("first"), F.max("inner").alias("any_inner")
    )
    wide = nodes.drop("ends", "depth", "inner", "members").join(whole.drop("depth"), "path")
    sums = wide.groupBy("shard").applyInArrow(_sum_subtrees, _SUMS).groupBy("path").agg(
        F.first("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    )
    # Shards hold ranges of ids, so their lists in the order of the shards are the whole list.
    lists = nodes.where("ends <> ''").select("path", "shard", "ends").repartition("path").sortWithinPartitions("path", "shard")
    ends = lists.mapInArrow(_hash_ends, "path binary, ends_sha256 string")
    return whole.join(sums, "path").join(ends, "path", "left").select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
