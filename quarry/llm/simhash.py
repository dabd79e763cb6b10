"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``radius`` bits agree in at least
``m - radius`` of ``m`` bands of bits, so all close pairs meet under one of the
``C(m, radius)`` keys made of that many bands. Within a key, fingerprints are compared in
bit-sliced form: 64 of them lie side by side, one machine word per bit position, and a
carry-save counter adds up the differences of all 64 at once. A block of 64 is given up
as soon as all of its counts exceed the radius.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import all_columns
from quarry.llm.components import components
from quarry.llm.tiles import grouped_tables, in_tiles
from quarry.session import checkpointed

BITS = 64
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit ``i`` is set if it is set in more than half of the hashes of the text's word shingles.

    A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    stops = (ends - 1).tolist()[size - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), dtype="<u8", count=len(stops))
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 255):  # sums of 255 bits fit into one byte
        bits = np.unpackbits(hashes[i : i + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """The fingerprint of each whole text as a (signed) long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _planes(prints: np.ndarray) -> np.ndarray:
    """``planes[k, w]``: bit ``k`` of fingerprints ``64 w .. 64 w + 63``, one per bit of the word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, dtype="<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _at_most(counter: list[np.ndarray], over: np.ndarray, limit: int) -> np.ndarray:
    """Which of the bit-sliced counts are at most ``limit``, as words of 64 flags."""
    greater, equal = np.zeros_like(over), np.full_like(over, _ONES)
    for k in reversed(range(len(counter))):
        if limit >> k & 1:
            equal &= counter[k]
        else:
            greater |= equal & counter[k]
            equal &= ~counter[k]
    return ~(greater | over)


def close_pairs(prints: np.ndarray, group: np.ndarray, radius: int, blocks: int = 1 << 16):
    """Pairs ``(i, j)``, ``i < j``, with at most ``radius`` differing bits, in arrays.

    ``group`` numbers the rows' groups, which lie together. All pairs of a group are
    compared; close pairs of neighbouring groups may be found too.
    """
    n = len(prints)
    prints = prints.astype("<u8")
    planes = _planes(prints)
    last = np.searchsorted(group, group, side="right") - 1
    words = last // 64 - np.arange(n) // 64 + 1
    ends = np.cumsum(words)
    for first in range(0, int(ends[-1]) if n else 0, blocks):
        k = np.arange(first, min(first + blocks, int(ends[-1])))
        row = np.searchsorted(ends, k, side="right")
        word = row // 64 + k - (ends[row] - words[row])
        counter = [np.zeros(len(k), dtype="<u8") for _ in range((radius + 1).bit_length())]
        over = np.zeros(len(k), dtype="<u8")
        for bit in range(BITS):
            carry = planes[bit, word] ^ (np.uint64(0) - (prints[row] >> np.uint64(bit) & np.uint64(1)))
            for c in counter:
                carry, c[:] = c & carry, c ^ carry
            over |= carry
            if bit >= 15 and bit % 8 == 7:
                live = _at_most(counter, over, radius) != 0
                if live.mean() < 0.8:
                    row, word, over, counter = row[live], word[live], over[live], [c[live] for c in counter]
                    if not len(row):
                        break
        if len(row):
            flags = np.unpackbits(_at_most(counter, over, radius).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            at, offset = np.nonzero(flags)
            i, j = row[at], word[at] * 64 + offset
            ahead = (j > i) & (j < n)
            yield i[ahead], j[ahead]


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def linked(prints: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row that it is linked to by close pairs, itself included."""
    parent = np.arange(len(prints))
    for i, j in close_pairs(prints, group, radius):
        while True:
            a, b = parent[i], parent[j]
            apart = a != b
            if not apart.any():
                break
            i, j = i[apart], j[apart]
            np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            parent = _roots(parent)
    return parent


def _band_masks(count: int, radius: int, per_key: int = 4096) -> list[int]:
    """Bit masks of which two close fingerprints agree in at least one.

    More and narrower bands give longer keys; there are as many as keep about
    ``per_key`` of ``count`` fingerprints under a key.
    """
    for m in range(radius + 1, radius + 5):
        edges = [round(i * BITS / m) for i in range(m + 1)]
        bands = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        if count / 2 ** math.floor(BITS * (m - radius) / m) <= per_key:
            break
    return [sum(c) for c in combinations(bands, m - radius)]


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Classes of distinct fingerprints (column ``fingerprint``) linked at ``radius`` or fewer bits: ``a, root``.

    Fingerprints without a close partner do not appear.
    """
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    masks = _band_masks(prints.count(), radius)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(m)))) for i, m in enumerate(masks)])
    keyed = in_tiles(prints.select("fingerprint", F.explode(keys).alias("key")), "key", "fingerprint")

    def link(batches):
        for t in grouped_tables(batches, "tile"):
            tiles, rows = t["tile"].to_numpy(), t["fingerprint"].to_numpy()
            root = linked(rows, np.cumsum(np.r_[0, tiles[1:] != tiles[:-1]]), radius)
            child = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_pydict({"a": pa.array(rows[child]), "b": pa.array(rows[root[child]])})

    return components(keyed.mapInArrow(link, "a long, b long").where("a <> b"))


def _with_roots(distinct: DataFrame, radius: int) -> DataFrame:
    """``distinct`` fingerprints with ``root``, the same for all that are linked."""
    links = link_fingerprints(distinct, radius).withColumnRenamed("a", "fingerprint")
    return distinct.join(links, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts without a
    word, null ones included, have fingerprint 0 and are linked like any others. Rows
    with a null ``doc_id`` take part but never name a component that has other rows.
    """
    printed = checkpointed(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fingerprint")))
    distinct = checkpointed(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    named = _with_roots(distinct, radius)
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = named.select("fingerprint", "root").join(names, "root").select("fingerprint", "component_id")
    return printed.join(classes, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, that with the smallest ``doc_id``; columns unchanged.

    Null ids come last. Among rows that share the smallest id, any one stays. The rows
    are written once with a key of their own, as ids may repeat or be null.
    """
    keyed = checkpointed(docs.withColumn("__key__", F.monotonically_increasing_id()))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__key__")
    printed = checkpointed(keyed.select(order.alias("row"), fingerprint_column(F.col("text"), shingle).alias("fingerprint")))
    distinct = checkpointed(printed.groupBy("fingerprint").agg(F.min("row").alias("first")))
    kept = _with_roots(distinct, radius).groupBy("root").agg(F.min("first").alias("first")).select("first.__key__")
    later = printed.select("row.__key__").join(kept, "__key__", "left_anti")
    return keyed.join(later, "__key__", "left_anti").select(all_columns(docs))
