"""Remove lines that repeat an earlier line, word for word or nearly so.

Two lines match if the Jaccard similarity of their word sets reaches ``similarity``. To
find all matches without comparing all lines, the words of a line are ordered by how rare
they are in the corpus. Matching lines then share a word among the first few, their
prefixes. Lines meet under these words only, and most pairs are ruled out there by their
sizes, by how many words can still follow, and by a parity sketch of the two sets.
Pairs that pass all filters join lines to groups, in which lines are compared word by word.

The rarity of words comes from a table of fixed size that counts all words of the corpus
by a hash; any fixed order of words gives the same matches. Equal sets of words are found by
128 bits made of whole 64-bit hashes of their words. When different sets are compared, 38 bits
of each hash tell words apart, which errs in fewer than one of a billion comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import all_columns, text_slices
from quarry.llm.components import components, join_sets
from quarry.llm.storage import releasing_shuffles
from quarry.llm.tiles import grouped_tables, in_tiles
from quarry.session import checkpointed

RARITY_BITS = 16
SLOT_BITS = 18  # the bit set of candidates has 2 ** 18 words of 64 bits
HASH_BITS = 38  # below them in a word's number stands how rare it is
WORD_BITS = HASH_BITS + 6
WORD_BYTES = 5  # of a word's number, least significant first: all of its hash
WIDE_BITS = 1024  # of the sketches that tell long lines apart, a multiple of 256
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTES = np.random.default_rng(12).integers(0, 2**63, size=256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base modulo 2 ** 64, and their inverses."""
    power = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(size, base, dtype=np.uint64)], dtype=np.uint64)
    return power(_BASE), power(pow(_BASE, -1, 2**64))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, the number of its line among the lines of all texts, and each text's first line."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join([b"", *raw, b""]), dtype=np.uint8)
    borders = np.flatnonzero(np.diff(_SPACES[data])) + 1  # words start and end between a space and another byte
    starts, ends = borders[::2], borders[1::2]
    powers, inverses = _powers(1 << int(len(data)).bit_length())
    sums = np.cumsum(_BYTES[data] * powers[: len(data)], dtype=np.uint64)
    hashes = _mix((sums[ends - 1] - sums[starts - 1]) * inverses[starts])
    breaks = np.flatnonzero(data == 10)
    firsts = np.cumsum([0, *(t.count(b"\n") + 1 for t in raw)])
    return hashes, np.searchsorted(breaks, starts) - 1, firsts


def word_rarity(docs: DataFrame) -> np.ndarray:
    """How often words occur in all texts, summed over the words of each of ``2 ** RARITY_BITS`` hash values."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**RARITY_BITS, dtype=np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0).to_pylist(), 1_000_000):
                hashes, _, _ = word_hashes(texts)
                total += np.bincount((hashes >> np.uint64(64 - RARITY_BITS)).astype(np.int64), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": seen, "n": total[seen]})

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(2**RARITY_BITS, dtype=np.int64)
    table[rows["slot"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return table


def prefix_size(size: np.ndarray, similarity: float) -> np.ndarray:
    """Among so many of their first words two matching lines share at least one."""
    return size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1


def _parity(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 128-bit sketch of each set, as two words: how often each of 128 hash values occurs, modulo 2.

    Two sets differ in at least as many words as their sketches differ in bits.
    """
    bit = np.uint64(1) << (words & np.uint64(63))
    high = (words >> np.uint64(6) & np.uint64(1)).astype(bool)
    return np.stack([np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), starts) for half in (~high, high)]).view(np.int64)


def _wide_parity(sets: pa.Array) -> np.ndarray:
    """Sketches like those of :func:`_parity`, but of ``WIDE_BITS`` bits: one row per set of words stored as bytes.

    Long sets fill 128 bits at random, so that unlike ones look alike there.
    """
    out = np.zeros((len(sets), WIDE_BITS // 64), dtype=np.uint64)
    for at in range(0, len(sets), 1000):
        own = sets.slice(at, 1000).to_pylist()
        low = np.frombuffer(b"".join(own), dtype=np.uint8).reshape(-1, WORD_BYTES)[:, :2].astype(np.int64)
        row = np.repeat(np.arange(len(own)), [len(s) // WORD_BYTES for s in own])
        bit = (low[:, 0] | low[:, 1] << 8) % WIDE_BITS
        odd = np.bincount(row * WIDE_BITS + bit, minlength=len(own) * WIDE_BITS) & 1
        out[at : at + len(own)] = np.packbits(odd.astype(np.uint8)).view(np.uint64).reshape(len(own), -1)
    return out


class _Lines:
    """The lines with words of some texts, each as the numbers of its different words, rare ones first.

    A word's number is made of the magnitude of its slot in the rarity table and of its hash.
    """

    def __init__(self, texts: list[str], rarity: np.ndarray):
        hashes, line, firsts = word_hashes(texts)
        slot = (hashes >> np.uint64(64 - RARITY_BITS)).astype(np.int64)
        magnitude = np.frexp(rarity.astype(float))[1].astype(np.uint64) << np.uint64(HASH_BITS)
        words = magnitude[slot] | hashes >> np.uint64(64 - HASH_BITS)
        if firsts[-1] < 1 << 64 - WORD_BITS:  # a line's number and a word's fit into one integer
            order = np.argsort(line.astype(np.uint64) << np.uint64(WORD_BITS) | words)
        else:
            order = np.lexsort((words, line))
        line, words, hashes = line[order], words[order], hashes[order]
        same = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
        if (same & (hashes[1:] != hashes[:-1])).any():  # different words with the same number must not stand mixed
            order = np.lexsort((hashes, words, line))
            hashes = hashes[order]
            same &= hashes[1:] == hashes[:-1]
        new = np.r_[True, ~same][: len(words)]
        line, self.words, hashes = line[new], words[new], hashes[new]
        self.starts = np.flatnonzero(np.r_[True, line[1:] != line[:-1]][: len(line)])
        self.sizes = np.diff(np.r_[self.starts, len(line)])
        self.text = np.searchsorted(firsts, line[self.starts], side="right") - 1
        self.line = line[self.starts] - firsts[self.text]
        total = lambda mixed: np.add.reduceat(mixed, self.starts).view(np.int64) if len(line) else np.zeros(0, np.int64)
        self.names, self.checks = total(_mix(hashes)), total(_mix(hashes ^ np.uint64(_BASE)))

    def only(self, chosen: np.ndarray) -> None:
        """Forget the other lines."""
        sizes = self.sizes[chosen]
        ends = np.cumsum(sizes)
        self.words = self.words[np.repeat(self.starts[chosen] - (ends - sizes), sizes) + np.arange(int(sizes.sum()))]
        self.starts, self.sizes = ends - sizes, sizes
        self.text, self.line = self.text[chosen], self.line[chosen]
        self.names, self.checks = self.names[chosen], self.checks[chosen]

    def prefixes(self, similarity: float) -> pa.Array:
        """The words under which a line can meet a different one that matches it; none if no such line can exist."""
        long = self.sizes * (1 - similarity) >= similarity - 1e-9
        take = np.where(long, prefix_size(self.sizes, similarity), 0)
        ends = np.cumsum(take)
        rows = np.repeat(self.starts - (ends - take), take) + np.arange(int(take.sum()))
        return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(self.words[rows].view(np.int64)))


def _line_rows(docs: DataFrame, rarity, similarity: float, wanted=None) -> DataFrame:
    """One row per line with words: its place, the name of its word set (``name`` and ``check``), and what the filters need.

    With ``wanted`` (a broadcast bit set of names) there are only lines whose bit is set, with all their words.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(2).to_pylist(), 1_000_000):
                own = batch.slice(at, len(texts))
                at += len(texts)
                lines = _Lines(texts, rarity.value)
                if wanted is not None:
                    lines.only(np.flatnonzero(wanted.value[_slot(lines.names)] >> _bit(lines.names) & np.uint64(1)))
                out = {
                    "doc_id": own.column(0).take(pa.array(lines.text)),
                    "row": own.column(1).take(pa.array(lines.text)),
                    "line": pa.array(lines.line.astype(np.int32)),
                    "name": pa.array(lines.names),
                    "check": pa.array(lines.checks),
                    "size": pa.array(lines.sizes.astype(np.int32)),
                }
                parity = _parity(lines.words, lines.starts) if len(lines.words) else np.zeros((2, 0), np.int64)
                out |= {"p0": pa.array(parity[0]), "p1": pa.array(parity[1])}
                if wanted is None:
                    yield pa.RecordBatch.from_pydict(out | {"prefix": lines.prefixes(similarity)})
                else:
                    raw = np.ascontiguousarray(lines.words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]).tobytes()
                    ends = np.r_[lines.starts, len(lines.words)] * WORD_BYTES
                    yield pa.RecordBatch.from_pydict(out | {"words": pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary())})

    extra = "prefix array<long>" if wanted is None else "words binary"
    keyed = docs.select("doc_id", F.xxhash64("text").alias("row"), "text")
    return keyed.mapInArrow(rows, f"doc_id long, row long, line int, name long, check long, size int, p0 long, p1 long, {extra}")


def _slot(names: np.ndarray) -> np.ndarray:
    return (names.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _bit(names: np.ndarray) -> np.ndarray:
    return names.view(np.uint64) >> np.uint64(58 - SLOT_BITS) & np.uint64(63)


def _bit_set(names: DataFrame) -> np.ndarray:
    """A bit set of fixed size in which the bit of every ``name`` is set."""
    slot = F.shiftrightunsigned("name", 64 - SLOT_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(name, {58 - SLOT_BITS}) & 63 as int))")
    rows = names.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(2**SLOT_BITS, dtype=np.uint64)
    out[rows["slot"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return out


def _pairs(tile: np.ndarray, size: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of a tile whose sizes allow a match: first those next to each other, then farther ones.

    Rows are sorted by tile and size, so a row that is too small for one row is so for all behind it.
    """
    left, step = np.arange(len(tile)), 1
    while len(left):
        left = left[left + step < len(tile)]
        right = left + step
        left = left[(tile[left] == tile[right]) & (size[left] >= similarity * size[right] - 1e-9)]
        yield left, left + step
        step += 1


def _most_apart(a: np.ndarray, b: np.ndarray, size: np.ndarray, similarity: float) -> np.ndarray:
    """In how many words the sets of a matching pair can differ at most."""
    return (1 - similarity) / (1 + similarity) * (size[a] + size[b]) + 1e-9


def _alike(a: np.ndarray, b: np.ndarray, size: np.ndarray, p0: np.ndarray, p1: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs may match by their sketches; ``p0`` and ``p1`` are unsigned, as of signed numbers the magnitude's bits are counted."""
    apart = np.bitwise_count(p0[a] ^ p0[b]) + np.bitwise_count(p1[a] ^ p1[b])
    return np.flatnonzero(apart <= _most_apart(a, b, size, similarity))


def _links(lines: DataFrame, rarity: np.ndarray, similarity: float, limit: int) -> DataFrame:
    """Links ``a, b`` between names that join all lines with a pair that passes the size, position and sketch filters."""

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in grouped_tables(batches, "tile"):
            order = np.lexsort((t["size"].to_numpy(), t["tile"].to_numpy()))
            name, size, place, p0, p1, tile = (t[c].to_numpy()[order] for c in ("name", "size", "place", "p0", "p1", "tile"))
            p0, p1 = p0.view(np.uint64), p1.view(np.uint64)
            parent = np.arange(len(name))
            for a, b in _pairs(tile, size, similarity):
                near = _alike(a, b, size, p0, p1, similarity)
                a, b = a[near], b[near]
                least = np.ceil(similarity / (1 + similarity) * (size[a] + size[b]) - 1e-9)
                can = (np.minimum(size[a] - place[a], size[b] - place[b]) + np.minimum(place[a], place[b]) >= least) & (name[a] != name[b])
                join_sets(parent, a[can], b[can])
            linked = np.flatnonzero(parent != np.arange(len(name)))
            yield pa.RecordBatch.from_pydict({"a": pa.array(name[linked]), "b": pa.array(name[parent[linked]])})

    under = lines.select("name", "size", "p0", "p1", F.posexplode("prefix").alias("place", "word"))
    frequent = np.flatnonzero(rarity > limit)  # only words of these hash values can have more than ``limit`` lines
    slots = F.shiftrightunsigned("word", HASH_BITS - RARITY_BITS).bitwiseAND(F.lit((1 << RARITY_BITS) - 1))
    large = slots.isin([int(s) for s in frequent]) if len(frequent) < 2000 else F.lit(True)
    return in_tiles(under, "word", "name", limit, large).mapInArrow(filtered, "a long, b long").where("a <> b").distinct()


def _later_matches(lines: DataFrame, similarity: float, limit: int) -> DataFrame:
    """``name`` and ``check`` of lines that match a line of other words in their ``group`` which comes first."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in grouped_tables(batches, "tile", rows=5_000):
            firsts = t["first"].to_pylist()
            place = np.empty(len(firsts), dtype=np.int64)  # among all lines of the table, in the order of documents
            place[sorted(range(len(firsts)), key=lambda i: (firsts[i]["doc_id"] is not None, *(firsts[i][c] or 0 for c in ("doc_id", "row", "line"))))] = np.arange(len(firsts))
            order = np.lexsort((t["size"].to_numpy(), t["tile"].to_numpy()))
            size, tile, name, check, p0, p1 = (t[c].to_numpy()[order] for c in ("size", "tile", "name", "check", "p0", "p1"))
            p0, p1, raw, place = p0.view(np.uint64), p1.view(np.uint64), t["words"].take(pa.array(order)), place[order]
            words = lru_cache(maxsize=20_000)(lambda i: frozenset(np.frombuffer(raw[i].as_py(), dtype=f"V{WORD_BYTES}").tolist()))
            found, wide = np.zeros(len(name), dtype=bool), _wide_parity(raw)
            for a, b in _pairs(tile, size, similarity):
                near = _alike(a, b, size, p0, p1, similarity)
                a, b = a[near], b[near]
                near = np.bitwise_count(wide[a] ^ wide[b]).sum(axis=1) <= _most_apart(a, b, size, similarity)
                a, b = a[near], b[near]
                a, b = np.where(place[a] < place[b], a, b), np.where(place[a] < place[b], b, a)
                new = ~found[b] & ((name[a] != name[b]) | (check[a] != check[b]))
                for i, j in zip(a[new].tolist(), b[new].tolist()):
                    shared = (1 + similarity) * len(words(i) & words(j)) + 1e-9
                    found[j] |= shared >= similarity * (len(words(i)) + len(words(j)))
            yield pa.RecordBatch.from_pydict({"name": pa.array(name[found]), "check": pa.array(check[found])})

    return in_tiles(lines, "group", "name", limit).mapInArrow(verified, "name long, check long").distinct()


def surviving_lines(docs: DataFrame, similarity: float = 0.8, limit: int = 20_000) -> DataFrame:
    """The lines with words that match no earlier one: ``doc_id``, ``row`` (a hash of the text) and ``line`` from 0.

    Lines are ordered by ``doc_id`` (null first), text hash and position. A line goes if
    any earlier line matches it, whether or not that one stays.
    """
    context = docs.sparkSession.sparkContext
    rarity = word_rarity(docs)
    shared = context.broadcast(rarity)
    first = F.min(F.struct("doc_id", "row", "line")).alias("first")
    per_set = lambda rows, more: rows.groupBy("name", "check").agg(first, *[F.any_value(c).alias(c) for c in ("size", "p0", "p1", more)])
    with releasing_shuffles(docs.sparkSession):
        lines = checkpointed(per_set(_line_rows(docs, shared, similarity), "prefix"))
        joined = components(_links(lines, rarity, similarity, limit)).selectExpr("a AS name", "root AS group")
        groups = checkpointed(joined.union(joined.selectExpr("group", "group").distinct()))
        wanted = context.broadcast(_bit_set(groups))
        again = checkpointed(per_set(_line_rows(docs, shared, similarity, wanted), "words").join(groups, "name"))
        later = checkpointed(_later_matches(again, similarity, limit))
    return lines.select("name", "check", "first").join(later, ["name", "check"], "left_anti").select("first.*")


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without lines that match an earlier line of the same or another document.

    Lines match if their sets of words (runs of characters other than ASCII white space)
    have a Jaccard similarity of ``similarity`` or more. Lines without a word, null texts
    and all other columns stay as they are. Every document stays, though a later copy may
    have no line left. Rows with the same ``doc_id`` and text are one document.
    """
    kept = surviving_lines(docs, similarity).groupBy("doc_id", "row").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    # One byte per line, up to the last that stays: "1" if it does.
    gap = F.transform("lines", lambda at, i: F.concat(F.repeat(F.lit("0"), at - F.when(i > 0, F.get("lines", i - 1)).otherwise(-1) - 1), F.lit("1")))
    kept = kept.select(F.col("doc_id").alias("__id__"), F.col("row").alias("__row__"), F.array_join(gap, "").cast("binary").alias("__kept__"))
    joined = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__id__")) & (F.xxhash64("text") == F.col("__row__")), "left")
    marked = lambda i: F.coalesce(F.substring(F.col("__kept__"), i + 1, F.lit(1)) == F.lit(b"1"), F.lit(False))
    stays = lambda line, i: ~line.rlike(r"[^\x20\t-\r]") | marked(i)
    text = F.array_join(F.filter(F.split("text", "\n"), stays), "\n")
    return joined.withColumn("text", text).select(all_columns(docs))
