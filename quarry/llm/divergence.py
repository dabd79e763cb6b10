"""How far the sources of a language differ from each other, and by which terms.

The first pass over the documents counts in how many of its language's documents each term
stands and keeps the frequent ones. They are split into shards by a hash, and each shard gets
a minimal perfect hash that numbers its terms without gaps. These indexes, with the terms
themselves to unmask others, are broadcast. The second pass looks up every occurring term
and adds its count to the slot of its number, one row of slots per source.

All values are whole numbers, so a result does not depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ranking import top_n_per_group
from quarry.llm.token_files import KeyIndex
from quarry.session import checkpointed

SCALE = 1_000_000_000
SHARD_TERMS = 16_384
HELD_TERMS = 500_000  # different terms that a task counts before it hands them on
BROADCAST_BYTES = 100_000_000
# Letters of ASCII in lower case and all bytes of other characters; the rest separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def text_terms(text: bytes | None, slice_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a whole UTF-8 text, in lists that each cover about ``slice_bytes`` bytes."""
    data, start = (text or b"").translate(_TERM_BYTES), 0
    while start < len(data):
        end = data.find(b" ", start + slice_bytes)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _term_hash(term: bytes) -> int:
    """Spark's ``xxhash64`` of the term."""
    return xxhash.xxh64_intdigest(term, 42)


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, term`` of terms that stand in at least ``min_docs`` documents of their language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def counted():
            for lang, terms in held.items():
                names = pa.array(list(terms), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(terms), pa.string()), "term": names, "n": pa.array(list(terms.values()), pa.int64())})
            held.clear()

        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                found: set[bytes] = set()
                for part in text_terms(text):
                    found.update(part)
                terms = held[lang]
                size -= len(terms)
                terms.update(found)
                size += len(terms)
                if size >= HELD_TERMS:
                    yield from counted()
                    size = 0
        yield from counted()

    found = docs.select("lang", "text").mapInArrow(count, "lang string, term string, n long")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs).select("lang", "term")


def _index_shard(shard: pa.Table) -> pa.Table:
    """The perfect hash of one shard's terms: its hash seed, bitmaps, and the terms in the order of their slots."""
    terms, seed = shard["term"].cast(pa.binary()).to_pylist(), 0
    keys = np.fromiter(map(_term_hash, terms), dtype=np.uint64, count=len(terms))
    while len(np.unique(keys)) < len(keys):
        seed += 1
        keys = np.fromiter((xxhash.xxh64_intdigest(t, 42 + seed) for t in terms), dtype=np.uint64, count=len(terms))
    index = KeyIndex.build(keys)
    slots = np.empty(len(terms), dtype=np.int64)
    slots[index.rows(keys)] = np.arange(len(terms))
    ordered = shard["term"].take(pa.array(slots)).combine_chunks()
    levels = pa.array([[np.packbits(level).tobytes() for level in index.levels]], pa.list_(pa.binary()))
    row = {"lang": shard["lang"][:1], "shard": shard["shard"][:1], "seed": pa.array([seed], pa.int32()), "levels": levels}
    return pa.table(row | {"terms": pa.array([ordered.to_pylist()], pa.list_(pa.string()))})


class _Shard:
    """A shard's terms by number."""

    def __init__(self, seed: int, levels: list[bytes], terms: pa.Array):
        self.seed, self.terms = seed, terms
        self.index = KeyIndex([np.unpackbits(np.frombuffer(level, np.uint8)) for level in levels])

    def slots(self, terms: pa.Array, keys: np.ndarray) -> np.ndarray:
        """The slot of each term, -1 for terms that are not stored."""
        if self.seed:
            keys = np.fromiter((xxhash.xxh64_intdigest(t, 42 + self.seed) for t in terms.to_pylist()), dtype=np.uint64, count=len(terms))
        rows = self.index.rows(keys)
        stored = self.terms.take(pa.array(np.maximum(rows, 0)))
        return np.where((rows >= 0) & pc.equal(stored, terms).to_numpy(zero_copy_only=False), rows, -1)


def _read_shards(stored: bytes) -> dict[str, dict[int, _Shard]]:
    out: dict[str, dict[int, _Shard]] = defaultdict(dict)
    table = pa.ipc.open_stream(stored).read_all().combine_chunks()
    for i in range(table.num_rows):
        terms = table["terms"][i].values.cast(pa.binary())
        out[table["lang"][i].as_py()][table["shard"][i].as_py()] = _Shard(table["seed"][i].as_py(), table["levels"][i].as_py(), terms)
    return out


_COUNTS = "lang string, shard int, sources array<string>, owners array<int>, slots array<int>, counts array<long>"


def _slot_counts(lang: str, by_source: dict[str, Counter], shards: dict[int, _Shard], n_shards: int) -> Iterator[pa.RecordBatch]:
    """The counts of known terms, one row per shard; ``owners`` are places in ``sources``."""
    terms = pa.array([t for c in by_source.values() for t in c], pa.binary())
    counts = np.fromiter((n for c in by_source.values() for n in c.values()), dtype=np.int64, count=len(terms))
    owners = np.repeat(np.arange(len(by_source), dtype=np.int32), [len(c) for c in by_source.values()])
    keys = np.fromiter((_term_hash(t) for c in by_source.values() for t in c), dtype=np.uint64, count=len(terms))
    shard_of = keys.view(np.int64) % n_shards
    order = np.argsort(shard_of, kind="stable")
    ends = np.searchsorted(shard_of[order], np.arange(n_shards + 1))
    one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
    for k, shard in shards.items():
        at = order[ends[k] : ends[k + 1]]
        slots = shard.slots(terms.take(pa.array(at)), keys[at])
        at, slots = at[slots >= 0], slots[slots >= 0]
        if len(at):
            columns = [one(list(by_source), pa.string()), one(owners[at], pa.int32()), one(slots, pa.int32()), one(counts[at], pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([lang], pa.string()), pa.array([k], pa.int32()), *columns], names=["lang", "shard", "sources", "owners", "slots", "counts"])


def _count_terms(docs: DataFrame, indexes: DataFrame, n_shards: int) -> DataFrame:
    """How often each source has the terms of ``indexes``, in rows like ``_COUNTS``; the indexes are broadcast."""
    sink = pa.BufferOutputStream()
    table = indexes.toArrow()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    stored = docs.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _read_shards(stored.value)
        held: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
        size = 0
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
                if lang not in shards:
                    continue
                terms = held[lang][source]
                size -= len(terms)
                for part in text_terms(text):
                    terms.update(part)
                size += len(terms)
                if size >= HELD_TERMS:
                    for name, found in held.items():
                        yield from _slot_counts(name, found, shards[name], n_shards)
                    held.clear()
                    size = 0
        for name, found in held.items():
            yield from _slot_counts(name, found, shards[name], n_shards)

    return docs.select("lang", "source", "text").mapInArrow(count, _COUNTS)


def _add_slots(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of slots per source, all as long as the highest slot in use asks for."""
    place: dict[str, int] = {}
    slots = np.zeros((0, 0), np.int64)
    for batch in batches:
        for sources, owners, at, n in zip(*(batch[c] for c in ("sources", "owners", "slots", "counts"))):
            rows = np.array([place.setdefault(s, len(place)) for s in sources.as_py()])[owners.values.to_numpy()]
            at = at.values.to_numpy()
            more = max(0, len(place) - len(slots)), max(0, int(at.max()) + 1 - slots.shape[1])
            slots = np.pad(slots, ((0, more[0]), (0, more[1]))) if any(more) else slots
            slots[rows, at] += n.values.to_numpy()  # a source has each slot once in a row
    lang, shard = (k.as_py() for k in key)
    for source, i in place.items():
        counts = pa.ListArray.from_arrays(pa.array([0, slots.shape[1]], pa.int32()), pa.array(slots[i]))
        columns = [pa.array([lang], pa.string()), pa.array([shard], pa.int32()), pa.array([source], pa.string()), counts, pa.array([int(slots[i].sum())], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "shard", "source", "counts", "n"])


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(SCALE * (count + 1) / (total + terms))``, exact for totals below 9 * 10 ** 15."""
    below = total + np.int64(terms)
    share, rest = np.zeros_like(counts), counts + 1
    share, rest = rest // below, rest % below
    for _ in range(3):  # long division by digits of a thousand keeps products small
        share, rest = share * 1000 + rest * 1000 // below, rest * 1000 % below
    return share + 1


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


_ITEMS = "lang string, source string, part string, item string, value long"


def _compare_sources(top_terms: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                terms = batch["terms"][row].values
                sources, totals = batch["sources"][row].as_py(), batch["totals"][row].values.to_numpy()
                counts = np.zeros((len(sources), len(terms)), dtype=np.int64)
                place = {s: i for i, s in enumerate(sources)}
                if held := batch["held"][row].values:
                    for source, found in zip(held.field("source").to_pylist(), held.field("counts")):
                        counts[place[source], : len(found)] = found.values.to_numpy()
                kept = batch["kept"][row].as_py()
                p = shares(counts, totals[:, None], kept)
                q = shares(counts.sum(axis=0), totals.sum(), kept)
                for i, source in enumerate(sources):
                    others = np.flatnonzero(np.arange(len(sources)) != i)
                    sums = [int(_excess(p[i], p[j]).sum()) for j in others]
                    value = _excess(p[i], q)
                    over = np.flatnonzero((counts[i] > 0) & (p[i] > q))
                    if len(over) > top_terms:  # ties with the last one stay, as their order depends on the terms
                        least = np.partition(value[over], len(over) - top_terms)[len(over) - top_terms]
                        over = over[value[over] >= least]
                    items = [sources[j] for j in others] + terms.take(pa.array(over)).to_pylist()
                    n = len(items)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([batch["lang"][row].as_py()] * n, pa.string()),
                        "source": pa.array([source] * n, pa.string()),
                        "part": pa.array(["pair"] * len(others) + ["term"] * len(over), pa.string()),
                        "item": pa.array(items, pa.string()),
                        "value": pa.array([*sums, *value[over].tolist()], pa.int64()),
                    })

    return compare


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """How each source differs from the other sources of its language, and which terms it uses more than the language does.

    ``docs`` has ``text``, ``lang`` and ``source``; null is read as the empty text, other columns are not used.
    Terms are runs of letters and non-ASCII characters, with A-Z in lower case. Of a language, those
    in at least ``min_docs`` documents count. The share of a term among a source's ``N`` term
    occurrences is ``p = 1 + floor(10 ** 9 * (count + 1) / (N + V))`` with ``V`` the language's counted terms.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every other source as
    ``item``, with ``(p - q) ** 2 / q`` (rounded down) summed over all terms, ``q`` being the other
    source's shares. Part ``term`` has the ``top_terms`` terms whose share exceeds that in the
    language most, by the same measure. Ranks go by value, then by item. A source without terms
    still takes part in pairs; an empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    groups = docs.select("lang", "source").distinct()
    kept = checkpointed(frequent_terms(docs, min_docs))
    n_shards = max(1, -(-kept.count() // SHARD_TERMS))
    sharded = kept.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(n_shards)).cast("int"))
    schema = "lang string, shard int, seed int, levels array<binary>, terms array<string>"
    indexes = checkpointed(sharded.groupBy("lang", "shard").applyInArrow(_index_shard, schema))
    # More terms than may be broadcast at once are counted in several passes.
    stored = indexes.agg(F.sum(F.length(F.array_join("terms", "")) + 24 * F.size("terms"))).first()[0] or 0
    passes = -(-int(stored) // BROADCAST_BYTES)
    turn = F.pmod(F.xxhash64("shard"), F.lit(max(passes, 1)))
    counts = docs.sparkSession.createDataFrame([], _COUNTS)
    for k in range(passes):
        counts = counts.union(_count_terms(docs, indexes.where(turn == k), n_shards))
    slots = checkpointed(counts.groupBy("lang", "shard").applyInArrow(_add_slots, "lang string, shard int, source string, counts array<long>, n long"))

    found = groups.join(slots.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    by_lang = found.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("all"))
    totals = by_lang.join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept")), "lang").select("lang", "kept", F.col("all.source").alias("sources"), F.col("all.n").alias("totals"))
    held = slots.groupBy("lang", "shard").agg(F.collect_list(F.struct("source", "counts")).alias("held"))
    shards = indexes.select("lang", "shard", "terms").join(held, ["lang", "shard"], "left").join(totals, "lang")
    values = checkpointed(shards.select("lang", "terms", "held", "sources", "totals", "kept").mapInArrow(_compare_sources(top_terms), _ITEMS))
    others = groups.withColumnRenamed("source", "item")
    unequal = groups.join(others, "lang").where("source <> item").selectExpr("lang", "source", "'pair' AS part", "item", "0L AS value")
    pairs = values.where("part = 'pair'").union(unequal).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = [F.desc("value"), F.col("item")]
    ranked = top_n_per_group(pairs, ["lang", "source"], order, None)
    return ranked.union(top_n_per_group(values.where("part = 'term'"), ["lang", "source"], order, top_terms))
