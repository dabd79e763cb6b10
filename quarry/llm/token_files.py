"""Token ids in binary files, with constant-time access to a document by its key.

A file starts with the raw ids of its documents, little-endian and each followed by the
end id, so that any prefix-free reader can stream it. Behind them stands an index: a
minimal perfect hash gives each key its own row among ``n`` without storing keys for the
search, and the row holds the document's offset, its length and a fingerprint of the key
that unmasks keys that are not there.

Keys ascend from file to file. A small table beside the files holds the first and last
key of each, so that a lookup in the folder opens only files that can hold the key.

Files are written by Spark's text writer, with the end id as line separator. They
therefore reach any store that Spark can write to, and only finished tasks leave a file.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import text_slices
from quarry.llm.pieces import text_encoder
from quarry.session import checkpointed

MAGIC = 0x31584449454B4F54  # "TOKEIDX1" in little-endian bytes
MIN_LEVEL_BITS = 64
TRAILER = 48  # bytes at the end: first and last known id, number of null ids, levels, documents, MAGIC
FILE_TEXT_BYTES = 256 << 20  # of text per file at most, about; a file is read as one value of at most 2 GB
RANGES = "_ranges"  # Spark's readers of the whole folder skip names with an underscore
READ_SCHEMA = "doc_id long, shard int, local_start long, n_tokens long, ids_crc32 long"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of 64-bit keys (the finaliser of SplitMix64)."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _level_bits(left: int) -> int:
    return max(MIN_LEVEL_BITS, -(-2 * left // 64) * 64)


class KeyIndex:
    """A minimal perfect hash over distinct 64-bit keys.

    In each level the keys that are left hash into a bitmap of twice their number; those
    alone on their bit stay there and the rest go on to the next level. A key's row is
    the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        bits = np.concatenate([*levels, np.zeros(0, dtype=np.uint8)])
        self._rank = np.cumsum(bits, dtype=np.int64) - bits
        self._starts = np.cumsum([0, *map(len, levels)])

    @staticmethod
    def build(keys: np.ndarray) -> "KeyIndex":
        levels, left = [], keys.astype(np.uint64)
        while len(left):
            at = _mix(left, len(levels)) % np.uint64(_level_bits(len(left)))
            hits = np.bincount(at.astype(np.int64), minlength=_level_bits(len(left)))
            levels.append((hits == 1).astype(np.uint8))
            left = left[hits[at.astype(np.int64)] > 1]
        return KeyIndex(levels)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key; -1, or any row, for keys that were not indexed."""
        keys = keys.astype(np.uint64)
        rows, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for k, level in enumerate(self.levels):
            at = (_mix(keys[left], k) % np.uint64(len(level))).astype(np.int64)
            found = level[at] == 1
            rows[left[found]] = self._rank[self._starts[k] + at[found]]
            left = left[~found]
        return rows


def _key(doc_ids: np.ndarray, is_null: np.ndarray, repeat: np.ndarray) -> np.ndarray:
    """One key per document: its id, whether that is null, and how many rows of the same id came before."""
    extra = repeat.astype(np.uint64) * np.uint64(2) + is_null.astype(np.uint64)
    return np.where(extra == 0, doc_ids.astype(np.uint64), _mix(doc_ids.astype(np.uint64) ^ _mix(extra, 98), 99))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 97) >> np.uint64(32)).astype("<u4")


def _repeats(ids: np.ndarray, is_null: np.ndarray) -> np.ndarray:
    """How many equal ids stand directly before each of the sorted ids."""
    n = len(ids)
    new = np.r_[True, (ids[1:] != ids[:-1]) | (is_null[1:] != is_null[:-1])][:n]
    return np.arange(n) - np.maximum.accumulate(np.where(new, np.arange(n), 0))


def index_bytes(doc_ids: list[int | None], lengths: np.ndarray) -> bytes:
    """The index that stands behind the ids: bitmaps, one row per document, the ids by order of storage, sizes."""
    is_null = np.array([d is None for d in doc_ids], dtype=bool)
    ids = np.array([d or 0 for d in doc_ids], dtype="<i8")
    keys = _key(ids, is_null, _repeats(ids, is_null))
    index = KeyIndex.build(keys)
    rows, lengths = index.rows(keys), np.asarray(lengths, dtype="<u8")
    table = np.zeros(len(ids), dtype=[("offset", "<u8"), ("length", "<u8"), ("fingerprint", "<u4")])
    table["offset"][rows], table["length"][rows], table["fingerprint"][rows] = np.cumsum(lengths) - lengths, lengths, _fingerprints(keys)
    bitmap = np.packbits(np.concatenate([*index.levels, np.zeros(0, np.uint8)])).tobytes()
    sizes = np.array([*map(len, index.levels)], dtype="<u8")
    ends = ids[~is_null][[0, -1]] if not is_null.all() else np.zeros(2, dtype="<i8")
    trailer = ends.tobytes() + np.array([is_null.sum(), len(index.levels), len(ids), MAGIC], dtype="<u8").tobytes()
    return bitmap + table.tobytes() + ids.tobytes() + np.packbits(is_null).tobytes() + sizes.tobytes() + trailer


class TokenFile:
    """A whole file in memory: documents by key, or all in the order of storage."""

    def __init__(self, content: bytes, id_bytes: int):
        body = memoryview(content)[: len(content) - id_bytes]  # the writer ends the index like a document
        n_levels, n, magic = np.frombuffer(body[-24:], dtype="<u8").tolist()
        if magic != MAGIC:
            raise ValueError("not a token file, or not a whole one")
        end = len(body) - TRAILER - 8 * n_levels
        sizes, parts = np.frombuffer(body[end:-TRAILER], dtype="<u8").astype(np.int64), []
        for size in (-(-n // 8), 8 * n, 20 * n, int(sizes.sum()) // 8):
            parts.append(body[end - size : end])
            end -= size
        self._null = np.unpackbits(np.frombuffer(parts[0], np.uint8))[:n].astype(bool)
        self._stored = np.frombuffer(parts[1], dtype="<i8")
        self._table = np.frombuffer(parts[2], dtype=[("offset", "<u8"), ("length", "<u8"), ("fingerprint", "<u4")])
        self._index = KeyIndex(np.split(np.unpackbits(np.frombuffer(parts[3], np.uint8)), np.cumsum(sizes)[:-1]) if n_levels else [])
        self.ids = np.frombuffer(body[:end], dtype=f"<u{id_bytes}")
        self.doc_ids = [None if null else int(d) for d, null in zip(self._stored, self._null)]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        rows = self._index.rows(keys)
        if not len(self._table):
            return rows
        return np.where((rows >= 0) & (self._table["fingerprint"][rows] == _fingerprints(keys)), rows, -1)

    def get(self, doc_id: int | None, repeat: int = 0) -> np.ndarray | None:
        """The ids of a document, end id included; ``repeat`` counts rows of the same ``doc_id``. None if absent."""
        key = _key(np.array([doc_id or 0], dtype=np.int64), np.array([doc_id is None]), np.array([repeat]))
        row = int(self._find(key)[0])
        if row < 0:
            return None
        start, length = int(self._table["offset"][row]), int(self._table["length"][row])
        return self.ids[start : start + length]

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of every stored document, looked up by key."""
        rows = self._find(_key(self._stored, self._null, _repeats(self._stored, self._null)))
        return self._table["offset"][rows].astype(np.int64), self._table["length"][rows].astype(np.int64)


def id_width(vocabulary: int) -> int:
    return 2 if vocabulary <= 1 << 16 else 4


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, files: int | None = None) -> int:
    """Write the ids of all texts under ``path`` in ascending ``doc_id`` order; returns the bytes per id.

    Null texts are empty documents, null ids come first, and rows of one id stay
    together. There are ``files`` files, by default as many as the session's shuffle
    partitions, or more if the texts are too large for that. ``path`` must not exist.
    """
    width = id_width(text_encoder(vocabulary).vocabulary)
    end = int(end_id).to_bytes(width, "little")
    if max(end) > 127:
        raise ValueError("the bytes of the end id must be below 128")
    if not files:
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        files = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-text_bytes // FILE_TEXT_BYTES))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, lengths = text_encoder(vocabulary), [], []
        for batch in batches:
            doc_ids += batch.column(0).to_pylist()
            for texts in text_slices(batch.column(1).to_pylist()):
                ids, counts = encoder.encode(texts)
                ends = np.cumsum(counts)
                raw = ids.astype(f"<u{width}").tobytes()
                lengths.append(counts + 1)
                yield pa.RecordBatch.from_pydict({"value": [raw[a * width : b * width] for a, b in zip(ends - counts, ends)]})
        yield pa.RecordBatch.from_pydict({"value": [index_bytes(doc_ids, np.concatenate([*lengths, np.zeros(0, np.int64)]))]})

    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
    rows.write.option("lineSep", end.decode("ascii")).text(path)
    _write_ranges(docs.sparkSession, path, width)
    return width


def _write_ranges(spark: SparkSession, path: str, id_bytes: int) -> None:
    """Write the first and last ``doc_id`` of each file, and whether it has null ones, beside the files."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, trailer in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first, last, nulls, _, n, _ = np.frombuffer(trailer, dtype="<i8").tolist()
                row = {"file": name, "first": first if n > nulls else None, "last": last if n > nulls else None, "has_null": nulls > 0}
                yield pa.RecordBatch.from_pylist([row], pa.schema({"file": pa.string(), "first": pa.int64(), "last": pa.int64(), "has_null": pa.bool_()}))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    trailer = F.substring("content", -TRAILER - id_bytes, TRAILER)  # the writer ends the index like a document
    named = files.select(F.substring_index("path", "/", -1).alias("file"), trailer.alias("trailer"))
    named.mapInArrow(ends, "file string, first long, last long, has_null boolean").repartition(1).write.parquet(f"{path}/{RANGES}")


def files_with(spark: SparkSession, path: str, doc_ids: Iterable[int | None]) -> list[str]:
    """The files under ``path`` that can hold any of these documents."""
    wanted = set(doc_ids)
    known = sorted(wanted - {None})

    def can_hold(r) -> bool:
        at = len(known) if r["first"] is None else bisect_left(known, r["first"])
        return (r["has_null"] and None in wanted) or (at < len(known) and known[at] <= r["last"])

    return sorted(f"{path}/{r['file']}" for r in spark.read.parquet(f"{path}/{RANGES}").collect() if can_hold(r))


def find_documents(spark: SparkSession, path: str, id_bytes: int, doc_ids: Iterable[int | None]) -> DataFrame:
    """``doc_id`` and ``ids`` (end id included) of the stored rows of these documents; opens only files that can hold them."""
    wanted = list(set(doc_ids))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_py(), id_bytes)
                for doc_id in wanted:
                    repeat = 0
                    while (ids := file.get(doc_id, repeat)) is not None:
                        yield pa.RecordBatch.from_pydict({"doc_id": pa.array([doc_id], pa.int64()), "ids": pa.array([ids.astype(np.int64)], pa.list_(pa.int64()))})
                        repeat += 1

    schema, files = "doc_id long, ids array<long>", files_with(spark, path, wanted)
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.format("binaryFile").load(files).select("content").mapInArrow(find, schema)


def read_token_files(spark: SparkSession, path: str, id_bytes: int) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids_crc32`` of every stored document."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = TokenFile(content.as_py(), id_bytes)
                starts, lengths = file.spans()
                crcs = [zlib.crc32(file.ids[a : a + n].astype("<u4").tobytes()) for a, n in zip(starts.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame({"doc_id": pd.array(file.doc_ids, dtype="Int64"), "shard": np.int32(shard), "local_start": starts, "n_tokens": lengths, "ids_crc32": np.array(crcs, dtype=np.int64)}),
                    preserve_index=False,
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    shard = F.regexp_extract("path", r"part-(\d+)", 1).cast("int")
    stored = checkpointed(files.select(shard.alias("shard"), "content").mapInArrow(digest, READ_SCHEMA))
    sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("offset"))  # one row per file
    return stored.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("offset") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32")
