"""Pack tokenised documents into sequences of a fixed length with little waste.

A sequence is filled greedily with the longest piece that still fits. When nothing fits
any more, its smallest piece may give way to two waiting pieces that fill the widened
gap more tightly. Only the lengths matter for this, so a packer keeps the waiting pieces
by length, and finds the longest that fits from a bit set of the lengths left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import text_slices
from quarry.llm.pieces import text_encoder
from quarry.session import checkpointed

PIECE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
PACKED = "sequence_id long, offset long"


def pieces_of(text: Column, vocabulary: str, end_id: int, capacity: int) -> Column:
    """The token ids of a text and its end id, cut every ``capacity`` ids: position, length and checksum of each piece."""

    @F.pandas_udf(PIECE)
    def cut(texts: pd.Series) -> pd.Series:
        encoder, out = text_encoder(vocabulary), []
        for some in text_slices(texts):
            ids, counts = encoder.encode(some)
            ids, ends = ids.astype("<u4"), np.cumsum(counts)
            for a, b in zip((ends - counts).tolist(), ends.tolist()):
                own = np.append(ids[a:b], np.uint32(end_id))
                out.append([(k, i, len(part), zlib.crc32(part.tobytes())) for k, i in enumerate(range(0, len(own), capacity)) for part in [own[i : i + capacity]]])
        return pd.Series(out, dtype=object)

    return cut(text)


def best_two(free: int, waiting: int, counts: list[int], floor: int) -> tuple[int, int] | None:
    """The two waiting lengths with the largest sum in ``floor + 1 .. free``, or None.

    Bit ``n`` of ``waiting`` is set if a piece of length ``n`` waits; ``counts`` says how many.
    """
    best, found = floor, None
    large = (waiting & ((1 << free) - 1)).bit_length() - 1
    while large > 0 and 2 * large > best:
        small = (waiting & ((1 << min(large, free - large) + 1) - 1)).bit_length() - 1
        if small == large and counts[large] < 2:
            small = (waiting & ((1 << large) - 1)).bit_length() - 1
        if small > 0 and large + small > best:
            best, found = large + small, (large, small)
            if best == free:
                break
        large = (waiting & ((1 << large) - 1)).bit_length() - 1
    return found


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece. All lengths must be in ``1 .. capacity``."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1).tolist()
    tops = np.cumsum(counts).tolist()  # pieces of one length are taken from the end of their run
    waiting = sum(1 << n for n, c in enumerate(counts) if c)
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)

    def take(n: int) -> None:
        nonlocal waiting
        counts[n] -= 1
        if not counts[n]:
            waiting ^= 1 << n

    number = 0
    while waiting:
        chosen, free = [], capacity
        while fits := waiting & ((1 << free + 1) - 1):
            n = fits.bit_length() - 1
            take(n)
            chosen.append(n)
            free -= n
        if free and len(chosen) > 1 and (two := best_two(free + chosen[-1], waiting, counts, chosen[-1])):
            smallest = chosen.pop()  # pieces are chosen in falling length
            counts[smallest] += 1
            waiting |= 1 << smallest
            for n in two:
                take(n)
                chosen.append(n)
        at = 0
        for n in chosen:
            tops[n] -= 1
            row = order[tops[n]]
            sequence[row], offset[row] = number, at
            at += n
        number += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int, rows_per_group: int = 200_000) -> DataFrame:
    """``pieces`` (with a ``length`` column) with ``sequence_id`` and ``offset``.

    Pieces are dealt evenly into groups of about ``rows_per_group``, each packed on its
    own by one task; a group leaves at most a few sequences half empty. Columns named
    like the two new ones are replaced.
    """
    pieces = checkpointed(pieces.drop("sequence_id", "offset"))
    groups = max(1, -(-pieces.count() // rows_per_group))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            task = held[0].column("__group__")[0].as_py()
            sequence, offset = pack(table["length"].to_numpy(), capacity)
            table = table.drop_columns("__group__").append_column("sequence_id", pa.array(sequence + (task << 40))).append_column("offset", pa.array(offset))
            yield from table.to_batches()

    dealt = pieces.repartition(groups).withColumn("__group__", F.spark_partition_id().cast("long"))
    return dealt.mapInArrow(run, f"{schema}, {PACKED}")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Every piece of every document and its place in a packed sequence.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A text is
    its token ids and ``end_id``; null is empty. Only texts of more than ``capacity`` ids
    are cut. Repeated rows are packed as often as they occur.
    """
    cut = docs.select("doc_id", F.explode(pieces_of(F.col("text"), vocabulary, end_id, capacity)).alias("p"))
    return pack_pieces(cut.select("doc_id", "p.*"), capacity)
