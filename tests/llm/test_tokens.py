"""Token files, counts and packing against the tokenizer libraries on whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm.pieces import PieceTable
from quarry.llm.packing import pack, pack_documents
from quarry.llm.token_counts import TokenCounter, count_tokens
from quarry.llm.token_files import KeyIndex, TokenFile, files_with, find_documents, index_bytes, read_token_files, write_token_files
from quarry.session import scratch_path

VOCABULARIES = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, start string, length string"


def odd_texts():
    """Made-up strings of fragments that tokenizers treat in special ways."""
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "▁", "a", "The", "don't", "é", "é", "İ", "日本", "😀", "12", "</s>", "<|endoftext|>", "<|startoftext|>", "!!", "#", "\r\n", "\x00", "abab"]
    texts = [None, "", " ", "\n", "x" * 900, " " * 700, "word " * 6000]
    return texts + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(1500)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 10_007, t, "x", "y") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def library_ids(name, docs, end_id):
    tokenizer = Tokenizer.from_file(os.path.join(VOCABULARIES, name))
    rows = sorted((r.doc_id, r.text or "") for r in docs.collect())
    encoded = tokenizer.encode_batch([t for _, t in rows], add_special_tokens=False)
    return {i: np.array([*e.ids, end_id], dtype="<u4") for (i, _), e in zip(rows, encoded)}


def test_token_files_hold_the_ids_of_all_documents_in_order(spark, docs):
    path = scratch_path(spark, "tokens")
    width = write_token_files(docs, path, os.path.join(VOCABULARIES, "byte_bpe_50k.json"), end_id=2, files=5)
    want, start, expected = library_ids("byte_bpe_50k.json", docs, 2), 0, []
    for i, ids in want.items():
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path, width).collect())) == expected
    files = [TokenFile(bytes(r.content), width) for r in spark.read.format("binaryFile").load(path).collect()]
    for i in list(want)[::50]:
        hits = [ids for f in files if (ids := f.get(i)) is not None]
        assert len(hits) == 1 and hits[0].tolist() == want[i].tolist()
    assert not any(f.get(k) is not None for f in files for k in range(20_000, 20_500))


def test_repeated_and_null_keys_and_empty_table(spark):
    vocabulary = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    for rows in ([], [(3, "a b"), (3, "a b"), (None, "c"), (None, None), (-4, "")]):
        path = scratch_path(spark, "tokens")
        df = spark.createDataFrame(rows, "doc_id long, text string")
        got = read_token_files(spark, path, write_token_files(df, path, vocabulary, end_id=2, files=2)).collect()
        assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == sorted((i or 0, len((t or "").split()) + 1) for i, t in rows)
        assert sorted(r.start for r in got) == np.cumsum([0, *[r.n_tokens for r in sorted(got, key=lambda r: r.start)]])[: len(got)].tolist()


def test_a_lookup_in_the_folder_opens_only_files_that_can_hold_the_document(spark):
    path, vocabulary = scratch_path(spark, "tokens"), os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    rows = [(i * 2, f"word {i}") for i in range(-50, 50)] + [(8, "again"), (None, "a"), (None, "b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    width = write_token_files(docs, path, vocabulary, end_id=2, files=4)
    tokenizer = Tokenizer.from_file(vocabulary)
    for wanted in ([8], [None], [-100, 98], [7], [500], []):
        want = sorted([i or 0, *tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in rows if i in wanted)
        assert sorted([r.doc_id or 0, *r.ids] for r in find_documents(spark, path, width, wanted).collect()) == want
        assert len(files_with(spark, path, wanted)) <= len(wanted)
    assert len(files_with(spark, path, [i for i, _ in rows])) == 4


def test_key_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 20_000))
    index = KeyIndex.build(keys)
    assert sorted(index.rows(keys).tolist()) == list(range(len(keys)))
    raw = np.arange(10, dtype="<u2").tobytes()
    file = TokenFile(raw + index_bytes([5, 9], np.array([4, 6])) + b"\2\0", 2)
    assert file.get(9).tolist() == [4, 5, 6, 7, 8, 9] and file.get(6) is None


def test_counts_equal_the_library(spark, docs):
    library = SentencePieceProcessor(model_file=os.path.join(VOCABULARIES, "piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, os.path.join(VOCABULARIES, "piece_bpe_32k.model")).collect()}
    for r in docs.collect():
        n = len(library.encode(r.text or ""))
        assert got[r.doc_id] == (len((r.text or "").encode()), n, n > 4096), r.text


def test_packed_pieces_are_whole_and_fill_sequences_without_gaps(spark, docs):
    want = library_ids("word_bpe_49k.json", docs, 0)
    rows = pack_documents(docs, os.path.join(VOCABULARIES, "word_bpe_49k.json"), capacity=2048).collect()
    pieces = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}
    assert len(pieces) == len(rows)
    assert pieces == {(i, k): (a, len(ids[a : a + 2048]), zlib.crc32(ids[a : a + 2048].tobytes())) for i, ids in want.items() for k, a in enumerate(range(0, len(ids), 2048))}
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048 and len(filled) == -(-sum(filled.values()) // 2048)
    assert pack_documents(docs.limit(0), os.path.join(VOCABULARIES, "word_bpe_49k.json")).count() == 0


def fewest_sequences(lengths, capacity):
    """A proven lower bound: pieces over half a sequence need one each, and smaller ones only fit into their gaps."""
    best = 0
    for k in range(capacity // 2 + 1):  # pieces of at least k do not fit beside those over capacity - k
        alone = (lengths > capacity - k).sum()
        large = lengths[(lengths > capacity / 2) & (lengths <= capacity - k)]
        small = lengths[(lengths >= k) & (lengths <= capacity / 2)].sum()
        best = max(best, alone + len(large) + max(0, -(-(small - (capacity * len(large) - large.sum())) // capacity)))
    return best


def test_two_pieces_replace_the_smallest_when_they_fill_the_gap_better():
    sequence, offset = pack(np.array([6, 3, 2, 2]), 10)  # greedy alone leaves 6 + 3 and 2 + 2
    assert len({sequence[0], sequence[2], sequence[3]}) == 1 and sequence[1] != sequence[0]
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 101, 3000)
    sequence, offset = pack(lengths, 100)
    assert np.bincount(sequence, lengths).max() <= 100 and sequence.max() + 1 <= 1.005 * fewest_sequences(lengths, 100)


def test_counts_of_very_long_words_equal_the_library(spark):
    path, rng = os.path.join(VOCABULARIES, "piece_bpe_32k.model"), np.random.default_rng(3)
    parts = ["a", "b", "th", "ing", "aba", "é", "日", "0", "--", "er"]
    words = ["".join(rng.choice(parts[:n], 100_000)) for n in (1, 2, 5, 10)] + ["".join(rng.choice(parts, 40)) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    library = SentencePieceProcessor(model_file=path)
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()} == {i: len(library.encode(w)) for i, w in enumerate(words)}


def test_piece_table_forgets_rare_pieces_without_changing_results():
    encoded = []

    def encode(pieces):
        encoded.extend(pieces)
        return np.array([ord(c) for p in pieces for c in p], dtype=np.int32), np.array([len(p) for p in pieces])

    table = PieceTable(encode, limit=50)
    for start in range(0, 1000, 20):
        pieces = ["often", "often", "", *(f"w{i}" for i in range(start, start + 20))]
        rows = table.rows(pieces)
        assert table.lengths(rows).tolist() == [len(p) for p in pieces]
        assert table.values(rows).tolist() == [ord(c) for p in pieces for c in p]
    assert encoded.count("often") == 1


def test_counts_stay_right_after_the_counter_forgets_rare_words():
    path = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    library, counter = SentencePieceProcessor(model_file=path), TokenCounter(path, limit=1_000)
    for start in range(0, 90_000, 30_000):
        texts = [f"often  word{i} {i * 7919}" for i in range(start, start + 30_000)]
        texts += texts[-300:]  # the words to keep lie far behind in the table
        assert counter.count(texts).tolist() == [len(ids) for ids in library.encode(texts)]
