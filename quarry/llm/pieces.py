"""Token ids of whole texts, with each distinct piece of text encoded once.

Sub-word tokenizers never join characters across certain borders, so a text's ids are
the ids of its pieces in a row. Pieces repeat a lot; a worker process keeps the ids of
those it has seen in one flat array and looks them up for whole batches of texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

_LOOSE_SPACE = re.compile(r"[ \n](?=\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")
# Latin letters, then ASCII punctuation: every supported vocabulary splits between the two.
_PLAIN = re.compile(r"(\n?)([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!-/:-@\[-`{-~]*)")
# Byte-level vocabularies write bytes as printable characters; those that are not printable follow from 256.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _PRINTABLE))}


class _Index(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = n = len(self)
        self.new.append(key)
        return n


class PieceTable:
    """Ragged rows of integers per distinct piece.

    Beyond ``limit`` pieces it forgets those that were asked for once only, and the rarest
    others if more than half of the limit would stay.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self._encode, self._limit = encode, limit
        self._index = _Index()
        self._index.new = []
        self._values, self._used = np.zeros(1 << 16, dtype=np.int32), 0
        self._lengths, self._starts, self._asked = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def _forget(self) -> None:
        often = np.flatnonzero(self._asked > 1)
        often = np.sort(often[np.argsort(-self._asked[often], kind="stable")[: self._limit // 2]])
        pieces = list(self._index)
        self._values = self.values(often)
        self._index = _Index((pieces[row], i) for i, row in enumerate(often.tolist()))
        self._index.new = []
        self._lengths, self._asked, self._used = self._lengths[often], self._asked[often] // 2, len(self._values)
        self._starts = np.cumsum(self._lengths) - self._lengths

    def rows(self, pieces: Sequence) -> np.ndarray:
        """The row number of each piece, after encoding those that are new."""
        if len(self._index) > self._limit:
            self._forget()
        found = np.fromiter(map(self._index.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        if new := self._index.new:
            values, lengths = self._encode(new)
            self._index.new = []
            if self._used + len(values) > len(self._values):
                self._values = np.concatenate([self._values[: self._used], np.zeros(self._used + 2 * len(values), dtype=np.int32)])
            self._values[self._used : self._used + len(values)] = values
            self._starts = np.concatenate([self._starts, self._used + np.cumsum(lengths) - lengths])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._used += len(values)
            self._asked = np.concatenate([self._asked, np.zeros(len(new), dtype=np.int64)])
        self._asked += np.bincount(found, minlength=len(self._asked))
        return found

    def lengths(self, rows: np.ndarray) -> np.ndarray:
        return self._lengths[rows]

    def values(self, rows: np.ndarray) -> np.ndarray:
        """The rows' integers, one row after the other."""
        lengths = self._lengths[rows]
        shift = self._starts[rows] - (np.cumsum(lengths) - lengths)
        return self._values[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


def _words_with_space(text: str) -> list:
    """Pieces of a text for byte-level vocabularies, where a space belongs to the word after it.

    Each piece but the first stands for itself with a space in front, unless it starts
    with a line break; the first is a tuple. Longer runs of white space stay with the
    piece before, but for a last space.
    """
    words = _WORD_START.split(text) if _LOOSE_SPACE.search(text) else text.replace("\n", " \n").split(" ")
    words[0] = (words[0],)
    return words


def _words(text: str) -> list:
    """Pieces of a text for vocabularies that drop white space."""
    return text.replace("\n", " ").split(" ")


def _splitter(spec: dict) -> Callable[[str], list] | None:
    """How texts may be cut for this vocabulary file; None if only whole texts are safe."""
    steps = lambda part, inner: [s["type"] for s in (part or {}).get(inner, [part] if part else [])]
    normal, cut = steps(spec["normalizer"], "normalizers"), steps(spec["pre_tokenizer"], "pretokenizers")
    if not normal and cut == ["ByteLevel"] and spec["pre_tokenizer"]["use_regex"] and not spec["pre_tokenizer"]["add_prefix_space"]:
        return _words_with_space
    if normal == ["NFC", "Replace", "Lowercase"] and cut == ["Split", "ByteLevel"]:
        return _words
    return None


class TextEncoder:
    """Ids of texts by a vocabulary file of the ``tokenizers`` library, without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self._model = self.tokenizer.model
        self._split = _splitter(spec)
        self._lower = self._split is _words
        self._table = PieceTable(self._encode_pieces)

    def _encode_pieces(self, pieces: list) -> tuple[np.ndarray, np.ndarray]:
        if self._split is None:
            rows = self._encode_whole(pieces)
        else:
            rows, words, marks, odd = [None] * len(pieces), {}, {"": []}, []
            lead = " " if self._split is _words_with_space else ""
            for i, p in enumerate(pieces):
                plain = _PLAIN.fullmatch(p) if type(p) is str else None
                if plain is None:
                    odd.append(i)
                    continue
                line, word, mark = plain.groups()
                key = word if line else lead + word
                if key not in words:
                    words[key] = self._encode_word(key)
                for m in (line, mark):
                    if m not in marks:
                        marks[m] = self._encode_whole([m])[0]
                rows[i] = marks[line] + words[key] + marks[mark]
            for i, ids in zip(odd, self._encode_whole([self._text_of(pieces[i], lead) for i in odd])):
                rows[i] = ids
        lengths = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
        return np.fromiter(chain.from_iterable(rows), dtype=np.int32, count=int(lengths.sum())), lengths

    @staticmethod
    def _text_of(piece: str | tuple, lead: str) -> str:
        if type(piece) is tuple:
            return piece[0]
        return piece if piece.startswith("\n") else lead + piece

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_word(self, word: str) -> list[int]:
        """The ids of one word of Latin letters straight from the vocabulary's merges."""
        if self._lower:
            word = word.lower()
        if word.isascii():
            word = word.replace(" ", chr(_BYTE_CHARS[32]))
        else:
            word = word.encode().decode("latin-1").translate(_BYTE_CHARS)
        return [t.id for t in self._model.tokenize(word)]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text."""
        pieces, counts = [], []
        for t in texts:
            own = self._split(t) if self._split else [t]
            counts.append(len(own))
            pieces += own
        rows = self._table.rows(pieces)
        ends = np.concatenate([[0], np.cumsum(self._table.lengths(rows))])
        borders = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        return self._table.values(rows), np.diff(borders)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per vocabulary file and worker process."""
    return TextEncoder(path)
