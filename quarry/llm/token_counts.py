"""Token counts of whole texts under a byte-pair vocabulary, without producing tokens.

Texts are cut into words with the spaces before them, which such vocabularies never join.
All new words of a batch lie in one ragged array of symbols. In every step each word
merges its best-ranked pair of neighbours wherever it stands, all words at once, until no
pair of any word is in the vocabulary. What counts is the number of symbols that survive.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import text_slices
from quarry.llm.pieces import PieceTable

SPACE = "▁"  # stands for a space in vocabularies of the sentencepiece library
NO_PAIR = np.iinfo(np.int64).max


class MergeTable:
    """The pairs of symbols that a vocabulary joins, their ranks and results."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        normal = [p for p in model.pieces if p.type == p.NORMAL]
        rules = model.normalizer_spec
        plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback or not plain or any(p.type in (p.USER_DEFINED, p.UNUSED) for p in model.pieces):
            raise ValueError("only plain byte-pair models with byte fallback are supported")
        if any(SPACE in p.piece.lstrip(SPACE) for p in normal):
            raise ValueError("the vocabulary has pieces that span words")
        scores = {p.piece: p.score for p in normal}
        # Every character of the vocabulary is a symbol, also one that is no piece of its own.
        self.symbols = {s: i for i, s in enumerate(dict.fromkeys([*scores, *(c for p in scores for c in p)]))}
        rank = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = sorted(
            (self.symbols[p[:k]] * len(self.symbols) + self.symbols[p[k:]], rank[score], self.symbols[p])
            for p, score in scores.items()
            for k in range(1, len(p))
            if p[:k] in self.symbols and p[k:] in self.symbols
        )
        self.keys, self.ranks, self.results = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        # A symbol that is no piece falls back to one token per UTF-8 byte.
        self.tokens = np.array([1 if s in scores else len(s.encode()) for s in self.symbols], dtype=np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair; ``NO_PAIR`` where the vocabulary has none."""
        keys = left * len(self.symbols) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], NO_PAIR), self.results[at]

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word (spaces already written as in the vocabulary)."""
        symbol_of = self.symbols.get
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        # Characters outside the vocabulary are negative: minus their UTF-8 length.
        symbols = np.array([symbol_of(c) if c in self.symbols else -len(c.encode()) for w in words for c in w], dtype=np.int64)
        tokens = np.zeros(len(words), dtype=np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        rank, result = self._pairs(symbols, word)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(symbols)]))
            done = best == NO_PAIR
            if done.any():  # nothing left to merge in these words: count their symbols and drop them
                left = symbols[done]
                np.add.at(tokens, word[done], np.where(left < 0, -left, self.tokens[left]))
            at = self._merged_together(symbols, word, rank, result, np.flatnonzero((rank == best) & ~done))
            symbols[at] = result[at]
            keep = ~done
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            changed = place[at]
            symbols, word, rank, result = symbols[keep], word[keep], rank[keep], result[keep]
            touched = np.concatenate([changed, changed[changed > 0] - 1])
            rank[touched], result[touched] = self._pairs_at(symbols, word, touched)
        return tokens

    def _merged_together(self, symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, result: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of the places of each word's best pair, those that merging from left to right, one by one, would reach.

        Of overlapping places every second one is left out. The first merge that makes a pair of
        the same or a better rank is the last of its word, as that pair comes next.
        """
        run = np.r_[True, np.diff(at) > 1][: len(at)]
        at = at[(at - np.maximum.accumulate(np.where(run, at, 0))) % 2 == 0]
        if len(at) < 2 or not (word[at][1:] == word[at][:-1]).any():
            return at
        merged, own = result[at], word[at]
        beside = np.r_[False, np.diff(at) == 2]  # the place before is merged as well
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        left = np.where(beside, np.r_[0, merged[:-1]], symbols[before])
        joins_left = (word[before] == own) & (at > 0) & (self.find(left, merged)[0] <= rank[at])
        joins_right = (word[after] == own) & (at + 2 < len(symbols)) & (self.find(merged, symbols[after])[0] <= rank[at])
        stops = np.cumsum(joins_left | joins_right)
        stops -= joins_left | joins_right  # such merges further left
        return at[stops == stops[np.searchsorted(own, own)]]

    def _pairs(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._pairs_at(symbols, word, np.arange(len(symbols)))

    def _pairs_at(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the pair that starts at each position; a word's last symbol starts none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        rank, result = self.find(symbols[at], symbols[after])
        return np.where((word[at] == word[after]) & (after > at), rank, NO_PAIR), result


def _words(text: str) -> list[str]:
    """The words of a text, each with the spaces before it; the text itself starts with an implied space."""
    if not text:
        return []
    parts = text.split(" ")
    if "" not in parts and SPACE not in text:
        return parts
    words, spaces = [], ""
    for part in (SPACE + text.replace(" ", SPACE)).split(SPACE)[1:]:
        if part:
            words.append(spaces + part)
            spaces = ""
        else:
            spaces += SPACE
    return [*words, spaces] if spaces else words


class TokenCounter:
    """Token counts of whole texts; the table of pieces holds one integer per word, its count."""

    def __init__(self, path: str, limit: int = 400_000):
        merges = MergeTable(path)

        def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            # A word stands for itself after one space; a run of spaces at the end of a text for itself.
            parts = text_slices((w if w.strip(SPACE) == "" else SPACE + w for w in words), 200_000)
            return np.concatenate([merges.count(part) for part in parts]), np.ones(len(words), dtype=np.int64)

        self._table = PieceTable(encode, limit)

    def count(self, texts: list[str]) -> np.ndarray:
        words, sizes = [], []
        for t in texts:
            own = _words(t)
            sizes.append(len(own))
            words += own
        ends = np.concatenate([[0], np.cumsum(self._table.values(self._table.rows(words)), dtype=np.int64)])
        return np.diff(ends[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])])


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One counter per vocabulary file and worker process."""
    return TokenCounter(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """The number of tokens of each whole text (null: 0) under a sentencepiece byte-pair model."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = token_counter(vocabulary)
        return pd.Series(np.concatenate([*(counter.count(some) for some in text_slices(texts)), np.zeros(0, dtype=np.int64)]))

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and whether they exceed ``limit``, one row per row of ``docs``."""
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text"), vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
