"""Find and remove passages of test items in training documents.

The items share a suffix automaton over their words. Reading a document word by word,
its state always stands for the longest passage that ends here and occurs in some item.
A passage of ``window`` words is a hit, and so is a whole item that is shorter.

Most documents share single words with the items, but rarely many in a row. Only
stretches whose neighbouring words all follow each other in some item are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import all_columns
from quarry.session import checkpointed

# Lower-cases A-Z and turns every other ASCII character but a-z and digits into a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")
MATCH = "n_words long, spans array<array<int>>, items array<string>, rest string"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII, as UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


def _spans(hit: np.ndarray) -> list[list[int]]:
    """The runs ``[first, end)`` of true values."""
    return np.flatnonzero(np.diff(np.r_[False, hit, False])).reshape(-1, 2).tolist()


class _Unknown(dict):
    def __missing__(self, word):
        return -1


class ItemAutomaton:
    """A generalised suffix automaton of the items' words.

    ``step[s]`` maps a word to the next state, ``link[s]`` is the state of the longest
    passage that occurs in more places, ``longest[s]`` the length of the passage ``s``.
    """

    def __init__(self, items: Sequence[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.numbers = _Unknown()
        self.step: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        texts = [(name, [self.numbers.setdefault(w, len(self.numbers)) for w in words]) for name, words in items if words]
        for _, text in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
        self.found: dict[int, set[str]] = {}  # items by the state of a window or of a short item
        for name, text in texts:
            self._mark(name, text)
        self.min_words = min([window, *(len(t) for _, t in texts)])
        pairs = {a * len(self.numbers) + b for _, t in texts for a, b in zip(t, t[1:])}
        self.pairs = np.array(sorted(pairs) or [-1], dtype=np.int64)

    def _add(self, step: dict[int, int], link: int, longest: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.step) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``state`` by ``word``, of just one word more; a longer one is split first."""
        after = self.step[state][word]
        if self.longest[after] == self.longest[state] + 1:
            return after
        copy = self._add(dict(self.step[after]), self.link[after], self.longest[state] + 1)
        self.link[after] = copy
        while state >= 0 and self.step[state].get(word) == after:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._add({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _shorten(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of the passage of ``state``."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _mark(self, name: str, text: list[int]) -> None:
        state = 0
        for i, word in enumerate(text, 1):
            state = self.step[state][word]
            if i >= self.window or i == len(text):
                self.found.setdefault(self._shorten(state, min(i, self.window)), set()).add(name)

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words are part of a hit, and the items that were hit."""
        hit, items = np.zeros(len(words), dtype=bool), set()
        if len(words) >= self.min_words:
            numbers = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
            for first, end in self._stretches(numbers):
                self._read(numbers[first:end].tolist(), hit[first:end], items)
        return hit, items

    def _stretches(self, numbers: np.ndarray) -> Iterator[tuple[int, int]]:
        """Runs of at least ``min_words`` known words in which all neighbours occur side by side in an item."""
        keys = numbers[:-1] * len(self.numbers) + numbers[1:]
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        joined = (self.pairs[at] == keys) & (numbers[:-1] >= 0) & (numbers[1:] >= 0)
        borders = np.concatenate([[0], np.flatnonzero(~joined) + 1, [len(numbers)]])
        for k in np.flatnonzero(np.diff(borders) >= self.min_words):
            if numbers[borders[k]] >= 0:
                yield int(borders[k]), int(borders[k + 1])

    def _read(self, numbers: list[int], hit: np.ndarray, items: set[str]) -> None:
        state = length = 0
        for end, word in enumerate(numbers, 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.longest[state]
            state = self.step[state][word]
            length += 1
            found = state
            if length >= self.window:
                found = self._shorten(state, self.window)
                items |= self.found[found]
                hit[end - self.window : end] = True
            if self.min_words == self.window:
                continue
            # A whole item is the longest passage of its state: nothing stands before it.
            if length >= self.window or length < self.longest[found]:
                found = self.link[found]
            while found > 0:
                if found in self.found:
                    items |= self.found[found]
                    hit[end - self.longest[found] : end] = True
                found = self.link[found]


def match_column(text: Column, automaton, earlier: Column, cut: bool = False) -> Column:
    """``n_words``, hit ``spans`` (word positions), ``items`` and ``rest`` of a text; ``automaton`` is a broadcast variable.

    With ``cut``, ``rest`` is the text without its hits and without the spans of
    ``earlier`` searches; it is null if there are none. The search runs once per row,
    whatever filters follow.
    """

    @F.pandas_udf(MATCH)
    def match(texts: pd.Series, earlier: pd.Series) -> pd.DataFrame:
        rows = []
        for t, before in zip(texts, earlier):
            words = words_of(t)
            hit, items = automaton.value.match(words)
            spans = _spans(hit)
            gone = [*spans, *before] if cut else []
            rows.append((len(words), spans, sorted(items), _without(t, gone) if gone else None))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items", "rest"])

    return match.asNondeterministic()(text, earlier)


def _blocks(items: DataFrame, max_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    for row in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        words = words_of(row[1])
        if block and size + len(words) > max_words:
            yield block
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield block


def with_matches(docs: DataFrame, items: DataFrame, window: int = 10, max_words: int = 200_000, rest: str | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``hit_spans`` and ``hit_items`` (replaced if they exist).

    ``n_hit`` counts the words of a text that are part of ``window`` words in a row of an
    item, or of a whole item that is shorter. ``hit_items`` are the sorted ids, as text,
    of the items found so. Null texts have no words, and neither have items without any.
    ``rest`` names a further column for the text without its hits.

    A worker holds one automaton of at most about ``max_words`` item words. Further items
    are searched in further passes over the documents.
    """
    found, spans = [], F.array().cast("array<array<int>>")
    for i, block in enumerate(_blocks(items, max_words)):
        if i:
            docs = checkpointed(docs)
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))
        found.append(f"__match{i}__")
        docs = docs.withColumn(found[-1], match_column(F.col("text"), automaton, spans, rest is not None))
        spans = F.flatten(F.array(*[F.col(m)["spans"] for m in found]))
    places = F.flatten(F.transform(spans, lambda s: F.sequence(s[0], s[1] - 1)))
    columns = {
        "n_words": F.col(found[0])["n_words"],
        "n_hit": F.size(F.array_distinct(places)).cast("long"),
        "hit_spans": spans,
        "hit_items": F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(m)["items"] for m in found])))),
    }
    if rest:
        columns[rest] = F.coalesce(F.col(found[-1])["rest"], F.col("text"))
    return docs.withColumns(columns).drop(*found)


def _without(text: str, spans: list) -> str:
    """``text`` without the words of the spans and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, end in sorted(map(tuple, spans)):
        start, stop = places[first][0], places[end - 1][1]
        kept.append(text[at : max(at, start)])
        at = max(at, stop)
    return "".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without test passages; the columns stay the same.

    Documents of which more than ``max_coverage`` of the words are hits are left out.
    From the others the hit words are cut. Texts without a hit stay as they are.
    """
    names = docs.columns
    inner = docs.select(F.struct(*all_columns(docs)).alias("doc"), F.col("text"))
    matched = with_matches(inner, items, window, rest="rest").where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return matched.select(*[F.col("rest").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in names])
