"""Source divergence against plain counting with exact integers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import divergence
from quarry.llm.divergence import SCALE, source_divergence, text_terms

SCHEMA = "doc_id long, text string, lang string, source string, rank string"


def counted(rows, min_docs=3, top=200):
    """The same result from dictionaries; ``rows`` are (text, lang, source)."""
    rows = [tuple(v or "" for v in r) for r in rows]
    terms = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    docs, uses = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        docs[lang].update(set(terms(text)))
        uses[lang, source].update(terms(text))
    out = set()
    for lang in {r[1] for r in rows}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for name, s in uses if name == lang]
        whole = Counter()
        for s in sources:
            whole += uses[lang, s]

        def share(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + SCALE * (counts[t] + 1) // total for t in kept}

        p, q = {s: share(uses[lang, s]) for s in sources}, share(whole)
        excess = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(o, sum(excess(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            over = [(t, excess(p[s][t], q[t])) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", over)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))
                out |= {(lang, s, part, item, v, k) for k, (item, v) in enumerate(ranked, 1) if part == "pair" or k <= top}
    return out


def result(df):
    return [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(400)]
    rows = []
    for i in range(400):
        source = rng.choice(["hot"] * 5 + ["b", "c", "é", None])
        own = vocabulary[: 60 * (1 + len(source or ""))]
        words = [rng.choice(rng.choice((own, vocabulary))) for _ in range(rng.randint(0, 60))]
        rows.append((rng.choice([" ", "-", "\n1 "]).join(w.upper() if rng.random() < 0.1 else w for w in words), rng.choice(["x", "y", None]), source))
    return rows + [(None, "x", "b"), ("", None, None), ("alone", "z", "only"), ("alone", "z", "other"), ("Ærø " * 5000, "x", "c")]


def test_result_equals_plain_counting(spark, texts, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_TERMS", 50)
    docs = spark.createDataFrame([(i, *r, "kept out") for i, r in enumerate(texts)], SCHEMA)
    for top in (200, 5):
        got = result(source_divergence(docs, top_terms=top))
        assert len(got) == len(set(got)) and set(got) == counted(texts, top=top)


def test_several_passes_over_more_terms_than_may_be_broadcast(spark, texts, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_TERMS", 20)
    monkeypatch.setattr(divergence, "BROADCAST_BYTES", 4000)
    docs = spark.createDataFrame([(i, *r, "") for i, r in enumerate(texts)], SCHEMA)
    assert set(result(source_divergence(docs))) == counted(texts)


def test_empty_table_and_sources_without_terms(spark):
    docs = spark.createDataFrame([(1, None, "x", "a", ""), (2, "1 2", "x", "b", ""), (3, "w", "x", "b", "")], SCHEMA)
    assert set(result(source_divergence(docs))) == {("x", "a", "pair", "b", 0, 1), ("x", "b", "pair", "a", 0, 1)}
    assert source_divergence(docs.limit(0)).count() == 0


def test_terms_of_sliced_texts_are_whole():
    data = " ".join(f"w{'é' * (i % 7)}x" for i in range(500)).encode()
    assert [t for part in text_terms(data, 40) for t in part] == data.split()
    assert list(text_terms(None)) == []


def test_shares_are_exact_for_large_counts():
    import numpy as np

    counts = np.array([0, 1, 10**12, 3 * 10**15 - 7], dtype=np.int64)
    total = int(counts.sum())
    assert divergence.shares(counts, np.int64(total), 4).tolist() == [1 + SCALE * (c + 1) // (total + 4) for c in counts.tolist()]
