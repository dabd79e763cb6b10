"""Line deduplication against comparing every pair of lines."""

import random
import re

import pytest

from quarry.llm.line_dedup import dedup_lines

WORD = r"[^\x20\x09-\x0D]+"


def plain_dedup(docs, similarity=0.8):
    lines, out = [], {}
    for i, text in sorted(docs.items()):
        kept = []
        for line in (text or "").split("\n"):
            words = frozenset(re.findall(WORD, line))
            if not words or not any(len(words & w) >= similarity * len(words | w) - 1e-9 for w in lines):
                kept.append(line)
            if words:
                lines.append(words)
        out[i] = None if text is None else "\n".join(kept)
    return out


@pytest.mark.parametrize("limit", [20_000, 6])
def test_lines_equal_a_comparison_of_all_pairs(spark, monkeypatch, limit):
    from quarry.llm import line_dedup

    whole = line_dedup.surviving_lines
    monkeypatch.setattr(line_dedup, "surviving_lines", lambda docs, similarity: whole(docs, similarity, limit))
    rng = random.Random(limit)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 3000}"
    base = [[word() for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 9, 12, 25, 60, 140, 300]))] for _ in range(90)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = word()
        return rng.choice([" ", "  ", "\t"]).join(words)

    docs = {i: "\n".join(rng.choice(["", " ", line(), line()]) for _ in range(rng.randint(0, 8))) for i in range(120)}
    docs |= {200: None, 201: "", 202: "\n\n", 203: docs[5], 204: "é" * 90 + " 日本 x y z\nx y z 日本 " + "é" * 90}
    table = spark.createDataFrame([(t, i, "n", 1) for i, t in docs.items()], "text string, doc_id long, name string, size int").repartition(5)
    out = dedup_lines(table)
    assert out.columns == table.columns
    want = plain_dedup(docs)
    assert {r.doc_id: r.text for r in out.collect()} == want
    assert 50 < sum(len((t or "").split("\n")) for t in docs.values()) - sum(len((t or "").split("\n")) for t in want.values())


def test_every_isolated_pair_of_long_lines_is_found(spark):
    rng, docs = random.Random(7), {}
    for pair in range(150):
        size = rng.randint(50, 300)
        changed = size // 9  # of both lines' words 8 / 10 or a little more are shared
        words = [f"p{pair}w{i}" for i in range(size + changed)]
        docs |= {2 * pair: " ".join(words[:size]), 2 * pair + 1: " ".join(words[changed:])}
    want = plain_dedup(docs)
    assert [i for i, text in want.items() if not text] == list(range(1, 300, 2))
    out = dedup_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == want


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(2, "a b c"), (2, "a b c"), (None, "d e f"), (3, "d e f\na b c\ng")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in dedup_lines(df).collect()) == [(0, "d e f"), (2, "a b c"), (2, "a b c"), (3, "g")]
    assert dedup_lines(df.limit(0)).count() == 0


def test_different_short_lines_all_stay(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat_ws('\\n', transform(sequence(id * 1000, id * 1000 + 999), x -> hex(x * 7919))) AS text")
    assert dedup_lines(docs).selectExpr("sum(size(split(text, '\\n')))").first()[0] == 4_000_000


def test_a_text_of_many_lines_and_column_names_with_dots(spark):
    text = "\n".join(f"{i} {i * i}" if i % 3 else "same words" for i in range(200_000))
    docs = spark.createDataFrame([(1, text, "x", "y")], "doc_id long, text string, `meta.lang` string, `a``b` string")
    (got,) = dedup_lines(docs).collect()
    assert got[1].split("\n") == [line for i, line in enumerate(text.split("\n")) if i % 3 or not i] and (got[2], got[3]) == ("x", "y")
