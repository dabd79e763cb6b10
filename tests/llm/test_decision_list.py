"""Quality rules: statistics against a plain count, and learned rules on planted junk."""

import re
from collections import Counter

from quarry.llm.decision_list import decide, filter_by_rules, learn_rules, with_statistics


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines, seen, dup = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(inside)


# Invented texts for the statistics.
ODD = [
    None, "", "  \n\t", "one", "one two", "a b c", "a b c a b c", "a a a a", "x\ny\nx\n\n\nx \nx", "#*$%&|<> ünï  code words 日本 😀😀",
    "ab c ab c a bc", "w " * 5000, " ".join(str(i % 997) for i in range(20_000)), "\x0b\x0ca\rb\r\nc", "A\x00B\x1cC",
]


def test_statistics_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, n_words int")
    for r in with_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(ODD[r.doc_id]), r.doc_id


def test_rules_reject_planted_junk_and_keep_prose(spark):
    prose = lambda i: " ".join(f"word{(i * 31 + k * 7) % 5003}" for k in range(60 + i % 50))
    junk = lambda i: " ".join(f"w{(i * 17 + k * 5) % 4001}{'#$%'[k % 3] * 3}" for k in range(60 + i % 50))
    docs = spark.createDataFrame([(i, junk(i) if i % 5 == 0 else prose(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(0, 400)] + [(401, None), (None, 0)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in filter_by_rules(docs, labels).collect()}
    assert kept == {i: i % 5 != 0 for i in range(600)}


def test_no_labels_no_rules_and_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert filter_by_rules(docs, labels).count() == 0
    one = spark.createDataFrame([(1, "word " * 60)], "doc_id long, text string")
    assert learn_rules(with_statistics(one), labels) == []
    assert one.select(decide([]).alias("k")).first().k
