"""The tree of conversation starts against a tree built from whole lists of turns."""

import hashlib
import random
from collections import defaultdict

from quarry.llm import prefix_trie as module
from quarry.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for start, own in members.items():
        under = [s for s in members if s[: len(start)] == start]
        children = [s for s in under if len(s) == len(start) + 1]
        leaves = [s for s in under if not any(len(o) == len(s) + 1 and o[:-1] == s for o in under)]
        saved = sum((len(members[s]) - 1) * len(s[-1][1].split()) for s in under if s)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(start))
        parent = min(members[start[:-1]]) if start else None
        out.add((min(own), len(start), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def rows(df):
    return [tuple(r) for r in df.select(COLUMNS).collect()]


def test_nodes_equal_those_of_whole_lists(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_CONVERSATIONS", 7)
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["a b", "a  b c\n d", "", "é"]))  # made-up chat turns
    conversations = {c: [turn() for _ in range(rng.choice([0, 1, 2, 3, 5]))] for c in rng.sample(range(-50, 400), 150)}
    conversations |= {c: [("user", "the same words"), ("assistant", "again")] for c in range(1000, 1060)}  # a third of all
    conversations[2000] = [("user", str(i // 2)) for i in range(700)]
    lines = [(c, i or None, *t, "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    rng.shuffle(lines)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = rows(prefix_trie(spark.createDataFrame(lines, SCHEMA).repartition(5), ids))
    assert len(found) == len(set(found)) and set(found) == tree(conversations)


def test_null_empty_and_repeated_turns(spark):
    lines = [(1, 1, None, None, ""), (2, 1, "", "", ""), (2, 2, "", "w", ""), (2, 2, "", "w", ""), (None, 1, "", "lost", "")]
    expected = tree({1: [("", "")], 2: [("", ""), ("", "w"), ("", "w")]})
    assert set(rows(prefix_trie(spark.createDataFrame(lines, SCHEMA)))) == expected
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_role_and_text_are_kept_apart(spark):
    lines = [(1, 1, "ab", "c", ""), (2, 1, "a", "bc", "")]
    assert prefix_trie(spark.createDataFrame(lines, SCHEMA)).where("depth = 1").count() == 2
