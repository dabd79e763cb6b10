"""Decontamination against a search for every window of every item."""

import random
import re

from quarry.llm.decontaminate import remove_passages, with_matches


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_matches(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for name, item in items:
        item = plain_words(item)
        size = min(window, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_hits_equal_a_search_for_every_window(spark):
    rng = random.Random(3)
    make = lambda n, letters: " ".join(rng.choice(letters) for _ in range(n))
    for letters in ("ab", "abcdef"):  # few words make many overlapping passages
        items = [(i, make(rng.randint(0, 14), letters)) for i in range(12)] + [(99, None), (7, "Zwölf, ZWÖLF! 12")]
        texts = [None, "", "zwÖlf zwölf 12", "ZWöLF-zWÖLF_12 x"] + [make(rng.randint(0, 60), letters + "xy") for _ in range(150)]
        texts += [f"{make(20, 'xyz')} {items[i % 12][1]}. {make(20, 'xyz')}" for i in range(30)]
        docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
        for min_item, max_words in ((0, 1000), (9, 1000), (0, 30)):
            some = [(i, t) for i, t in items if len(plain_words(t)) >= min_item]
            table = spark.createDataFrame(some, "item_id long, text string")
            for r in with_matches(docs, table, window=6, max_words=max_words).collect():
                assert (r.n_words, r.n_hit, r.hit_items) == plain_matches(texts[r.doc_id], some, 6), texts[r.doc_id]


def test_passages_are_cut_and_covered_documents_left_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = {1: f"Before this, {item.upper()}! After it there are many more words than in the item itself, so it stays.", 2: f"x {item} y", 3: "clean text", 4: None}
    docs = spark.createDataFrame([(t, i, "s") for i, t in texts.items()], "text string, doc_id long, hit_items string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    out = remove_passages(docs, items, window=10)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {1: "Before this, ! After it there are many more words than in the item itself, so it stays.", 3: "clean text", 4: None}


def test_hits_of_all_searches_are_cut(spark):
    texts = [None, "", "a b c d, e f g h!", "x a b c y e f g z", "b c d e f", "none of them"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d"), (2, "d e f g"), (3, "c d e")], "item_id long, text string")
    for max_words in (100, 4):  # one search for all items, and one for each
        out = with_matches(docs, items, window=3, max_words=max_words, rest="rest").orderBy("doc_id").collect()
        assert [r.rest for r in out] == [None, "", " h!", "x  y  z", "", "none of them"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in with_matches(docs, none).collect()] == [0]
    assert with_matches(docs.limit(0), none).count() == 0
