"""The pipeline on made-up documents with planted junk, copies and test passages."""

import random

import corpus_pipeline
from quarry.llm.quality import estimate, fit_quality, with_quality


def sentence(rng, n=14):
    return " ".join("".join(rng.choice("aeioubcdfglmnprst") for _ in range(rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


def planted(seed=1):
    """Prose (ids from 0), junk (from 1000), near copies of prose (from 2000), and one test item in document 3."""
    rng = random.Random(seed)
    prose = {i: "\n".join(sentence(rng) for _ in range(8)) for i in range(300)}
    item = sentence(rng, 25)
    prose[3] += "\nIt said: " + item
    junk = {1000 + i: " ".join(w.upper() + rng.choice(["!!!", "***", "$$$"]) for w in sentence(rng, 90).split()) for i in range(60)}
    copies = {2000 + i: prose[i] + " Word" for i in range(0, 40, 4)}
    return prose, junk, copies, item


def test_stages_remove_what_was_planted_and_keep_the_rest(spark, tmp_path):
    prose, junk, copies, item = planted()
    rows = [(i, t, "en", "s", len(t)) for i, t in {**prose, **junk, **copies}.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    base = str(tmp_path)
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, base)
        assert out.columns == docs.columns
        out.write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(seen["quality classifier"]) == {*prose, *copies}
    assert set(seen["near-duplicates"]) >= set(prose)
    assert len(set(seen["near-duplicates"]) - set(prose)) <= 1  # copies have no lines left and are near-duplicates of each other
    assert item[:-1] not in seen["decontamination"][3] and seen["decontamination"][5] == prose[5]
    packed = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(seen["decontamination"])


def test_reliable_rules_outweigh_unreliable_ones():
    rng = random.Random(0)
    truth = [rng.random() < 0.2 for _ in range(20_000)]
    vote = lambda bad, right: str(int(bad if rng.random() < right else not bad))
    patterns, bad_by = {}, {}
    for bad in truth:
        p = "".join(vote(bad, r) for r in (0.97, 0.9, 0.9, 0.6, 0.55)) + "2"
        patterns[p] = patterns.get(p, 0) + 1
        bad_by[p] = bad_by.get(p, 0) + bad
    found = estimate(patterns)
    off = sum(abs(found[p] - bad_by[p] / n) * n for p, n in patterns.items()) / len(truth)
    assert off < 0.02 and found["100112"] < 0.5 < found["111002"]


def test_quality_without_both_kinds_keeps_all_and_odd_texts_do_not_fail(spark):
    schema = "doc_id long, text string, kept string"
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "a", "x"), (2, "", "x")], schema)
    scorer, labelled = fit_quality(docs)
    assert scorer is None and labelled.count() == 4
    assert [r.kept for r in with_quality(docs, scorer).collect()] == [True] * 4
    assert with_quality(docs.limit(0), fit_quality(docs.limit(0))[0]).count() == 0
    prose, junk, _, _ = planted(2)
    scorer, _ = fit_quality(spark.createDataFrame([(i, t, "x") for i, t in {**prose, **junk}.items()], schema))
    assert scorer is not None and with_quality(docs, scorer).count() == 4
