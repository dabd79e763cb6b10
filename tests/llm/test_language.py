"""Language identification on the given documents: accuracy on those kept out of learning."""

import os

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.language import codewords, fit, held_out, identify_languages


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    rows = identify_languages(docs.where(held_out(F.col("doc_id"))).withColumn("score", F.lit("x")), model).collect()
    assert len(rows) > 150 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_no_model(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "12 ?!", None), (None, "", "de"), (6, "日本", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, fit(docs)).collect()}
    assert got[1][0] == "en" and got[2][0] == "de" and got[6][0] in ("en", "de")
    assert got[3] == got[4] == got[None] == ("und", 0.0)
    assert [r.lang_pred for r in identify_languages(docs, fit(docs.limit(0))).collect()] == ["und"] * 6
    assert identify_languages(docs.limit(0), fit(docs)).count() == 0


def test_codewords_are_far_apart():
    for n in (2, 3, 4, 6, 7, 40, 150):
        code = codewords(n)
        apart = (code[:, None, :] != code[None]).sum(axis=2) + 1000 * np.eye(n, dtype=int)
        assert apart.min() >= max(1, code.shape[1] // 4)
