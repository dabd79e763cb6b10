"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit one classifier of byte trigrams
tells the languages with a 1 from those with a 0. A text gets the language whose
codeword fits the classifiers' outputs at the lowest logistic loss, so that a few wrong
bits do no harm; a close second marks the result as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import text_slices, with_fields
from quarry.llm.grams import gram_counts, mean_weights, sample_per_group

UNKNOWN = "und"
GRAM_BITS = 15
INDEPENDENT_GRAMS = 60  # neighbouring trigrams repeat each other; a longer text is no stronger evidence than this
PREDICTED = ["lang_pred", "score", "ambiguous"]


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """A matrix of -1 and 1 with one row per language and as few alike columns and rows as possible.

    Up to six languages get every distinct split once; more get the best of many random codes.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    rng, best, most = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], size=(languages, int(10 * np.log2(languages))))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        apart = (code.shape[1] - code @ code.T + 2 * code.shape[1] * np.eye(languages)).min()
        if apart > most:
            best, most = code, apart
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # per trigram and bit: log odds that the bit is 1

    def predict(self, texts: list[str]) -> pd.DataFrame:
        means, sizes = mean_weights([t.lower() for t in texts], self.weights)
        outputs = means * np.minimum(sizes, INDEPENDENT_GRAMS)[:, None]
        loss = np.logaddexp(0, -outputs[:, None, :] * self.code[None]).sum(axis=2)
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        score = odds / odds.sum(axis=1, keepdims=True)
        best = loss.argmin(axis=1)
        known = np.array([any(map(str.isalpha, t)) for t in texts], dtype=bool)
        top = np.where(known, score[np.arange(len(texts)), best], 0.0)
        return pd.DataFrame({"lang_pred": np.where(known, np.array(self.languages, dtype=object)[best], UNKNOWN), "score": top, "ambiguous": top < 0.8})


def fit(docs: DataFrame, rows_per_language: int = 600) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of about ``rows_per_language`` rows of each language; None without any."""
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    texts: dict[str, list[str]] = {}
    for r in sample_per_group(known, "lang", rows_per_language).select("lang", "text").toLocalIterator():
        texts.setdefault(r["lang"], []).append(r["text"].lower())
    if not texts:
        return None
    languages = sorted(texts)
    counts = np.stack([sum(gram_counts(some, GRAM_BITS).sum(axis=0, dtype=np.float64) for some in text_slices(texts[name], 500_000)) for name in languages])
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    mean = lambda side: side.T.astype(float) @ shares / np.maximum(side.sum(axis=0), 1)[:, None]
    ones, zeros = mean(code > 0), mean(code < 0)
    weights = np.log(np.where(ones > 0, ones, 1.0)) - np.log(np.where(zeros > 0, zeros, 1.0))
    return LanguageModel(languages, code, np.ascontiguousarray(weights.T, dtype=np.float32))


def predict_column(text: Column, model: LanguageModel, spark) -> Column:
    """``lang_pred``, ``score`` and ``ambiguous`` of each whole text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([shared.value.predict(some) for some in text_slices(texts, 500_000)], ignore_index=True)

    return predict.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, replaced if they exist.

    Texts that are null or have no letter, and all texts if there is no model, are ``und`` with score 0.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "ambiguous": F.lit(True)})
    return with_fields(docs, predict_column(F.col("text"), model, docs.sparkSession), PREDICTED)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that is kept out of learning."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0
