"""A quality classifier that needs no labels.

Several rules of thumb vote on each document: good, bad or no opinion. They overlap and
err. Expectation-maximisation finds how reliable each one is from how often they agree,
and with that the probability that a document is good. These probabilities then train a
linear scorer of hashed trigrams, which also judges texts on which the rules are silent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import text_slices, with_fields
from quarry.llm.decision_list import with_features, with_statistics
from quarry.llm.grams import gram_counts, mean_weights, sample_per_group
from quarry.session import checkpointed

GRAM_BITS = 12
#: Feature, good up to, bad from: between the two a rule has no opinion.
RULES = [
    ("symbols_per_word", 0.05, 0.2),
    ("marks_per_word", 0.3, 0.6),
    ("upper_share", 0.12, 0.3),
    ("repeat_share", 0.1, 0.3),
    ("dup_lines_per_word", 0.005, 0.02),
    ("chars_per_word", 8.0, 11.0),
    ("uses_per_word", 8.0, 15.0),
]
GOOD, BAD, SILENT = 0, 1, 2


def votes() -> Column:
    """The rules' votes on a row of features, as one string of digits."""
    vote = lambda f, good, bad: F.when(F.col(f) <= good, F.lit(str(GOOD))).when(F.col(f) >= bad, F.lit(str(BAD))).otherwise(F.lit(str(SILENT)))
    return F.concat(*[vote(*rule) for rule in RULES])


def estimate(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability that documents with each pattern of votes are bad.

    ``patterns`` counts documents per pattern. Rules err independently given the true
    quality; how they vote on good and on bad documents is estimated in turns with the
    documents' quality, starting from the majority.
    """
    if not patterns:
        return {}
    votes = np.array([[int(v) for v in p] for p in patterns])
    n = np.array(list(patterns.values()), dtype=float)
    against, for_it = (votes == BAD).sum(axis=1), (votes == GOOD).sum(axis=1)
    bad = (against + 0.1) / (against + for_it + 0.2 + 2 * (against == 0))
    for _ in range(rounds):
        log_odds = np.log((n @ bad + 1) / (n @ (1 - bad) + 1)) * np.ones(len(n))
        for rule in votes.T:
            seen = np.array([[n @ (side * (rule == v)) + 1 for v in (GOOD, BAD, SILENT)] for side in (1 - bad, bad)])
            chance = seen / seen.sum(axis=1, keepdims=True)
            log_odds += np.log(chance[1, rule] / chance[0, rule])
        new = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(new - bad).max() < 1e-6:
            break
        bad = new
    return dict(zip(patterns, bad.tolist()))


@dataclass(frozen=True)
class Scorer:
    """A logistic model of a text's trigram shares."""

    weights: np.ndarray
    bias: float

    def bad(self, texts: list[str]) -> np.ndarray:
        means, _ = mean_weights(texts, self.weights)
        return 1 / (1 + np.exp(-np.clip(means[:, 0] + self.bias, -30, 30)))


def fit_scorer(texts: list[str], bad: np.ndarray, rounds: int = 300, rate: float = 1.0, decay: float = 1e-4) -> Scorer:
    """Logistic regression on trigram shares against probabilities, both sides weighted alike."""
    counts = np.concatenate([gram_counts(some, GRAM_BITS) for some in text_slices(texts, 500_000)])
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    scale = 1 / (shares.std(axis=0) + 1e-4)
    mean = shares.mean(axis=0)
    x = (shares - mean) * scale / np.sqrt(shares.shape[1])
    side = np.where(bad > 0.5, 0.5 / max(1, (bad > 0.5).sum()), 0.5 / max(1, (bad <= 0.5).sum()))
    w, bias = np.zeros(x.shape[1], dtype=np.float32), 0.0
    for _ in range(rounds):
        error = side * (1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - bad)
        w -= (20 * rate * (x.T @ error.astype(np.float32) + decay * w)).astype(np.float32)
        bias -= rate * float(error.sum())
    w = w * scale / np.sqrt(shares.shape[1])
    return Scorer(np.ascontiguousarray(w[:, None], dtype=np.float32), bias - float(mean @ w))


def fit_quality(docs: DataFrame, rows_per_side: int = 1500) -> tuple[Scorer | None, DataFrame]:
    """A scorer, and ``doc_id, votes, label_bad`` of every document.

    Votes are counted over all documents; the scorer learns from about ``rows_per_side``
    documents that are probably good and as many that are probably bad. There is no
    scorer unless both kinds occur.
    """
    voted = checkpointed(with_features(with_statistics(docs)).select("doc_id", votes().alias("votes")))
    known = estimate({r["votes"]: r["n"] for r in voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).orderBy("votes").collect()})
    table = docs.sparkSession.createDataFrame(list(known.items()), "votes string, label_bad double")
    labelled = voted.join(F.broadcast(table), "votes")  # at most 3 ** len(RULES) patterns
    sure = labelled.where("label_bad < 0.1 or label_bad > 0.9").withColumn("side", (F.col("label_bad") > 0.5).cast("int"))
    chosen = sample_per_group(sure, "side", rows_per_side).select("doc_id", "label_bad")
    picked = {r["doc_id"]: r["label_bad"] for r in chosen.collect()}
    if len({b > 0.5 for b in picked.values()}) < 2:
        return None, labelled
    texts = docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("doc_id", F.coalesce("text", F.lit(""))).collect()
    return fit_scorer([t for _, t in texts], np.array([picked[i] for i, _ in texts])), labelled


def with_quality(docs: DataFrame, scorer: Scorer | None, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``quality_score`` (1: surely good) and ``kept``, replaced if they exist.

    Null and empty texts get the score of a text without evidence. Without a scorer all are kept.
    """
    if scorer is None:
        return docs.withColumns({"quality_score": F.lit(1.0), "kept": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([1 - shared.value.bad(some) for some in text_slices(texts, 1_000_000)]))

    scored = with_fields(docs, F.struct(score.asNondeterministic()("text").alias("quality_score")), ["quality_score"])
    return scored.withColumn("kept", F.col("quality_score") >= threshold)
