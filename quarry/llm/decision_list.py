"""Document statistics and a quality filter made of learned, readable rules.

The filter is an ordered list of rules such as ``symbols_per_word > 0.21 AND n_words > 80``.
It is learned by sequential covering: a rule grows by the threshold that gains most
information on two thirds of the labelled documents, is pruned to the conditions that
hold up on the other third, and the documents it covers are set aside before the next
rule. The result is one ``CASE WHEN`` expression.

All work is done by DataFrame operations. Labelled documents are first reduced to counts
per combination of binned statistics, so that a growth step costs one small aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import let
from quarry.session import checkpointed

SPACE = r"[\x20\t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
MARKS = r"[^\p{L}\p{N}\x20\t-\r]"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct_words"]
FEATURES = ["n_words", "chars_per_word", "symbols_per_word", "dup_lines_per_word", "repeat_share", "upper_share", "marks_per_word", "uses_per_word"]
GROW, PRUNE = 0, 1


@dataclass(frozen=True)
class Condition:
    """``feature > cut`` if ``above``, else ``feature <= cut``; ``bin`` is the position of the cut."""

    feature: str
    above: bool
    cut: float
    bin: int

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.6g}"

    def on_values(self) -> Column:
        value = F.col(self.feature)
        return value > F.lit(self.cut) if self.above else value <= F.lit(self.cut)

    def on_bins(self) -> Column:
        return F.col(self.feature) > F.lit(self.bin) if self.above else F.col(self.feature) <= F.lit(self.bin)


Rule = tuple[Condition, ...]


def _repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs at least twice among ``words``."""

    def count(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - 2)
        windows = F.transform(starts, lambda i: F.xxhash64(F.element_at(w, i), F.element_at(w, i + 1), F.element_at(w, i + 2)))
        return F.when(F.size(w) < 3, F.lit(0)).otherwise(let(windows, in_repeats))

    def in_repeats(windows: Column) -> Column:
        numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(numbered, covered))

    def covered(s: Column) -> Column:
        # After sorting, equal windows are neighbours.
        twin = lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])
        found = F.filter(s, lambda x, k: F.coalesce(twin(x, k), F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return let(words, count)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each whole text; a null text has none (all zero).

    ``n_words`` runs of characters other than white space, ``word_chars`` their
    characters, ``n_symbols`` markup-like characters, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` words in a three-word window that
    occurs at least twice, ``n_upper`` capital letters, ``n_marks`` characters that are
    neither letters, digits nor white space, ``n_distinct_words`` different words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\t-\r]"))
    pieces = lambda pattern: F.size(F.split(text, pattern)) - 1
    split = docs.select(
        "doc_id", words.alias("words"), lines.alias("lines"), pieces(SYMBOLS).alias("n_symbols"), pieces(r"\p{Lu}").alias("n_upper"), pieces(MARKS).alias("n_marks")
    )
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.col("n_upper").cast("long"),
        F.col("n_marks").cast("long"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
    )


def with_features(stats: DataFrame) -> DataFrame:
    """The statistics with the ratios that rules test; ``n_words`` itself is one of them."""
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    return stats.withColumns(
        {
            "chars_per_word": per_word("word_chars"),
            "symbols_per_word": per_word("n_symbols"),
            "dup_lines_per_word": per_word("n_dup_lines"),
            "repeat_share": per_word("n_repeat_words"),
            "upper_share": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
            "marks_per_word": per_word("n_marks"),
            "uses_per_word": F.col("n_words") / F.greatest("n_distinct_words", F.lit(1)),
        }
    )


def _binned_counts(labelled: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    """Counts of labelled documents per combination of bins, label and part (two thirds grow, one third prunes)."""
    part = F.when(F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0, F.lit(PRUNE)).otherwise(F.lit(GROW))
    bins = [reduce(add, [(F.col(f) > F.lit(c)).cast("int") for c in cuts[f]]).alias(f) for f in cuts]
    return labelled.select(*bins, "bad", part.alias("part")).groupBy(*cuts, "bad", "part").agg(F.count(F.lit(1)).alias("n"))


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _grow(counts: DataFrame, cuts: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the condition of highest information gain until no good document is covered or nothing is gained."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        here = reduce(and_, [c.on_bins() for c in rule], F.col("part") == GROW)
        cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin")) for f in cuts])).alias("cell")
        rows = counts.where(here).select(cells, "bad", "n").groupBy("cell.feature", "cell.bin", "bad").agg(F.sum("n").alias("n")).collect()
        histogram = {f: [[0, 0] for _ in range(len(cuts[f]) + 1)] for f in cuts}
        for r in rows:
            histogram[r["feature"]][r["bin"]][r["bad"]] += r["n"]
        good, bad = (sum(cell[k] for cell in next(iter(histogram.values()))) for k in (0, 1))
        if not good or not bad:
            break
        options = []
        for f, cells in histogram.items():
            low = [0, 0]
            for k, cut in enumerate(cuts[f]):
                low = [low[0] + cells[k][0], low[1] + cells[k][1]]
                options.append((_gain(low[1], low[0], bad, good), Condition(f, False, cut, k)))
                options.append((_gain(bad - low[1], good - low[0], bad, good), Condition(f, True, cut, k)))
        gain, best = max(options, key=lambda o: o[0], default=(0.0, None))
        if gain <= 0:
            break
        rule += (best,)
    return rule


def _prune(counts: DataFrame, rule: Rule, min_precision: float, min_covered: int) -> Rule:
    """The leading conditions of ``rule`` that separate best on the held-back part; none if they are not precise enough."""
    covers = [reduce(and_, [c.on_bins() for c in rule[:k]]) for k in range(1, len(rule) + 1)]
    sums = [F.sum(F.when(c & (F.col("bad") == b), F.col("n")).otherwise(0)) for c in covers for b in (0, 1)]
    found = [int(x or 0) for x in counts.where(F.col("part") == PRUNE).agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()]
    scored = [((bad - good) / (bad + good), bad, -k) for k, (good, bad) in enumerate(zip(found[::2], found[1::2])) if bad >= min_covered and bad >= min_precision * (bad + good)]
    return rule[: 1 - max(scored)[2]] if scored else ()


def learn_rules(
    stats: DataFrame,
    labels: DataFrame,
    max_rules: int = 12,
    max_conditions: int = 3,
    min_precision: float = 0.9,
    min_covered: int = 3,
    cuts_per_label: int = 17,
) -> list[Rule]:
    """Rules that recognise documents with ``quality`` 0, in the order they were found.

    ``stats`` comes from :func:`with_statistics`, ``labels`` has ``doc_id`` and
    ``quality``; null labels are ignored and a document that is labelled twice counts
    twice. A rule must be right for ``min_precision`` of the held-back documents that
    it covers. Thresholds are quantiles of the good and of the bad documents. Without
    labels of both kinds there are no rules.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 0).cast("int").alias("bad"))
    labelled = with_features(stats).join(known, "doc_id").select("doc_id", "bad", *[F.col(f).cast("double").alias(f) for f in FEATURES])
    shares = [i / (cuts_per_label - 1) for i in range(cuts_per_label)]
    found = labelled.groupBy("bad").agg(*[F.percentile_approx(f, shares, 10_000).alias(f) for f in FEATURES]).collect()
    if len(found) < 2:
        return []
    cuts = {f: sorted({c for row in found for c in row[f]}) for f in FEATURES}
    counts = checkpointed(_binned_counts(labelled, cuts))
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _grow(counts, cuts, max_conditions)
        rule = _prune(counts, rule, min_precision, min_covered) if rule else ()
        if not rule:
            break
        rules.append(rule)
        counts = counts.where(~reduce(and_, [c.on_bins() for c in rule]))
    return rules


def decide(rules: Sequence[Rule]) -> Column:
    """The rules as one ordered expression over feature columns: false for the first rule that holds, else true."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(reduce(and_, [c.on_values() for c in rule]), F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def filter_by_rules(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Statistics and verdict for every document.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` per cent of them in repeated windows. ``kept`` is false for
    these and for documents that a learned rule rejects. ``rule`` is the number of that
    rule, from 1, or null.
    """
    stats = checkpointed(with_statistics(docs))
    rules = learn_rules(stats, labels)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    number = F.coalesce(*[F.when(reduce(and_, [c.on_values() for c in r]), F.lit(i)) for i, r in enumerate(rules, 1)], F.lit(None).cast("int"))
    return with_features(stats).select(
        "doc_id", *STATISTICS, failed.alias("base_failed"), (~failed & decide(rules)).alias("kept"), number.alias("rule")
    )
