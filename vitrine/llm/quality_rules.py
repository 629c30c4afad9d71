"""Quality rules whose cutoffs are set by what they would wrongly reject.

Each rule rejects a text when one of its measures is above a cutoff. How many
good texts a cutoff rejects is counted on labelled ones, and the exact binomial
tail tells whether the true share can still be above what is allowed. Cutoffs
are tried from the loosest on and only as long as each is proven; over rules
and strata the error probability is divided by their number. So with the
stated confidence, all chosen cutoffs together reject no more than the allowed
share of the good texts of any stratum.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.stats import share, text_stats

#: What is measured on a text's counts, and the loosest cutoff. Stricter ones go down in equal steps.
MEASURES: Mapping[str, tuple] = {
    "symbols_per_word": (lambda s: share(s["n_symbols"], s["n_words"]), 4.0),
    "repeated_words": (lambda s: share(s["n_repeat_words"], s["n_words"]), 1.0),
    "repeated_lines": (lambda s: share(s["n_dup_lines"], s["n_lines"]), 1.0),
    "capitals": (lambda s: share(s["n_upper"], s["word_chars"]), 1.0),
}
STEPS = 40


def fails_base_rules(stats: Column) -> Column:
    """Fewer than 20 words, or more than 30% of them in passages that occur again."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def surely_below(rejected: int, of: int, allowed: float, error: float) -> bool:
    """Whether ``rejected`` of ``of`` proves a rate below ``allowed``, at most wrong with probability ``error``.

    That is so if so few would be seen with at most that probability were the rate ``allowed``.
    """
    if rejected >= of * allowed:
        return False
    i = np.arange(1, rejected + 1)
    steps = np.log((of - i + 1) / i) + math.log(allowed / (1 - allowed))
    terms = of * math.log1p(-allowed) + np.concatenate([[0.0], np.cumsum(steps)])
    return bool(np.exp(terms - terms.max()).sum() * math.exp(terms.max()) <= error)


def choose_cutoffs(good: DataFrame, stats: str, stratum: str, allowed: float = 0.05,
                   error: float = 0.05) -> dict[str | None, dict[str, float]]:
    """For every stratum, the strictest proven cutoff of each measure, from all of the good texts.

    Only counts per stratum, measure and step come to the driver; strata are
    languages or the like, few of them. A stratum with too few good
    texts to prove anything gets no cutoffs.
    """
    steps = F.array(*[
        F.struct(F.lit(name).alias("measure"),
                 F.least(F.lit(STEPS), F.ceil(measure(F.col(stats)) / loosest * STEPS)).cast("int").alias("step"))
        for name, (measure, loosest) in MEASURES.items()])
    counts = good.select(F.col(stratum).alias("stratum"), F.inline(steps)).groupBy("stratum", "measure", "step").count()
    found: dict[str | None, dict[str, np.ndarray]] = {}
    for row in counts.toLocalIterator():
        found.setdefault(row.stratum, {m: np.zeros(STEPS + 2, int) for m in MEASURES})[row.measure][row.step] = row["count"]
    tests = max(1, len(found) * len(MEASURES))
    chosen: dict[str | None, dict[str, float]] = {}
    for name, measures in found.items():
        chosen[name] = {}
        for measure, at in measures.items():
            above = at.sum() - np.cumsum(at)  # texts that lie above each step
            for step in range(STEPS - 1, -1, -1):
                if not surely_below(int(above[step]), int(at.sum()), allowed / len(MEASURES), error / tests):
                    break
                chosen[name][measure] = MEASURES[measure][1] * step / STEPS
    return chosen


def passes(stats: Column, stratum: Column, cutoffs: Mapping[str | None, Mapping[str, float]]) -> Column:
    """Whether a text breaks neither a base rule nor a cutoff of its stratum."""
    rejected = [
        stratum.eqNullSafe(F.lit(name)) & (MEASURES[measure][0](stats) > cutoff)
        for name, measures in cutoffs.items() for measure, cutoff in measures.items()]
    broken = fails_base_rules(stats)
    for rule in rejected:
        broken = broken | rule
    return ~broken


def labelled_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that some row of ``labels`` (doc_id, quality) marks as good, each row once."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    return documents.join(good, "doc_id", "left_semi")


def keep_good_documents(documents: DataFrame, labels: DataFrame, stratum: str = "lang", **risk) -> DataFrame:
    """The documents that pass, with their own columns.

    ``documents`` has doc_id, text and the stratum; a null stratum is one of its own, a null text has no words
    and fails. Repeated rows are judged alike. Without labels only the base rules count.
    """
    measured = documents.select("doc_id", stratum, text_stats(F.col("text")).alias("_stats"))
    cutoffs = choose_cutoffs(labelled_good(measured, labels), "_stats", stratum, **risk)
    judged = documents.withColumn("_stats", text_stats(F.col("text")))
    return judged.where(passes(F.col("_stats"), F.col(stratum), cutoffs)).select(*documents.columns)
