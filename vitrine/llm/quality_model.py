"""Score text quality from trusted good texts and unlabelled ones.

Bad texts are too varied to label, so the model learns without them. Unlabelled
text is a mixture: a known share of it is good. The risk of calling bad text
good is what unlabelled text costs as bad, less what that share of good text
costs as bad. A flexible model can drive this difference below zero, which no
true risk can be; whenever it gets there, the step goes back up instead
(non-negative risk).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.stats import share
from vitrine.operators.sampling import hashed_sample


def quality_features(s: Column) -> Column:
    """Rates from the counts of a text: length, symbols, repeats, variety, letter case, digits, punctuation."""
    per_word = lambda name: F.sqrt(share(s[name], s["n_words"]))
    return F.array(
        F.log1p(s["n_words"]), F.log1p(share(s["word_chars"], s["n_words"])),
        per_word("n_symbols"), per_word("n_repeat_words"), F.sqrt(share(s["n_dup_lines"], s["n_lines"])),
        per_word("n_distinct_words"), F.sqrt(share(s["n_upper"], s["word_chars"])),
        per_word("n_digits"), per_word("n_commas"), per_word("n_marks"),
    )


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def score(self, features: Column) -> Column:
        """The probability that a text is good, as a plain expression."""
        hidden_w, hidden_b, out_w, out_b = self.weights
        # Standardising is folded into the first layer.
        w = hidden_w / self.scale[:, None]
        b = hidden_b - self.mean @ w
        row = lambda values: F.array(*[F.lit(float(v)) for v in values])
        dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)
        units = F.array(*[F.struct(row(w[:, k]).alias("w"), F.lit(float(b[k])).alias("b"), F.lit(float(out_w[k])).alias("out"))
                          for k in range(len(b))])
        z = F.aggregate(units, F.lit(float(out_b)), lambda total, u: total + u["out"] * F.tanh(dot(features, u["w"]) + u["b"]))
        return 1 / (1 + F.exp(-z))


def fit_positive_unlabelled(good: np.ndarray, mixed: np.ndarray, prior: float, hidden: int = 8,
                            steps: int = 1500, rate: float = 0.02, seed: int = 5) -> QualityModel:
    """Minimise the non-negative risk with logistic loss; ``prior`` is the share of good texts in ``mixed``."""
    mean, scale = mixed.mean(axis=0), mixed.std(axis=0) + 1e-6
    x = np.vstack([good, mixed])
    x = (x - mean) / scale
    n = len(good)
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, 0.5, hidden), np.zeros(())]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        h = np.tanh(x @ weights[0] + weights[1])
        z = np.clip(h @ weights[2] + weights[3], -30, 30)
        p = 1 / (1 + np.exp(-z))
        as_bad = np.logaddexp(0, z)
        bad_risk = as_bad[n:].mean() - prior * as_bad[:n].mean()
        # Gradients by score: of good texts called bad, and of the risk on bad texts.
        on_good = np.concatenate([prior * (p[:n] - 1) / n, np.zeros(len(mixed))])
        on_bad = np.concatenate([-prior * p[:n] / n, p[n:] / len(mixed)])
        g = on_good + on_bad if bad_risk >= 0 else -on_bad
        back = np.outer(g, weights[2]) * (1 - h * h)
        grads = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0), h.T @ g + 1e-4 * weights[2], g.sum()]
        for k, grad in enumerate(grads):
            first[k] = 0.9 * first[k] + 0.1 * grad
            second[k] = 0.999 * second[k] + 0.001 * grad * grad
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def learn_quality(measured: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> QualityModel | None:
    """Fit on texts given as (doc_id, stats) and labels (doc_id, quality).

    The trusted good texts are those labelled 1; the mixture is all texts,
    labelled or not. Of each, ``most_rows`` at most are taken, in the order of a
    hash of the id. The share of good texts is estimated by that among all labelled ones. None if there is no good text.
    """
    features = measured.select("doc_id", quality_features(F.col("stats")).alias("features"))
    labelled = features.join(labels.where("quality is not null").select("doc_id", "quality").distinct(), "doc_id")
    prior = labelled.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    sample = lambda rows: np.array([r.features for r in hashed_sample(rows, "doc_id", most_rows).select("features").collect()])
    good = sample(labelled.where("quality = 1"))
    return fit_positive_unlabelled(good, sample(features), min(prior, 0.99)) if len(good) else None


def score_quality(measured: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality_score`` to texts given with their ``stats``; 0.5 for all without a model."""
    return measured.withColumn("quality_score", model.score(quality_features(F.col("stats"))) if model else F.lit(0.5))
