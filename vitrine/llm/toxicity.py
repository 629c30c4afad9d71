"""Score the toxicity of texts with boosted trees over a few dense measures.

The measures are how densely a text uses insulting words, how close those stand
to an address of the reader, how often they are disguised, and how much it
shouts. The words are a short general list and, since insults differ between
languages and communities and come with many endings, the words and beginnings
of words that labelled toxic texts use far more than others.
Isotonic regression on rows that the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrow import text_function
from vitrine.llm.words import letters_and_digits, mix, split_words, text_buffers
from vitrine.operators.sampling import hashed_sample
from vitrine.session import cut_lineage

#: Common insults in English, German, French and Spanish.
INSULTS = """
    idiot idiots moron morons stupid dumb fool loser losers clown scum trash pathetic worthless disgusting jerk
    bastard bitch asshole shit fucking hate
    idiotisch dumm dummkopf trottel abschaum arschloch wertlos widerlich erbärmlich versager scheiße
    idiote imbécile stupide connard salope ordure minable dégoûtant merde crétin
    idiota imbécil estúpido basura patético asqueroso mierda inútil tonto payaso
""".split()

#: Words that address the reader in these languages.
ADDRESS = """
    you your yours yourself u du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti usted ustedes
""".split()

#: Digits and signs that stand in for letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_REACH = 5
#: Besides whole words, their first bytes are learned.
STEMS = (None, 4, 5, 6)

FEATURES = ("insults", "insult_density", "learned", "learned_density", "near_address", "disguised", "capitals", "marks", "length")


def _undisguised() -> np.ndarray:
    table = letters_and_digits()
    for sign, letter in DISGUISES.items():
        table[ord(sign)] = ord(letter)
    return table


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(split_words(pa.array(words, pa.string()), letters_and_digits()).hashes())


def _in(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def measure(learned: np.ndarray):
    """The function that gives the ``FEATURES`` of texts; ``learned`` are hashes of further insulting words, sorted."""
    insults, address = _hashes(INSULTS), _hashes(ADDRESS)
    every = np.union1d(insults, learned)
    shout = np.zeros(256, bool)
    shout[list(b"!?")] = True

    def apply(texts: pa.Array) -> pa.Array:
        n = len(texts)
        words = split_words(texts, letters_and_digits())
        hashes, of = words.hashes(), words.text_of()
        per_text = lambda flags: np.bincount(of[flags], minlength=n).astype(float)
        plain, found = _in(hashes, insults), np.logical_or.reduce([_in(words.hashes(size), learned) for size in STEMS])
        hits = np.flatnonzero(plain | found)
        addressed = np.flatnonzero(_in(hashes, address))
        # Distance of each hit to the nearest address within its text.
        near = np.zeros(len(hits), bool)
        for side in (0, -1):
            at = np.searchsorted(addressed, hits) + side
            there = (at >= 0) & (at < len(addressed))
            other = addressed[at[there]]
            near[there] |= (np.abs(other - hits[there]) <= _REACH) & (of[other] == of[hits[there]])
        open_words = split_words(texts, _undisguised())
        open_hits = np.bincount(open_words.text_of()[_in(open_words.hashes(), every)], minlength=n)

        raw, offsets = text_buffers(texts)
        count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        size = np.maximum(words.counts, 1)
        letters = np.maximum(np.diff(offsets), 1)
        counts = {
            "insults": np.log1p(per_text(plain)), "insult_density": per_text(plain) / size,
            "learned": np.log1p(per_text(found)), "learned_density": per_text(found) / size,
            "near_address": np.bincount(of[hits[near]], minlength=n) / size,
            "disguised": np.maximum(0, open_hits - np.bincount(of[hits], minlength=n)) / size,
            "capitals": count((raw >= 65) & (raw <= 90)) / letters, "marks": count(shout[raw]) / size,
            "length": np.log1p(words.counts),
        }
        flat = np.column_stack([counts[f] for f in FEATURES]).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(FEATURES), pa.int32()), pa.array(flat))

    return apply


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = split_words(texts, letters_and_digits())
    hashes = np.concatenate([words.hashes(size) for size in STEMS])
    of = np.tile(words.text_of(), len(STEMS))
    _, where = np.unique(mix(hashes + of.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), return_index=True)
    where = where[np.argsort(of[where], kind="stable")]
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(of[where], np.arange(len(texts) + 1)), pa.int32()), pa.array(hashes[where].view(np.int64)))


def learn_insults(labelled: DataFrame, most_words: int = 5_000) -> np.ndarray:
    """Hashes of words and word beginnings that toxic texts use far more than the others, from rows of (text, toxic).

    Each counts once per text. It is taken if four toxic texts or more hold it, they are seven in ten of all that do,
    and that is at least five standard deviations more than if toxic texts held it as often as all texts do.
    """
    n, toxic = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == n:
        return np.zeros(0, np.uint64)
    rate = toxic / n
    used = labelled.select("toxic", F.explode(text_function(lambda: _distinct_words, "array<bigint>")(F.col("text"))).alias("word"))
    surprise = (F.col("hits") - rate * F.col("n")) / F.sqrt(rate * (1 - rate) * F.col("n"))
    words = (
        used.groupBy("word").agg(F.sum("toxic").alias("hits"), F.count(F.lit(1)).alias("n"))
        .where((F.col("hits") >= 4) & (F.col("hits") >= 0.7 * F.col("n")) & (surprise >= 5)).orderBy(surprise.desc(), "word").limit(most_words).collect())
    return np.sort(np.array([w.word for w in words], np.int64).view(np.uint64))


@dataclass
class ToxicityModel:
    learned: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float


def learn_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000, trees: int = 20) -> ToxicityModel:
    """Fit on the texts that ``labels`` (doc_id, toxic) covers, ``most_rows`` of them at most, in the order of a hash.

    Three quarters teach words and trees, the rest calibrates. If either part lacks
    toxic or other texts, every text scores the share of toxic ones.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(hashed_sample(chosen, "doc_id", most_rows))  # bounded, so it may be broadcast
    sample = cut_lineage(documents.select("doc_id", "text").join(chosen, "doc_id"))
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    learned = learn_insults(sample.where(~calibrates))
    rows = cut_lineage(sample.select(
        F.col("toxic").cast("double").alias("label"), calibrates.alias("calibrates"),
        array_to_vector(text_function(lambda: measure(learned), "array<double>")(F.col("text"))).alias("features")).coalesce(4))
    classes = {(r.calibrates, r.label): r["count"] for r in rows.groupBy("calibrates", "label").count().collect()}
    rate = sum(n for (_, label), n in classes.items() if label) / max(1, sum(classes.values()))
    if len(classes) < 4:
        return ToxicityModel(learned, None, None, rate)
    model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=3).fit(rows.where("not calibrates"))
    output = model.transform(rows.where("calibrates")).select("label", vector_to_array("probability")[1].alias("features"))
    return ToxicityModel(learned, model, IsotonicRegression().fit(output), rate)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability that the text is toxic; null and empty texts are scored as texts without words."""
    if model.trees is None:
        return documents.withColumn("toxicity", F.lit(model.rate))
    learned = model.learned
    measured = documents.withColumn(
        "_measures", array_to_vector(text_function(lambda: measure(learned), "array<double>")(F.col(text))))
    names = {"features": "_measures", "rawPrediction": "_raw", "probability": "_trees", "prediction": "_class"}
    trees = model.trees.copy({getattr(model.trees, f"{k}Col"): v for k, v in names.items()})
    output = trees.transform(measured).withColumn("_output", vector_to_array("_trees")[1])
    calibration = model.calibration.copy({model.calibration.featuresCol: "_output", model.calibration.predictionCol: "toxicity"})
    return calibration.transform(output).drop("_measures", "_raw", "_trees", "_class", "_output")
