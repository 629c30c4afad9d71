"""Learned scores are tested on texts that the models have not seen. All texts are made up."""

from __future__ import annotations

import random

import odd_documents as odd
import pytest
from pyspark.sql import functions as F

from vitrine.llm import language, quality_model, toxicity
from vitrine.llm.stats import text_stats

SYLLABLES = {
    "en": "th ing the er on and ou ea sh of".split(), "de": "sch ung ein ß ü der ich ver keit".split(),
    "es": "ción ñ os ar el ll qu ado".split(),
}


def say(rng: random.Random, lang: str = "en", words: int = 60) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages(spark):
    rng = random.Random(1)
    docs = [(k, say(rng, lang), lang) for k in range(120) for lang in SYLLABLES]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = language.learn_languages(df.where("doc_id < 30"))
    found = language.identify_languages(df.where("doc_id >= 30"), model)
    assert found.where("lang = lang_pred").count() == found.count()
    strange = language.identify_languages(odd.frame(spark), model).collect()
    assert all((r.lang_pred == "und") == (r.doc_id in (0, 1, 2) or r.text is None) and 0 <= r.lang_score <= 1 for r in strange)
    assert language.learn_languages(odd.empty(spark)) is None
    assert {r.lang_pred for r in language.identify_languages(df, None).collect()} == {"und"}


def test_automaton_follows_exactly_the_substrings():
    text = b"abcabxabcd"
    after = language.suffix_automaton(text)

    def follows(part: bytes) -> bool:
        state = 0
        for c in part:
            if c not in after[state]:
                return False
            state = after[state][c]
        return True

    rng = random.Random(3)
    for _ in range(2000):
        part = bytes(rng.choices(b"abcdx", k=rng.randint(1, 5)))
        assert follows(part) == (part in text)


def phrases(text: str, reference: str) -> int:
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in reference:
            end += 1
        at, count = end, count + 1
    return count


def test_costs_count_phrases():
    import pyarrow as pa

    model = language.LanguageModel.fit({"x": b"abcabxabcd", "y": b"ddxa"})
    texts = ["abcd", "xabcabq", "qqa", "dxaabc", "a"]
    costs = model.costs(pa.array(texts))
    for k, reference in enumerate(["abcabxabcd", "ddxa"]):
        for text, cost in zip(texts, costs[:, k]):
            assert cost * len(text) / model.phrase_bits[k] == pytest.approx(phrases(text, reference)), (text, reference)


def test_quality_without_bad_labels(spark):
    rng = random.Random(2)
    spoil = [lambda t: t.upper() + "!!", lambda t: t.replace(" ", "### "), lambda t: " ".join([t.split()[0]] * 60)]
    docs = [(k, rng.choice(spoil)(say(rng)) if k % 5 == 0 else say(rng)) for k in range(1500)]
    measured = spark.createDataFrame(docs, "doc_id long, text string").select("doc_id", text_stats(F.col("text")).alias("stats"))
    labels = spark.range(0, 1500, 3).select(F.col("id").alias("doc_id"), (F.col("id") % 5 != 0).cast("int").alias("quality"))
    model = quality_model.learn_quality(measured.where("doc_id < 1000"), labels.where("doc_id < 1000"))
    scored = quality_model.score_quality(measured.where("doc_id >= 1000"), model)
    assert scored.where((F.col("quality_score") >= 0.3) == (F.col("doc_id") % 5 != 0)).count() >= 490
    strange = odd.frame(spark).select("doc_id", text_stats(F.col("text")).alias("stats"))
    assert all(0 <= r.quality_score <= 1 for r in quality_model.score_quality(strange, model).collect())
    assert quality_model.learn_quality(strange.limit(0), labels.limit(0)) is None
    assert quality_model.score_quality(strange, None).where("quality_score = 0.5").count() == strange.count()


def test_toxicity_of_known_learned_and_disguised_words(spark):
    rng = random.Random(5)
    insults = ["idiot", "stupid", "st0pid", "grobnik", "1diot"]

    def text(k: int) -> str:
        words = say(rng).split()
        if k % 4 == 0:
            for _ in range(4):
                words[rng.randrange(60)] = "you " + rng.choice(insults)
        return " ".join(words)

    docs = spark.createDataFrame([(k, text(k)) for k in range(1200)], "doc_id long, text string")
    labels = docs.where("doc_id < 900").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(docs, labels, trees=5)
    scored = toxicity.score_toxicity(docs.where("doc_id >= 900"), model)
    assert scored.columns == ["doc_id", "text", "toxicity"]
    assert scored.where((F.col("toxicity") >= 0.7) == (F.col("doc_id") % 4 == 0)).count() >= 297
    strange = toxicity.score_toxicity(odd.frame(spark), model)
    assert all(0 <= r.toxicity <= 1 for r in strange.collect())
    none = toxicity.learn_toxicity(odd.empty(spark), labels.limit(0))
    assert toxicity.score_toxicity(odd.frame(spark), none).where("toxicity = 0").count() == strange.count()
