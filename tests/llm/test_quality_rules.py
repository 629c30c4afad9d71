from __future__ import annotations

import re
from collections import Counter
from math import comb

import odd_documents as odd
from pyspark.sql import functions as F

from vitrine.llm import quality_rules as Q
from vitrine.llm.stats import text_stats


def brute_force(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    repeated = {k + i for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for i in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(repeated), len(set(words)))


def test_counts_equal_brute_force(spark):
    texts = [r[1] for r in odd.rows()] + ["a b c d e f g h " * 3 + "x", "a\n a\na\n\n \n|<b>|\n a", "é É ü!? # 1"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, s in df.select("text", text_stats(F.col("text"))).collect():
        assert tuple(s)[:7] == brute_force(text), text


def test_binomial_proof():
    tail = sum(comb(900, i) * 0.05**i * 0.95**(900 - i) for i in range(31))
    assert Q.surely_below(30, 900, 0.05, tail * 1.0001) and not Q.surely_below(30, 900, 0.05, tail * 0.9999)
    assert not Q.surely_below(0, 0, 0.05, 0.01) and not Q.surely_below(45, 900, 0.05, 0.99)


def test_cutoffs_hold_in_every_stratum(spark):
    """Good texts of stratum b have symbols, so only those of a may be judged by them; c is too small for proof."""
    symbols = F.when(F.col("stratum") == "b", F.col("id") % 4).otherwise(F.when(F.col("id") % 1000 == 0, 2).otherwise(0))
    stratum = F.when(F.col("id") < 4000, "a").when(F.col("id") < 8000, "b").otherwise("c")
    count = lambda name, value: value.cast("bigint").alias(name)
    good = spark.range(8050).withColumn("stratum", stratum).select("stratum", F.struct(
        count("n_words", F.lit(1)), count("n_symbols", symbols), count("n_repeat_words", F.lit(0)), count("n_lines", F.lit(1)),
        count("n_dup_lines", F.lit(0)), count("n_upper", F.lit(0)), count("word_chars", F.lit(5))).alias("stats"))
    cutoffs = Q.choose_cutoffs(good, "stats", "stratum")
    assert cutoffs["a"]["symbols_per_word"] == 0 and cutoffs["b"]["symbols_per_word"] >= 3 and cutoffs["c"] == {}


def test_odd_rows_and_empty_tables(spark):
    df = odd.frame(spark)
    labels = spark.createDataFrame([(4, 1), (4, 1), (None, 1), (7, None)], "doc_id long, quality int")
    kept = Q.keep_good_documents(df, labels)
    assert kept.columns == df.columns
    assert {r.text for r in kept.collect()} == {odd.PROSE, odd.PROSE + ".", odd.PROSE.upper()}  # 20 words, none repeated
    assert Q.keep_good_documents(df, labels.limit(0)).count() == kept.count()
    assert Q.keep_good_documents(odd.empty(spark), labels).count() == 0
