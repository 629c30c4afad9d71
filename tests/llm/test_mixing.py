from __future__ import annotations

from collections import Counter

import odd_documents as odd
import pytest
from pyspark.sql import functions as F

from vitrine.llm import mixing as M


def shares(sizes: dict, weights=(5, 2, 1), most=3.0) -> dict:
    """Share by weight, cut at the limit, and share what was cut again until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_sources, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while left > 1e-9:
        total, cut = sum(weight[s] for s in open_sources), 0.0
        for s in list(open_sources):
            target[s] += left * weight[s] / total
            if target[s] > most * sizes[s]:
                cut += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
        open_sources = {s for s in open_sources if target[s] < most * sizes[s]}
        left = cut
    return target


@pytest.fixture(scope="module")
def docs(spark):
    return spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        (F.pmod(F.xxhash64("id"), F.lit(400)) + F.when(F.col("id") % 500 == 0, 9000).otherwise(0)).alias("words"))


def test_targets_and_taken_words(docs):
    rows = M.mix_sources(docs, F.col("words")).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.words
        taken[r.source] += r.copies * r.words
        assert r.copies <= 3
    want = shares(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, rel=0.01)


def test_partitioning_does_not_change_the_mix(docs):
    picked = lambda df: {(r.doc_id, r.copies) for r in M.mix_sources(df, F.col("words")).select("doc_id", "copies").collect()}
    assert picked(docs) == picked(docs.repartition(7).orderBy(F.rand(3)))


def test_odd_rows_and_empty_table(spark):
    df = odd.frame(spark)
    mixed = M.mix_sources(df).collect()
    assert len(mixed) == df.count() and all(0 <= r.copies <= 3 for r in mixed)
    assert all(r.size == len((r.text or "").split()) for r in mixed if "\x00" not in (r.text or ""))
    assert M.mix_sources(odd.empty(spark)).count() == 0
