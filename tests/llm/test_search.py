from __future__ import annotations

import math
import random
import re
from collections import Counter

import odd_documents as odd

from vitrine.llm import search as S


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", odd.lower(text or ""))


def brute_force(docs: list[tuple], items: list[tuple], top: int = 10) -> list[tuple]:
    counted = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    n, length = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        weight = {t: r * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t, r in Counter(terms(text)).items()}
        scores = []
        for doc, c in counted:
            m = 25 + 75 * sum(c.values()) * n // length
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items() if t in c), doc is None, doc))
        ranked = sorted((s for s in scores if s[0] < 0), key=lambda s: (s[0], s[1], s[2] or 0))[:top]
        found += [(item, k, doc, -score) for k, (score, _, doc) in enumerate(ranked, 1)]
    return found


def search(spark, docs, items, **options) -> list[tuple]:
    found = S.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                             spark.createDataFrame(items, "item_id long, text string"), **options)
    return sorted((tuple(r) for r in found.collect()), key=lambda r: (str(r[0]), r[1]))


def in_order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: (str(r[0]), r[1]))


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    stock = [f"Term{int(rng.paretovariate(0.4)) % 900}" for _ in range(4000)]
    docs = [(k, " ".join(rng.choices(stock, k=rng.choice([1, 8, 60, 900])))) for k in range(300)]
    docs += [(300 + k, text) for k, (_, text) in enumerate(docs[:40])]  # ties
    docs += [(400, "Term1 " * 700)]  # more occurrences than a peak tells apart
    items = [(k, " ".join(rng.choices(stock, k=rng.choice([1, 5, 40])))) for k in range(60)]
    want = in_order(brute_force(docs, items))
    assert search(spark, docs, items) == want
    monkeypatch.setattr(S, "CELLS", 500)
    monkeypatch.setattr(S, "SENT_PAIRS", 10)
    assert search(spark, docs, items, block_bytes=300) == want


def test_few_documents_are_scored_exactly(spark):
    rng = random.Random(2)
    docs = [(k, " ".join(f"w{rng.randrange(3000)}" for _ in range(80))) for k in range(2000)]
    queries = S.Queries([(k, text) for k, text in docs[:5]])
    texts = spark.createDataFrame(docs, "doc_id long, text string")
    counts = {r.term: r.n for r in texts.select("text").mapInArrow(S._statistics(queries), "term bigint, n bigint")
              .groupBy("term").sum("n").toDF("term", "n").collect()}
    queries.weigh(counts[-1], counts[-2], counts)
    least = [min(score for item, _, _, score in brute_force(docs, [docs[k]])) for k in range(5)]
    reaching = S.index_documents(texts).mapInArrow(S._reaching(queries, S.np.array(least)), "doc_id bigint, queries array<int>")
    assert 5 <= reaching.count() < 100


def test_odd_rows_and_empty_tables(spark):
    docs = [(r[0], r[1]) for r in odd.rows()]
    items = [(1, None), (2, ""), (3, "Mill river"), (4, "über naïve0 word"), (None, "corn"), (3, "Mill river"), (5, "unknown")]
    want = brute_force(docs, [items[2], items[3], items[4]])
    assert search(spark, docs, items) == in_order(want)
    clashing = S.rank_documents(odd.frame(spark), spark.createDataFrame(items, "item_id long, text string").withColumnRenamed("item_id", "size"), item="size")
    assert clashing.columns == ["size", "rank", "doc_id", "score"] and clashing.count() == len(want)
    assert search(spark, [], items) == [] and search(spark, docs, []) == []
