from __future__ import annotations

import random
import re

import numpy as np
import odd_documents as odd

from vitrine.llm import near_duplicate as N


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", odd.lower(text or ""))
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(docs: list[tuple], percent: int = 85) -> set[tuple]:
    sets = {doc: shingles(text) for doc, text in docs}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {(doc, len(sets[doc]), group[doc]) for doc in sets}


def edited_copies(rng: random.Random) -> list[tuple]:
    """Groups of copies whose edits drift, so that some are linked only through others."""
    docs = []
    for group in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 12, 60, 200]))]
        for _ in range(rng.choice([1, 4, 9])):
            docs.append((len(docs), " ".join(words)))
            for _ in range(max(0, len(words) // 60)):
                words[rng.randrange(len(words))] = f"Edit{len(docs)}"
    return docs


def test_equals_brute_force_also_across_blocks(spark, monkeypatch):
    docs = edited_copies(random.Random(6))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    want = brute_force(docs)
    assert len({g for *_, g in want}) < len(docs)
    assert {tuple(r) for r in N.near_duplicate_groups(df).collect()} == want
    monkeypatch.setattr(N, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(N, "BLOCK_SKETCHES", 2)
    assert {tuple(r) for r in N.near_duplicate_groups(df).collect()} == want


def test_pairs_whose_buckets_begin_with_unlike_texts(spark, monkeypatch):
    monkeypatch.setattr(N, "ROWS", 2)  # fills the buckets as a very large source would
    rng = random.Random(4)
    stock = [" ".join(f"p{p}w{w}" for w in range(12)) for p in range(200)]
    texts = [[stock[p] for p in sorted(rng.sample(range(200), 136))] for _ in range(1500)]
    pairs = {1500 + k: 1400 + k for k in range(100)}
    texts += [[*texts[k][:-8], f"only text {k} ends with these words"] for k in pairs.values()]
    docs = [(k, " ".join(t)) for k, t in enumerate(texts)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(8)
    assert {r.doc_id: r.component_id for r in N.near_duplicate_groups(df).collect()} == {k: pairs.get(k, k) for k in range(len(docs))}


def test_fewer_ties_than_members():
    """Near copies that are not very close to one another would give one tie for every pair."""
    rng = np.random.default_rng(5)
    sketches = np.repeat(rng.integers(0, 256, (3, N.SLOTS), dtype=np.uint8), 200, axis=0)
    sketches = np.where(rng.random(sketches.shape) < 0.15, rng.integers(0, 256, sketches.shape, dtype=np.uint8), sketches)
    ties = [(head, t) for head, tied in N.sketch_ties(sketches, 0.55) for t in tied]
    assert len(ties) == 597 and all(head // 200 == t // 200 for head, t in ties)


def test_signature_estimates_similarity():
    rng = np.random.default_rng(0)
    for size in (8, 100, 2000):
        errors = []
        for _ in range(20):
            a = rng.integers(0, 2**63, size, dtype=np.uint64)
            b = np.concatenate([a[size // 8:], rng.integers(0, 2**63, size // 8, dtype=np.uint64)])
            x, y = N.super_min_hash(np.concatenate([a, b]), np.array([0, size, 2 * size]))
            errors.append((x == y).mean() - (size - size // 8) / (size + size // 8))
        assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.04


def test_odd_rows_and_empty_table(spark):
    df = odd.frame(spark)
    groups = {(r.doc_id, r.component_id) for r in N.near_duplicate_groups(df).collect()}
    assert {(4, 4), (5, 4), (10, 4), (None, 4), (0, 0), (1, 1), (2, 2), (None, None)} <= groups
    kept = N.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {None, *(d for d, c in groups if d == c)}
    assert N.drop_near_duplicates(odd.empty(spark)).count() == 0
