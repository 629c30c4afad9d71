from __future__ import annotations

import numpy as np
import odd_vectors as odd
import pytest

from vitrine.llm import embedding_duplicate as E


def brute_force(rows: list[tuple], least: float = 0.95) -> set[tuple]:
    vectors = np.array([r[1] for r in rows], np.float32).astype(np.float64)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    while (lower := np.where(linked, group, len(rows)).min(axis=1)).min() < len(rows) and (lower < group).any():
        group = np.minimum(group, lower)
    return {(r[0], int(n), rows[g][0]) for r, n, g in zip(rows, linked.sum(axis=1), group)}


@pytest.mark.parametrize("leaf, block", [(1536, 4096), (60, 25)])
def test_equals_brute_force_also_with_many_leaves_and_blocks(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(E, "LEAF", leaf)
    monkeypatch.setattr(E, "BLOCK", block)
    rows = odd.near_copies(48)
    want = brute_force(rows)
    assert max(n for _, n, _ in want) > 80
    assert {tuple(r) for r in E.embedding_groups(spark.createDataFrame(rows, odd.SCHEMA)).collect()} == want


def test_a_tight_group_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Members near the centre of a large family need no comparison, yet all their links count."""
    monkeypatch.setattr(E, "BLOCK", 50)
    rng = np.random.default_rng(3)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=32) + rng.normal(size=(400, 32)) * 0.05)]
    seen = spark.sparkContext.accumulator(0)
    count = E._count_links

    def counting(least):
        def links(table):
            seen.add(len(table))
            return count(least)(table)
        return links

    monkeypatch.setattr(E, "_count_links", counting)
    found = E.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(399, 0)}
    assert seen.value < 400


def test_odd_rows_and_empty_table(spark):
    found = [tuple(r) for r in E.embedding_groups(spark.createDataFrame(odd.rows(8), odd.SCHEMA)).collect()]
    # 8 is there twice and 9 points the same way, as do 11 and 12.
    linked = [(8, 2, 8), (8, 2, 8), (9, 2, 8), (11, 1, 11), (12, 1, 11)]
    alone = [(k, 0, k) for k in (0, 1, 2, 3, 4, 5, 6, 7, 10)] + [(None, 0, None)]
    assert sorted(found, key=str) == sorted(linked + alone, key=str)
    assert E.embedding_groups(spark.createDataFrame([], odd.SCHEMA)).count() == 0
