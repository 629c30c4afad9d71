from __future__ import annotations

import hashlib

import numpy as np
import odd_vectors as odd
import pytest

from vitrine.llm import centroids as C


def brute_force(rows: list[tuple], k: int, rounds: int, scale: int) -> tuple[dict, list]:
    rows = sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    points = [[int(x) for x in np.floor(np.array(r[1], np.float32).astype(np.float64) * scale)] for r in rows]
    centres = [list(p) for p in points[:k]]
    for left in range(rounds, -1, -1):
        near = [min((sum((x - y) ** 2 for x, y in zip(p, c)), j) for j, c in enumerate(centres)) for p in points]
        for j in range(len(centres) if left else 0):
            inside = [p for p, (_, at) in zip(points, near) if at == j]
            if inside:
                centres[j] = [sum(x) // len(inside) for x in zip(*inside)]
    return {r[0]: (j, d) for r, (d, j) in zip(rows, near)}, centres


@pytest.mark.parametrize("k, scale", [(1, 1024), (2, 3), (9, 1024), (20, 1)])
def test_equals_brute_force(spark, k, scale):
    """With a small scale many vectors are equal, and many distances tie."""
    rows = odd.near_copies(6)
    found = C.cluster_vectors(spark.createDataFrame(rows, odd.SCHEMA).repartition(5), k=k, dims=6, scale=scale, rounds=6)
    want, centres = brute_force(rows, k, 6, scale)
    assert found.centroids == centres
    assert {r.vec_id: (r.cluster, r.distance) for r in found.members.collect()} == want


def test_bounds_spare_comparisons(monkeypatch):
    """After the first round most vectors need no distance to any other centroid than their own."""
    rng = np.random.default_rng(0)
    middle = rng.integers(-5000, 5000, (12, 16))
    points = (middle[rng.integers(0, 12, 3000)] + rng.integers(-200, 200, (3000, 16))).astype(np.int64)
    known = np.zeros(3000, np.int64), np.ones(3000, np.int64), np.full(3000, np.inf), np.full(3000, -np.inf)
    known = C.Search(middle).nearest(points, *known)
    measured, measure = [], C.squared_distances
    search = C.Search(middle + 5, middle)
    monkeypatch.setattr(C, "squared_distances", lambda a, b: measured.append(len(a)) or measure(a, b))
    cluster = search.nearest(points, *known)[0]
    assert (cluster == ((points[:, None] - middle - 5) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert sum(measured) < 3000


def test_odd_rows_and_empty_table(spark):
    found = C.cluster_vectors(spark.createDataFrame(odd.rows(8), odd.SCHEMA), dims=8, k=4)
    assert sorted((r.vec_id for r in found.members.collect()), key=str) == [10, 11, 12, 4, 8, 8, 9, None]
    for rows in ([], odd.rows(8)[:3]):
        none = C.cluster_vectors(spark.createDataFrame(rows, odd.SCHEMA), dims=8)
        assert none.centroids == [] and none.members.count() == 0
