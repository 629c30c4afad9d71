"""Vectors with everything that may go wrong in a table, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, first long, family long, n long, id string"


def near_copies(dims: int, seed: int = 1) -> list[tuple]:
    """Lone vectors, pairs, one large group of near copies and one of equal vectors."""
    rng = random.Random(seed)
    draw = lambda: [rng.gauss(0, 1) for _ in range(dims)]
    moved = lambda v, by: [x + rng.gauss(0, by) for x in v]
    vectors = [draw() for _ in range(150)]
    vectors += [moved(v, rng.uniform(0.05, 0.5)) for v in vectors[:60]]
    centre, same = draw(), draw()
    vectors += [moved(centre, rng.choice([0.05, 0.15, 0.25])) for _ in range(120)] + [same] * 40
    rng.shuffle(vectors)
    return [(k, v, 0, "x", 5, 5, 5, "x") for k, v in enumerate(vectors)]


def rows(dims: int) -> list[tuple]:
    """Null, empty, short and zero vectors, null and non-finite components, repeated rows, very large numbers, no id."""
    plain = [float(k - 3) for k in range(dims)]
    odd = [None, [], [1.0], [1.0, 2.0], [0.0] * dims, [None, *plain[1:]], [float("nan"), *plain[1:]], [float("inf"), *plain[1:]],
           plain, [2 * x for x in plain], [-x for x in plain], [3e38] * dims, [1e-38] * dims]
    found = [(k, v, k, "x", 0, 0, 0, None) for k, v in enumerate(odd)]
    return [*found, found[8], (None, plain, None, None, None, None, None, None)]
