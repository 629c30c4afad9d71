from __future__ import annotations

import random

import pytest

from vitrine.operators import ranking


@pytest.mark.parametrize("bits, fetched", [(10, 50_000), (10, 3), (3, 0)])
def test_values_at_ranks(spark, monkeypatch, bits, fetched):
    monkeypatch.setattr(ranking, "SLICE_BITS", bits)
    monkeypatch.setattr(ranking, "FETCHED_ROWS", fetched)
    rng = random.Random(1)
    rows = [(g, rng.choice([rng.getrandbits(64) - (1 << 63), rng.randrange(-5, 5)])) for g in "aab" for _ in range(60)]
    ranks = {"a": [1, 7, 120], "b": [60]}
    want = {(g, r): sorted(v for k, v in rows if k == g)[r - 1] for g, places in ranks.items() for r in places}
    assert ranking.values_at_ranks(spark.createDataFrame(rows, "g string, v long"), "g", "v", ranks) == want


def test_pages_put_together_hold_every_row_once(spark):
    rows = spark.range(0, 2300, 9).withColumnRenamed("id", "key")
    pages = [[tuple(r) for r in ranking.page(rows, skip, 100, "key").collect()] for skip in (0, 100, 200, 300)]
    assert [k for page in pages for _, k in page] == list(range(0, 2300, 9))
    assert [[p for p, _ in page] for page in pages] == [list(range(1, 101)), list(range(1, 101)), list(range(1, 57)), []]
