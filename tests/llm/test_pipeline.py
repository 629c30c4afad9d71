from __future__ import annotations

from collections import Counter

import corpus_pipeline
import odd_documents as odd
import pytest
from pyspark.sql import functions as F


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame([(5, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "a passage of ten words that only one benchmark item has")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    return tmp_path


def prose(k: int) -> str:
    return " ".join(f"word{k}x{i}" for i in range(40))


def test_every_stage_takes_effect(spark, tables):
    shared = "a line that several documents hold"
    docs = [(1, prose(1)), (2, prose(1).replace("x39", "y39")), (3, f"{shared}\n{prose(3)}"), (4, f"{prose(4)}\n{shared}"), (5, "too short"),
            (6, prose(6) + " A passage of ten words, that only one benchmark item has."), (7, prose(7)), (8, None)]
    rows = [(d, t, "en", "s", len(t or "")) for d, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tables / "documents.parquet"))
    mixed = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tables)).collect()}
    assert set(mixed) == {1, 3, 4, 7}
    assert mixed[3].text.startswith(shared) and mixed[4].text == prose(4) and mixed[4].n_chars == len(prose(4))


@pytest.mark.parametrize("make", [odd.frame, odd.empty])
def test_odd_rows_pass_all_stages(spark, tables, make):
    docs = make(spark).withColumn("text", F.concat("text", F.lit(" " + prose(0))))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tables))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == docs.columns, name
        docs = out
    assert docs.count() >= 0


def test_mix_has_a_row_for_every_copy(spark, tables):
    docs = spark.createDataFrame([(k, "word " * 50, "a" if k < 10 else "b") for k in range(60)], "doc_id long, text string, source string")
    taken = Counter(r.doc_id for r in corpus_pipeline.source_mixing(spark, docs, str(tables)).collect())
    assert all(taken[k] == 3 for k in range(10)) and sum(taken.values()) == pytest.approx(60, abs=1)
