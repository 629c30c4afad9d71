"""Training and scoring. Parity with other trainers is statistical, so these
tests assert quality floors and laws, never weights."""

from __future__ import annotations

import tracemalloc
from threading import Event

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.functions import network as nn
from vitrine.operators import training as tr
from vitrine.plans import dataset as D
from vitrine.plans import models as M


def _accuracy(pred, spark, tables_dir):
    truth = D.create_split_dataset(spark, tables_dir).select("row_id", "prdtypecode")
    j = pred.join(truth, "row_id")
    return j.where(F.col("category_id") == F.col("prdtypecode")).count() / j.count(), j


def _majority(j):
    return j.groupBy("prdtypecode").count().agg(F.max("count")).first()[0] / j.count()


def _probabilities_sum_to_one(pred):
    sums = pred.select(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x).alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-6 for r in sums)


@pytest.fixture(scope="module")
def text_pred(spark, tables_dir):
    return M.train_text_classifier(spark, tables_dir).cache()


def test_text_classifier_quality(spark, tables_dir, text_pred):
    _probabilities_sum_to_one(text_pred)
    acc, j = _accuracy(text_pred, spark, tables_dir)
    test_rows = D.create_split_dataset(spark, tables_dir).where("split = 'test'").count()
    assert j.count() == test_rows
    assert acc >= _majority(j) + 0.10


def test_image_classifier_quality(spark, tables_dir):
    pred = M.train_image_classifier(spark, tables_dir)
    _probabilities_sum_to_one(pred)
    acc, j = _accuracy(pred, spark, tables_dir)
    assert acc > _majority(j)


def test_fusion_not_worse_than_text(spark, tables_dir, text_pred):
    pred = M.train_fusion_classifier(spark, tables_dir)
    _probabilities_sum_to_one(pred)
    acc, j = _accuracy(pred, spark, tables_dir)
    text_acc, _ = _accuracy(text_pred.join(pred.select("row_id"), "row_id"), spark, tables_dir)
    assert acc >= text_acc - 0.02


def test_evaluation_report_laws(spark, tables_dir):
    report = {r["label"]: r for r in M.evaluate_classifier(spark, tables_dir).collect()}
    test_rows = D.create_split_dataset(spark, tables_dir).where("split = 'test'").count()
    classes = [k for k in report if k not in ("accuracy", "macro avg", "weighted avg")]
    assert sum(report[c]["support"] for c in classes) == test_rows
    assert report["accuracy"]["support"] == test_rows


def test_scoring_laws(spark, tables_dir):
    res = M.score_requests_batch(spark, tables_dir).cache()
    w = Window.partitionBy("request_id").orderBy("rank")
    checks = res.where(F.col("rank").isNotNull()).select(
        "request_id", "rank", "percent",
        F.lag("rank").over(w).alias("prev_rank"), F.lag("percent").over(w).alias("prev_percent"))
    assert checks.where("prev_rank is not null and (rank != prev_rank + 1 or percent > prev_percent)").count() == 0
    assert res.where("rank = 1").count() + res.where("reject_reason is not null").count() == \
        res.select("request_id").distinct().count()
    assert res.where("rank > 27").count() == 0


def test_route_scores_depend_only_on_inputs(spark, tables_dir):
    text = M.score_text_only(spark, tables_dir)
    _probabilities_sum_to_one(text)
    again = M.score_text_only(spark, tables_dir)
    assert text.exceptAll(again).count() == 0


def test_training_resumes_from_best_checkpoint(spark, tmp_path):
    # made-up separable data for the test: class = sign pattern of two features
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 4)).astype(np.float32)
    y = (x[:, 0] > 0).astype(int) + 2 * (x[:, 1] > 0).astype(int)
    rows = [(i, int(y[i]), x[i].tolist()) for i in range(400)]
    df = spark.createDataFrame(rows, "row_id long, label int, features array<float>")
    spec = nn.NetSpec(4, (16,), 4, optimizer="adam", learning_rate=0.01, dropout=0.0)
    train, val = df.where("row_id % 5 != 0"), df.where("row_id % 5 = 0")
    run = str(tmp_path / "run")
    first = tr.fit(tr.training_table(train, val, "row_id", spec), spec, run, "demo", max_epochs_this_call=3)
    assert first.best_epoch is not None
    second = tr.fit(tr.training_table(train, val, "row_id", spec), spec, run, "demo", epochs=5)
    hist = spark.read.parquet(run + "/history").orderBy("epoch").collect()
    assert len(hist) > 3 and second.best_val_accuracy >= first.best_val_accuracy
    epochs = [h["epoch"] for h in hist]
    assert epochs[3] == first.best_epoch + 1


def test_next_epoch_is_trained_during_validation(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(i, i % 2, [float(i % 2), 1.0]) for i in range(40)], "row_id long, label int, features array<double>")
    spec = nn.NetSpec(2, (), 2, optimizer="sgd", learning_rate=0.1)
    begun, run_epoch, evaluate, beside = Event(), tr.run_epoch, tr.evaluate, []

    def training(*args):
        begun.set()
        return run_epoch(*args)

    def validation(*args):
        beside.append(begun.wait(5))
        begun.clear()
        return evaluate(*args)

    monkeypatch.setattr(tr, "run_epoch", training)
    monkeypatch.setattr(tr, "evaluate", validation)
    tr.fit(tr.training_table(rows, rows, "row_id", spec), spec, str(tmp_path / "run"), "demo", epochs=2)
    assert beside == [True, True, False]  # nothing is trained beside the last validation


def test_batches_need_no_object_per_row():
    n, spec = 20_000, nn.NetSpec(6, (), 2, sparse_input=True)
    rows = pa.RecordBatch.from_pydict({"indices": [[1, 7], [], [3]] * n, "values": [[0.5, 1.0], [], [2.0]] * n})
    tracemalloc.start()
    batch = tr.to_batch(rows.slice(3), spec)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (batch.n, batch.indptr[:4].tolist(), batch.indices[:3].tolist(), batch.values[:3].tolist()) == (
        3 * n - 3, [0, 2, 2, 3], [1, 1, 3], [0.5, 1.0, 2.0])
    assert peak < 60 * batch.n


def test_validation_rows_keep_their_own_partitions(spark):
    rows = spark.range(0, 900, numPartitions=9).selectExpr("id as row_id", "cast(id % 2 as int) as label", "array(float(id)) as features")
    table = tr.training_table(rows.where("row_id < 100"), rows, "row_id", nn.NetSpec(1, (), 2))
    assert (table.train.count(), table.train.rdd.getNumPartitions()) == (100, tr.PARTITIONS)
    assert (table.validation.count(), table.validation.rdd.getNumPartitions()) == (900, 9)
    table.unpersist()


def test_vocabulary_counts_the_whole_train_split(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(M, "FIT_ROWS", 20)
    monkeypatch.setattr(M, "_train", lambda spark, tables_dir, name, labelled, spec, vocabulary: (labelled, vocabulary))
    labelled, vocabulary = M.train_text_model(spark, tables_dir)
    assert labelled.where("split = 'train'").count() == 20
    assert vocabulary.agg(F.max("df")).first()[0] > 20


def test_route_needs_only_its_own_models(spark, tables_dir, text_pred, monkeypatch):
    def unwanted(*_):
        raise AssertionError("text requests need no other model")

    monkeypatch.setattr(M, "image_model", unwanted)
    monkeypatch.setattr(M, "fusion_model", unwanted)
    _probabilities_sum_to_one(M.score_text_only(spark, tables_dir))
