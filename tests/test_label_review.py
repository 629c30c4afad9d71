"""Reviews of labels and predictions: suspect labels, models that disagree, and percentages that can be trusted."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.functions import network as nn
from vitrine.operators import catalogue as cat
from vitrine.operators import replies as rp
from vitrine.operators import training as tr
from vitrine.plans import models as M
from vitrine.sources.tables import Tables


def test_bands_of_the_percent_scale(spark):
    # made-up predictions for the test
    judged = [("1", p, c) for p, c in [(81.0, True), (85.0, True), (89.0, False), (20.0, True), (19.99, False), (0.0, False), (90.0, True), (100.0, True)]]
    found = rp.calibration(spark.createDataFrame(judged, "model_version string, percent double, correct boolean")).collect()
    assert {r.band: (r.judged, round(r.mean_percent, 6), round(r.accuracy, 6)) for r in found} == {
        8: (3, 85.0, 0.666667), 2: (1, 20.0, 1.0), 1: (1, 19.99, 0.0), 0: (1, 0.0, 0.0), 9: (2, 95.0, 1.0)}


def test_terms_beyond_the_inputs_count(spark):
    spec = nn.NetSpec(4, (8,), 2, sparse_input=True, dropout=0.0, learning_rate=0.02)
    # made-up texts for the test: the class shows in terms 5 and 10 only, which share inputs 1 and 2
    rows = [(i, i % 2, [0, 5 if i % 2 else 10], [0.5, 0.5]) for i in range(200)]
    table = spark.createDataFrame(rows, "row_id long, label int, indices array<int>, values array<double>")
    state = nn.init_state(spec)
    for epoch in range(30):
        chunks = tr.run_epoch(table.coalesce(1), spec, state, epoch)
        state = np.frombuffer(chunks[0]["data"], np.float32).copy()
    assert tr.evaluate(table, spec, state)[2] == 1.0


def test_wrong_labels_are_suspected(spark, tables_dir, tmp_path):
    t = Tables(spark, tables_dir)
    for name in ("catalogue", "category_codes"):
        source = f"{tables_dir}/{name}.parquet"
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, tmp_path / f"{name}.parquet")
    eligible = cat.eligible_listings(t.catalogue, t.product_labels, t.category_codes).select("row_id", "prdtypecode")
    # made-up errors for the test: a twentieth of the listings get another category's label
    ids = [r.category_id for r in t.category_codes.orderBy("category_index").collect()]
    others = F.array(*[F.lit(i) for i in ids])
    moved = (F.array_position(others, F.col("prdtypecode")) + F.pmod(F.xxhash64("row_id"), F.lit(len(ids) - 1))) % len(ids)
    hit = F.pmod(F.xxhash64("row_id", F.lit(7)), F.lit(20)) == 0
    labels = eligible.withColumn("old", F.col("prdtypecode")).withColumn("hit", hit).withColumn(
        "prdtypecode", F.when(hit, others[moved.cast("int")]).otherwise(F.col("prdtypecode"))).cache()
    assert labels.where("hit and old = prdtypecode").count() == 0
    labels.select("row_id", "prdtypecode").write.parquet(f"{tmp_path}/product_labels.parquet")

    found = M.suspect_labels(spark, str(tmp_path)).cache()
    assert found.where("suggested_id = category_id or suggested_percent < label_percent").count() == 0
    assert found.count() == found.select("row_id").distinct().count()
    judged = labels.join(found.drop("category_id"), "row_id", "left")
    share = {r.hit: r for r in judged.groupBy("hit").agg(
        F.avg(F.col("suggested_id").isNotNull().cast("int")).alias("returned"),
        F.avg(F.coalesce(F.col("suggested_id") == F.col("old"), F.lit(False)).cast("int")).alias("restored")).collect()}
    largest = labels.groupBy("old").count().agg(F.max("count")).first()[0] / labels.count()
    assert share[True].returned > share[False].returned
    assert share[True].restored >= largest + 0.10


def test_disagreeing_models(spark, tables_dir):
    found = M.image_text_disagreement(spark, tables_dir).cache()
    assert found.columns == ["row_id", "category_id", "text_category_id", "text_percent", "image_category_id", "image_percent"]
    assert found.count() == found.select("row_id").distinct().count() > 0
    assert found.where("text_category_id = image_category_id or text_percent > 100 or image_percent <= 0").count() == 0
    t = Tables(spark, tables_dir)
    described = cat.distinct_listings(t.catalogue).where("coalesce(designation, '') != '' or coalesce(description, '') != ''")
    compared = M.usable_images(described, t.product_images)
    assert found.join(compared, "row_id", "left_anti").count() == 0 and found.count() < compared.count()
