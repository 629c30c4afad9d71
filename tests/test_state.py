"""State that outlives a job: replayed batches, grown tables, stopped and repeated training."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.functions import network as nn
from vitrine.plans import models as M
from vitrine.sources.tables import Tables


def test_image_features_follow_the_table(spark, tables_dir, tmp_path):
    images = spark.read.parquet(f"{tables_dir}/product_images.parquet").where("image.height > 0").orderBy("path")
    folder = str(tmp_path)
    images.limit(10).write.parquet(f"{folder}/product_images.parquet")
    assert M.image_feature_table(spark, folder).count() == 10
    images.limit(25).exceptAll(images.limit(10)).write.mode("append").parquet(f"{folder}/product_images.parquet")
    spark.catalog.refreshByPath(folder)
    assert M.image_feature_table(spark, folder).select("path").distinct().count() == 25
    assert M.image_feature_table(spark, folder).count() == 25


def test_each_requested_image_is_embedded_once(spark, tables_dir):
    images = Tables(spark, tables_dir).product_images
    path = images.where("image.nChannels = 3").select("path").first()[0]
    wanted = spark.range(50).select(F.col("id").alias("request_id"), F.lit(path).alias("path"))
    embedded = M.embed_requested(wanted, images)
    assert embedded.count() == 1
    assert M.image_features(wanted, "request_id", embedded).count() == 50


def test_a_stopped_run_goes_on_and_a_published_one_does_not(spark, tmp_path):
    folder, spec = str(tmp_path), nn.NetSpec(4, (8,), 3)
    run = M.begin_run(spark, folder, "text", spec)
    assert M.begin_run(spark, folder, "text", spec) == run
    assert M.begin_run(spark, folder, "text", nn.NetSpec(5, (8,), 3)) != run
    run = M.begin_run(spark, folder, "text", spec)
    M._note(spark, folder, "text", run)
    assert M._noted(spark, folder, "text").run == run
    assert M.begin_run(spark, folder, "text", spec) != run
