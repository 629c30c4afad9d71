from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vitrine.functions import images as K
from vitrine.operators import images as im


def _white(h, w):
    return np.full((h, w, 3), 255, dtype=np.uint8)


def test_trim_golden_cases():
    img = _white(10, 10)
    img[2:8, 3:7] = 0
    assert K.content_box(img) == (2, 3, 6, 4)
    full = np.zeros((10, 10, 3), dtype=np.uint8)
    assert K.content_box(full) == (0, 0, 10, 10)
    assert K.content_box(_white(6, 5)) == (0, 0, 6, 5)
    wide = _white(4, 20)
    wide[:, 8:12] = 7
    assert K.content_box(wide)[2:] == (4, 4)


def test_pad_golden_case():
    assert K.pad_to_square(np.zeros((5, 10, 3), dtype=np.uint8)).shape[:2] == (9, 10)
    assert K.pad_to_square(np.zeros((10, 4, 3), dtype=np.uint8)).shape[:2] == (10, 10)


def test_grayscale_laws():
    img = np.zeros((2, 2, 3), dtype=np.uint8)
    img[0, 0] = 255
    g = K.grayscale(img)
    assert g[0, 0] == 255 and g[1, 1] == 0


def test_resize_keeps_constant_images():
    img = np.full((13, 29, 3), 77, dtype=np.uint8)
    out = K.resize(img, 224, 224)
    assert out.shape == (224, 224, 3) and (out == 77).all()
    small = K.resize(np.full((300, 200, 3), 10, dtype=np.uint8), 224, 224)
    assert (small == 10).all()


def _pyarrow_images(tables_dir):
    return pq.read_table(f"{tables_dir}/product_images.parquet").to_pylist()


def test_pixel_work_is_dealt_out_after_a_join(spark):
    numbers = spark.range(2000).select(F.col("id").cast("string").alias("path"))
    joined = numbers.join(numbers.where("path != '7'").hint("merge"), "path", "left_semi")
    assert "REPARTITION_BY_NUM" in im.spread(joined)._jdf.queryExecution().executedPlan().toString()


def test_channels_of_model_input_lie_together():
    tensor = K.model_input(np.arange(60, dtype=np.uint8).reshape(4, 5, 3), 32)
    assert tensor.shape == (32, 32, 3) and tensor.transpose(2, 0, 1).flags.c_contiguous


def test_images_are_embedded_one_by_one():
    data = np.random.default_rng(2).integers(0, 256, (40, 9, 8, 3)).astype(np.uint8)
    rows = [{"path": str(i), "height": 9, "width": 8, "n_channels": 3, "data": d.tobytes()} for i, d in enumerate(data)]
    next(im.embedded(iter([pa.RecordBatch.from_pylist(rows[:1])]), None, 224, 32))
    tracemalloc.start()
    found = pa.Table.from_batches(im.embedded(iter([pa.RecordBatch.from_pylist(rows)]), None, 224, 32)).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * 224 * 224 * 3 * 4  # not a tensor per image of a batch
    assert [r["path"] for r in found] == [r["path"] for r in rows]
    assert all(np.array_equal(r["embedding"], K.colour_features(K.model_input(d))) for r, d in zip(found, data))
    sums = pa.Table.from_batches(im.embedded(iter([pa.RecordBatch.from_pylist(rows)]), lambda x: x.sum(axis=(1, 2)), 8, 32))
    assert np.allclose(sums["embedding"][35].as_py(), K.model_input(data[35], 8).sum(axis=(0, 1)))
