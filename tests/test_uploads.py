"""Uploaded image files: what their bytes store, and the way through an image folder."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.functions.image_files import stored_channels
from vitrine.plans.uploads import intake_uploads
from vitrine.sources.tables import Tables


def png(pixels: np.ndarray, colour_type: int, extra: bytes = b"") -> bytes:
    """A PNG file of (height, width, channels) bytes."""
    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    height, width = pixels.shape[:2]
    lines = b"".join(b"\0" + line.tobytes() for line in pixels)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">2I5B", width, height, 8, colour_type, 0, 0, 0)) + extra
            + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b""))


def bmp(pixels: np.ndarray) -> bytes:
    """A BMP file of (height, width, 3 or 4) bytes in the order blue, green, red."""
    height, width, channels = pixels.shape
    lines = b"".join(line.tobytes() + bytes(-width * channels % 4) for line in pixels[::-1])
    return (b"BM" + struct.pack("<4I", 54 + len(lines), 0, 54, 40) + struct.pack("<2i2H6I", width, height, 1, 8 * channels, 0, len(lines), 0, 0, 0, 0)
            + lines)


PIXELS = np.random.default_rng(5).integers(0, 256, (7, 5, 4), np.uint8)
COLOUR = np.ascontiguousarray(PIXELS[..., :3])


def test_channels_by_content():
    assert stored_channels(png(COLOUR, 2)) == 3 and stored_channels(bmp(COLOUR)) == 3
    assert stored_channels(png(PIXELS, 6)) == 4 and stored_channels(bmp(PIXELS)) == 4
    assert stored_channels(png(PIXELS[..., :1], 0)) == 1 and stored_channels(png(PIXELS[..., :2], 4)) == 2
    for whole in (png(COLOUR, 2), bmp(COLOUR)):
        assert all(stored_channels(whole[:n]) is None for n in range(len(whole)))
    assert stored_channels(b"<html></html>") is None


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Uploads made up for the test: (file name, content, expected reason)."""
    damaged = png(COLOUR, 2).replace(b"IDAT", b"IDAX")  # its checksum is wrong
    rows = [
        ("a.jpg", png(COLOUR, 2), None), ("b.c.jpeg", bmp(COLOUR), None), ("jpg", png(COLOUR, 2), None),
        (None, png(COLOUR, 2), "image_extension"), ("a.JPG", png(COLOUR, 2), "image_extension"), ("a.jpg ", b"", "image_extension"),
        ("a.png", png(COLOUR, 2), "image_extension"), ("a.jpg", b"", "image_format"), ("a.jpg", bmp(COLOUR)[:-1], "image_format"),
        ("a.jpg", damaged, "image_format"), ("a.jpg", png(PIXELS, 6), "image_channels"), ("a.jpg", bmp(PIXELS), "image_channels"),
    ]
    folder = str(tmp_path_factory.mktemp("uploads"))
    spark.createDataFrame([(i, name, content) for i, (name, content, _) in enumerate(rows, 9_998)],
                          "upload_id long, file_name string, content binary").write.parquet(f"{folder}/uploads.parquet")
    return folder, {i: reason for i, (_, _, reason) in enumerate(rows, 9_998)}


def test_reasons_and_pixels(spark, made_up):
    folder, reasons = made_up
    found = {r.upload_id: r for r in intake_uploads(spark, folder).collect()}
    assert {i: r.reject_reason for i, r in found.items()} == reasons
    for i, reason in reasons.items():
        r = found[i]
        if reason:
            assert (r.height, r.width, r.n_channels, r["data"]) == (None,) * 4
        else:
            assert (r.height, r.width, r.n_channels) == (7, 5, 3)
            # PNG stores red first.
            assert bytes(r["data"]) == (COLOUR if i == 9_999 else COLOUR[..., ::-1]).tobytes()


def test_no_upload_is_accepted(spark, tmp_path):
    spark.createDataFrame([(1, None, b"")], "upload_id long, file_name string, content binary").write.parquet(f"{tmp_path}/uploads.parquet")
    assert [r.reject_reason for r in intake_uploads(spark, str(tmp_path)).collect()] == ["image_extension"]


def test_equal_uploads_give_equal_images(spark, tables_dir):
    uploads = Tables(spark, tables_dir).uploads
    result = intake_uploads(spark, tables_dir).cache()
    assert result.count() == uploads.count() == result.select("upload_id").distinct().count()
    counts = {r.reject_reason: r["count"] for r in result.groupBy("reject_reason").count().collect()}
    assert set(counts) == {None, "image_extension", "image_format", "image_channels"} and counts[None] > sum(counts.values()) / 2
    images = result.where("reject_reason is null").join(uploads, "upload_id")
    assert images.where("octet_length(data) != height * width * 3 or n_channels != 3").count() == 0
    assert images.groupBy("content").agg(F.count_distinct("data").alias("n")).where("n > 1").count() == 0
