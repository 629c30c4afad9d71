"""Intake of image files that callers upload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.images import image_channels
from vitrine.session import cut_lineage, new_output_path
from vitrine.sources.files import read_image_folder, write_files
from vitrine.sources.tables import Tables

#: Files in a subfolder, at most.
FOLDER_FILES = 10_000


def refusal(file_name: Column, channels: Column) -> Column:
    """Why an upload is refused, or NULL; ``channels`` are those that its bytes store, NULL if they are no complete image."""
    extension = F.substring_index(file_name, ".", -1)
    return (
        F.when(file_name.isNull() | ~extension.isin("jpg", "jpeg"), "image_extension")
        .when(channels.isNull(), "image_format")
        .when(channels != 3, "image_channels"))


def intake_uploads(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Check uploaded files by their bytes, store the accepted ones in an image folder and read it back decoded.

    Refused uploads stay as rows with the reason. A file that looks whole but can't be decoded is refused, too.
    """
    folder = output_path or new_output_path(spark, "uploads")
    reason = refusal(F.col("file_name"), F.col("channels"))
    name = F.format_string("%d/%d.jpg", F.floor(F.col("upload_id") / FOLDER_FILES), "upload_id")
    checked = Tables(spark, tables_dir).uploads.withColumn("channels", image_channels("content")).select(
        "upload_id", reason.alias("reject_reason"), F.when(reason.isNull(), name).alias("name"), "content")
    stored = cut_lineage(write_files(checked, folder))

    pixels = ("height", "width", "n_channels", "data")
    refused = stored.where("name is null").select(
        "upload_id", "reject_reason", *[F.lit(None).cast(kind).alias(c) for c, kind in zip(pixels, ("int", "int", "int", "binary"))])
    image_id = F.regexp_extract("path", r"(-?[0-9]+)\.jpg$", 1).cast("bigint").alias("upload_id")
    late = F.when(F.col("image.nChannels") == -1, "image_format").when(F.col("image.nChannels") != 3, "image_channels")
    read_back = read_image_folder(spark, folder).select(image_id, late.alias("reject_reason"), *[
        F.when(late.isNull(), F.col(f"image.{field}")).alias(c) for c, field in zip(pixels, ("height", "width", "nChannels", "data"))])
    return refused.unionByName(read_back)
