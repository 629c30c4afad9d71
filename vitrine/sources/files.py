"""File sources and sinks: pandas-written CSV feeds, image folders, and the
model-reply JSON document."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.tables import SCHEMAS


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue feed as written by pandas: header row, unnamed first column
    holding the row key, quotes doubled and newlines kept inside fields.

    Multi-line CSV cannot be split, so each file is one task: convert to
    Parquet on arrival.
    """
    return spark.read.schema(SCHEMAS["catalogue"]).csv(
        path, header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE"
    )


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """The label file: header row, row key then category id."""
    return spark.read.schema(SCHEMAS["product_labels"]).csv(path, header=True)


#: Fields keep every character: quotes are doubled, nothing is trimmed, and no text stands for NULL.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "emptyValue": "", "nullValue": "",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write with a header, quoting as pandas does (quotes doubled), replacing ``path``."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read what ``write_csv`` wrote, with declared column types. Line breaks inside fields are kept."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path, multiLine=True, mode="FAILFAST")


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """``path, image`` for every file under ``path``, decoded by Spark's image source.

    Undecodable files are kept with ``nChannels = -1`` and empty data.
    """
    images = spark.read.format("image").option("dropInvalid", False).option("recursiveFileLookup", True).load(path)
    return images.select(F.col("image.origin").alias("path"), "image")


def write_files(rows: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` as the file ``name`` (with its subfolder) of ``folder``; returns the rows without content.

    Rows without a name are passed on. Tasks write when the result is computed, so store that once before reading the
    folder, which all executors must reach. A file takes its name when it is complete: a task that runs again
    replaces files by equal ones.
    """
    columns = [c for c in rows.columns if c != "content"]
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root)  # so that it can be read if no file is written

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, content in zip(batch.column("name"), batch.column("content")):
                if name.is_valid:
                    path, part = f"{root}/{name}", f"{root}/_{uuid.uuid4().hex}"
                    system.create_dir(path.rpartition("/")[0])
                    with system.open_output_stream(part) as out:
                        out.write(content.as_buffer())
                    system.move(part, path)
            yield batch.select(columns)

    return rows.mapInArrow(write, rows.select(columns).schema)


def list_image_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, length`` of every file under ``path`` without reading its content."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        .select("path", "length")
    )
