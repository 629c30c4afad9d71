"""Declared schemas and readers for the catalogue's tables.

Tables are read with their schemas declared, so a file with another column
type fails instead of silently changing the type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

IMAGE_STRUCT = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "catalogue": _schema(
        ("row_id", T.LongType()),
        ("designation", T.StringType()),
        ("description", T.StringType()),
        ("productid", T.LongType()),
        ("imageid", T.LongType()),
    ),
    "product_labels": _schema(("row_id", T.LongType()), ("prdtypecode", T.IntegerType())),
    "category_codes": _schema(
        ("category_id", T.IntegerType()),
        ("category_index", T.IntegerType()),
        ("category_name", T.StringType()),
    ),
    "product_images": _schema(("path", T.StringType()), ("image", IMAGE_STRUCT)),
    "score_requests": _schema(
        ("request_id", T.LongType()),
        ("received_at", T.TimestampNTZType()),
        ("account_id", T.LongType()),
        ("product_id", T.StringType()),
        ("designation", T.StringType()),
        ("description", T.StringType()),
        ("image_path", T.StringType()),
        ("limit", T.IntegerType()),
    ),
    "model_replies": _schema(
        ("reply_id", T.LongType()),
        ("request_id", T.LongType()),
        ("model_version", T.StringType()),
        ("replied_at", T.TimestampNTZType()),
        ("status", T.IntegerType()),
        ("body", T.StringType()),
    ),
    "feedback": _schema(
        ("id", T.LongType()),
        ("product_id", T.LongType()),
        ("model_version", T.StringType()),
        ("real_category_id", T.IntegerType()),
        ("pred_category_id", T.IntegerType()),
    ),
    "feedback_posts": _schema(
        ("post_id", T.LongType()),
        ("posted_at", T.TimestampNTZType()),
        ("account_id", T.LongType()),
        ("body", T.StringType()),
    ),
    "accounts": _schema(
        ("id", T.LongType()),
        ("email", T.StringType()),
        ("is_active", T.BooleanType()),
        ("is_admin", T.BooleanType()),
    ),
    "account_changes": _schema(
        ("change_id", T.LongType()),
        ("changed_at", T.TimestampNTZType()),
        ("op", T.StringType()),
        ("account_id", T.LongType()),
        ("email", T.StringType()),
        ("is_active", T.BooleanType()),
        ("is_admin", T.BooleanType()),
        ("set_fields", T.ArrayType(T.StringType())),
    ),
    "epoch_log": _schema(
        ("log_id", T.LongType()),
        ("run_id", T.LongType()),
        ("model", T.StringType()),
        ("epoch", T.IntegerType()),
        ("accuracy", T.DoubleType()),
        ("loss", T.DoubleType()),
        ("val_accuracy", T.DoubleType()),
        ("val_loss", T.DoubleType()),
    ),
    "uploads": _schema(("upload_id", T.LongType()), ("file_name", T.StringType()), ("content", T.BinaryType())),
}


SCHEMAS["catalogue_next"] = SCHEMAS["catalogue"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of ``tables_dir`` with its declared schema; a missing column reads as NULL."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_as_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with the columns and types that its files have, for jobs that must refuse others."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the named tables of one folder: ``Tables(spark, d).catalogue``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
