"""Scoring-request operators: de-duplication, validation, routing, input shaping,
account filtering and request statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.ranking import lookup_join

INPUT_COLUMNS = ["product_id", "designation", "description", "image_path"]
ACCEPTED_EXTENSIONS = ["jpg", "jpeg"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: client retries repeat whole rows under the same id."""
    return requests.dropDuplicates(["request_id"])


def present(c: Column) -> Column:
    """Text is present when not NULL and not '' (spaces count as text)."""
    return c.isNotNull() & (c != "")


def route(designation: Column, description: Column, image_path: Column) -> Column:
    """'fusion' (text and image), 'text', 'image' or 'none'."""
    has_text = present(designation) | present(description)
    has_image = present(image_path)
    return (
        F.when(has_text & has_image, "fusion")
        .when(has_text, "text")
        .when(has_image, "image")
        .otherwise("none")
    )


def with_route(requests: DataFrame) -> DataFrame:
    return requests.withColumn("route", route(F.col("designation"), F.col("description"), F.col("image_path")))


def image_status(requests: DataFrame, images: DataFrame) -> DataFrame:
    """Requests with ``_found`` and ``_channels`` for their image path.

    The distinct requested paths are looked up first (each path once), and the
    answers are joined back, so a path requested by a third of all calls does not overload one task.
    """
    paths = requests.where(present(F.col("image_path"))).select("image_path").distinct()
    files = images.select(F.col("path").alias("image_path"), F.col("image.nChannels").alias("_channels"))
    answers = paths.join(files, "image_path", "left").select(
        "image_path", F.col("_channels").isNotNull().alias("_found"), "_channels"
    )
    return lookup_join(requests, answers, "image_path", "left")


def reject_reason(
    designation: Column, description: Column, image_path: Column, limit: Column,
    found: Column, channels: Column,
) -> Column:
    """First failed check, in order; NULL for an accepted request."""
    has_image = present(image_path)
    extension = F.substring_index(image_path, ".", -1)
    return (
        F.when(has_image & ~extension.isin(*ACCEPTED_EXTENSIONS), "image_extension")
        .when(has_image & ~F.coalesce(found, F.lit(False)), "image_missing")
        .when(has_image & (channels == -1), "image_format")
        .when(has_image & (channels != 3), "image_channels")
        .when(limit.isNotNull() & (limit <= 0), "limit")
        .when(~present(designation) & ~present(description) & ~has_image, "no_input")
    )


def validate(requests: DataFrame, images: DataFrame) -> DataFrame:
    """Distinct requests with ``reject_reason`` and ``route``."""
    checked = image_status(distinct_requests(requests), images)
    return with_route(checked).withColumn(
        "reject_reason",
        reject_reason(
            F.col("designation"), F.col("description"), F.col("image_path"), F.col("limit"),
            F.col("_found"), F.col("_channels"),
        ),
    ).drop("_found")


def scoring_input(requests: DataFrame) -> DataFrame:
    """The scorer's input contract: four string columns, NULL as ''.

    Raises ``ValueError`` if a column is missing or is not a string.
    """
    fields = {f.name: f.dataType for f in requests.schema.fields}
    for name in INPUT_COLUMNS:
        if name not in fields:
            raise ValueError(f"scoring input lacks column {name!r}")
        if not isinstance(fields[name], T.StringType):
            raise ValueError(f"scoring input column {name!r} is {fields[name].simpleString()}, not string")
    return requests.select(
        "request_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in INPUT_COLUMNS]
    )


def request_documents(inputs: DataFrame) -> DataFrame:
    """Each request in the scorer's input contract as the JSON document that the model server takes."""
    record = F.struct(*INPUT_COLUMNS)
    return inputs.select("request_id", F.to_json(F.struct(F.array(record).alias("dataframe_records"))).alias("document"))


def read_documents(documents: DataFrame) -> DataFrame:
    """The scorer's input from such documents, one row for each of their records."""
    fields = ", ".join(f"{c}: string" for c in INPUT_COLUMNS)
    parsed = F.from_json("document", f"dataframe_records array<struct<{fields}>>")["dataframe_records"]
    return documents.select("request_id", F.inline(parsed))


def placeholder_rows(requests: DataFrame, duplicate_blank_rows: bool = False) -> DataFrame:
    """Blank score rows for requests no model can score.

    With ``duplicate_blank_rows`` the extra blank row emitted for a request with
    exactly one text field and no image is reproduced as well.
    """
    has_image = present(F.col("image_path"))
    d, e = present(F.col("designation")), present(F.col("description"))
    blank = ~d & ~e & ~has_image
    if duplicate_blank_rows:
        blank = blank | ((d != e) & ~has_image)
    return requests.where(blank).select(
        "request_id", "product_id", F.lit(None).cast("array<double>").alias("percent")
    )


def active_account_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests from existing, active accounts, with the caller's admin flag."""
    active = accounts.where(F.col("is_active")).select(F.col("id").alias("account_id"), "is_admin")
    return lookup_join(requests.select("request_id", "account_id"), active, "account_id").select(
        "request_id", "account_id", "is_admin"
    )


def account_lookup(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account id used by callers, with the account or ``found = false``."""
    ids = requests.select("account_id").distinct()
    acc = accounts.select(F.col("id").alias("account_id"), "email", "is_active", "is_admin", F.lit(True).alias("_hit"))
    return ids.join(acc, "account_id", "left").select(
        "account_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"), "email", "is_active", "is_admin"
    )


def lookup_by_email(emails: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each requested ``email`` with its account, or ``found = false`` (exact match)."""
    acc = accounts.select("email", F.col("id").alias("account_id"), "is_active", "is_admin", F.lit(True).alias("_hit"))
    return emails.select("email").distinct().join(acc, "email", "left").select(
        "email", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"), "account_id", "is_active", "is_admin"
    )


def outcomes_daily(validated: DataFrame) -> DataFrame:
    outcome = F.coalesce(F.col("reject_reason"), F.col("route"))
    return validated.groupBy(F.to_date("received_at").alias("day"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def hot_products(requests: DataFrame, top: int = 10) -> DataFrame:
    """Most requested product ids with their share of all distinct requests.

    Counting is a partial aggregation, and the top list is a
    ``TakeOrderedAndProject`` (a top-k per task, then a merge).
    """
    distinct = distinct_requests(requests).select("product_id")
    total = distinct.count()
    counts = (
        distinct.where(present(F.col("product_id")))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    top_rows = counts.orderBy(F.col("requests").desc(), F.col("product_id")).limit(top)
    ranked = top_rows.collect()
    spark = requests.sparkSession
    rows = [(i + 1, r["product_id"], r["requests"], r["requests"] / total) for i, r in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, product_id string, requests long, share double")


def daily_distinct_products(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: requests with a product id (retries included) and a HyperLogLog++
    estimate of distinct product ids."""
    rows = requests.where(present(F.col("product_id")))
    return rows.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("products"),
    )
