"""Request jobs over the scoring log: validation, routing, input shaping,
account checks and request statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import requests as rq
from vitrine.session import new_output_path
from vitrine.sources.tables import Tables, read_table_as_stored


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First reason each distinct request must be refused, or NULL."""
    t = Tables(spark, tables_dir)
    return rq.validate(t.score_requests, t.product_images).select("request_id", "reject_reason")


DISTINCT_REQUESTS_CTE = """
r AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id)
"""

VALIDATE_CTE = DISTINCT_REQUESTS_CTE + """,
v AS (
  SELECT r.*, i.image.nChannels AS ch, i.path IS NOT NULL AS found,
    CASE WHEN (coalesce(designation, '') <> '' OR coalesce(description, '') <> '') AND coalesce(image_path, '') <> '' THEN 'fusion'
         WHEN coalesce(designation, '') <> '' OR coalesce(description, '') <> '' THEN 'text'
         WHEN coalesce(image_path, '') <> '' THEN 'image' ELSE 'none' END AS route
  FROM r LEFT JOIN product_images i ON i.path = r.image_path AND r.image_path <> ''),
vv AS (
  SELECT *, CASE
    WHEN coalesce(image_path, '') <> '' AND regexp_extract(image_path, '[^.]*$') NOT IN ('jpg', 'jpeg') THEN 'image_extension'
    WHEN coalesce(image_path, '') <> '' AND NOT found THEN 'image_missing'
    WHEN coalesce(image_path, '') <> '' AND ch = -1 THEN 'image_format'
    WHEN coalesce(image_path, '') <> '' AND ch <> 3 THEN 'image_channels'
    WHEN "limit" IS NOT NULL AND "limit" <= 0 THEN 'limit'
    WHEN coalesce(designation, '') = '' AND coalesce(description, '') = '' AND coalesce(image_path, '') = '' THEN 'no_input'
  END AS reject_reason FROM v)
"""

VALIDATE_REQUESTS_SQL = f"WITH {VALIDATE_CTE} SELECT request_id, reject_reason FROM vv"


def route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which model may score each distinct request: text, image, fusion or none."""
    reqs = rq.distinct_requests(Tables(spark, tables_dir).score_requests)
    return rq.with_route(reqs).select("request_id", "route")


ROUTE_REQUESTS_SQL = f"WITH {VALIDATE_CTE} SELECT request_id, route FROM v"


def scoring_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests in the scorer's four-string input contract."""
    return rq.scoring_input(rq.distinct_requests(read_table_as_stored(spark, tables_dir, "score_requests")))


SCORING_INPUT_SQL = f"""WITH {DISTINCT_REQUESTS_CTE}
SELECT request_id, coalesce(product_id, '') AS product_id, coalesce(designation, '') AS designation,
       coalesce(description, '') AS description, coalesce(image_path, '') AS image_path FROM r"""


def placeholder_rows(spark: SparkSession, tables_dir: str, duplicate_blank_rows: bool = False) -> DataFrame:
    """Blank score rows for requests no model can score."""
    reqs = rq.distinct_requests(Tables(spark, tables_dir).score_requests)
    return rq.placeholder_rows(reqs, duplicate_blank_rows)


PLACEHOLDER_ROWS_SQL = f"""WITH {DISTINCT_REQUESTS_CTE}
SELECT request_id, product_id, NULL::DOUBLE[] AS percent FROM r
WHERE coalesce(designation, '') = '' AND coalesce(description, '') = '' AND coalesce(image_path, '') = ''"""


def active_account_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests made by existing, active accounts, with the caller's admin flag."""
    t = Tables(spark, tables_dir)
    return rq.active_account_requests(rq.distinct_requests(t.score_requests), t.accounts)


ACTIVE_ACCOUNT_REQUESTS_SQL = f"""WITH {DISTINCT_REQUESTS_CTE}
SELECT r.request_id, r.account_id, a.is_admin FROM r JOIN accounts a ON a.id = r.account_id AND a.is_active"""


def account_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account id callers used, with its account or found = false."""
    t = Tables(spark, tables_dir)
    return rq.account_lookup(t.score_requests, t.accounts)


ACCOUNT_LOOKUP_SQL = """
SELECT r.account_id, a.id IS NOT NULL AS found, a.email, a.is_active, a.is_admin
FROM (SELECT DISTINCT account_id FROM score_requests) r LEFT JOIN accounts a ON a.id = r.account_id
"""


def request_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily request counts by refusal reason or accepted route."""
    t = Tables(spark, tables_dir)
    return rq.outcomes_daily(rq.validate(t.score_requests, t.product_images))


REQUEST_OUTCOMES_DAILY_SQL = f"""WITH {VALIDATE_CTE}
SELECT CAST(received_at AS DATE) AS day, coalesce(reject_reason, route) AS outcome, count(*) AS requests
FROM vv GROUP BY 1, 2"""


def hot_products(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The most requested product ids with their share of all distinct requests."""
    return rq.hot_products(Tables(spark, tables_dir).score_requests, top)


HOT_PRODUCTS_SQL = f"""WITH {DISTINCT_REQUESTS_CTE},
c AS (SELECT product_id, count(*) AS requests FROM r WHERE coalesce(product_id, '') <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, product_id) AS INTEGER) AS rank, product_id, requests,
       requests / (SELECT count(*) FROM r) AS share
FROM c ORDER BY requests DESC, product_id LIMIT 10"""


def daily_distinct_products_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: requests with a product id and an estimate of distinct products."""
    return rq.daily_distinct_products(Tables(spark, tables_dir).score_requests)


def request_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted requests as JSON documents for the model server, written as JSON files with one request a line."""
    t = Tables(spark, tables_dir)
    accepted = rq.validate(t.score_requests, t.product_images).where("reject_reason is null")
    path = new_output_path(spark, "request-documents")
    rq.request_documents(rq.scoring_input(accepted)).write.json(path)
    return spark.read.schema("request_id bigint, document string").json(path)
