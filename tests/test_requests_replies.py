from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from vitrine.operators import replies as rp
from vitrine.operators import requests as rq
from vitrine.plans import requests as R


@pytest.mark.parametrize(
    "name",
    ["validate_requests", "route_requests", "scoring_input", "placeholder_rows", "active_account_requests",
     "account_lookup", "request_outcomes_daily", "hot_products"],
)
def test_requests_match_sql(spark, tables_dir, duckdb_con, name):
    assert_same_rows(getattr(R, name)(spark, tables_dir), duckdb_con, getattr(R, name.upper() + "_SQL"))


def test_validation_cases(spark):
    # made-up requests and image files for the test
    images = spark.createDataFrame(
        [("a.jpg", (None, 10, 10, 3, 16, b"")), ("g.jpg", (None, 10, 10, 1, 0, b"")),
         ("bad.jpg", (None, -1, -1, -1, -1, b"")), ("rgba.jpg", (None, 5, 5, 4, 24, b"")),
         ("p.png", (None, 5, 5, 3, 16, b""))],
        "path string, image struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>",
    )
    reqs = spark.createDataFrame(
        [(1, "t", None, "a.jpg", 1), (2, "t", None, "g.jpg", 7), (3, "t", "d", None, -1),
         (4, "t", None, "p.png", None), (5, "t", None, "bad.jpg", None), (6, None, "", "rgba.jpg", None),
         (7, None, "", None, None), (8, "", None, "", None), (9, " ", None, None, 0), (10, "t", None, "none.jpg", 2)],
        "request_id long, designation string, description string, image_path string, limit int",
    ).withColumn("product_id", F.lit("x"))
    got = {r["request_id"]: r["reject_reason"] for r in rq.validate(reqs, images).collect()}
    assert got == {1: None, 2: "image_channels", 3: "limit", 4: "image_extension", 5: "image_format",
                   6: "image_channels", 7: "no_input", 8: "no_input", 9: "limit", 10: "image_missing"}


def test_top_k_golden_case(spark):
    cats = [(0, 10, "a"), (1, 1140, "b"), (2, 40, "c")]
    first = spark.createDataFrame([(1, {"10": "20", "1140": "40", "40": "40"})], "request_id long, prediction map<string,string>")
    reqs = spark.createDataFrame([(1, 2)], "request_id long, limit int")
    got = [(r["rank"], r["category_id"]) for r in rp.top_k(first, reqs, cats).orderBy("rank").collect()]
    assert got == [(1, 1140), (2, 40)]


def test_distinct_estimate_close(spark, tables_dir, duckdb_con):
    got = {r["day"]: (r["requests"], r["products"]) for r in R.daily_distinct_products_estimate(spark, tables_dir).collect()}
    exact = duckdb_con.execute(
        "SELECT CAST(received_at AS DATE), count(*), count(DISTINCT product_id) FROM score_requests "
        "WHERE coalesce(product_id, '') <> '' GROUP BY 1").fetchall()
    assert len(exact) == len(got)
    for day, n, d in exact:
        assert got[day][0] == n and abs(got[day][1] - d) <= 0.05 * d
