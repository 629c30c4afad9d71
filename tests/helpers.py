"""Comparison of a Spark result with a SQL statement of the same result."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "catalogue", "product_labels", "category_codes", "product_images", "score_requests",
    "model_replies", "feedback", "feedback_posts", "accounts", "account_changes", "epoch_log", "catalogue_next",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, con, sql: str) -> None:
    result = con.execute(sql)
    want_cols = [d[0] for d in result.description]
    want = sorted((tuple(_norm(x) for x in r) for r in result.fetchall()), key=_sort_key)
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
