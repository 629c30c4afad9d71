"""Queries without an SQL statement of their result, checked against plain-Python versions that
read the same tables row by row."""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq
import pytest
from vitrine.plans import text as X

FIELDS = ["product_id", "real_category_id", "pred_category_id"]


def _rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _typed(value, bits):
    lo, hi = -(1 << (bits - 1)), (1 << (bits - 1)) - 1
    if isinstance(value, bool):
        return "bad"
    if isinstance(value, int):
        v = value
    elif isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return "bad"
        v = int(value)
    elif isinstance(value, str):
        s = value.strip()
        if not re.fullmatch(r"[+-]?[0-9]+", s):
            return "bad"
        v = int(s)
    else:
        return "bad"
    return v if lo <= v <= hi else "bad"


def normalise(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None, "malformed"
    if not isinstance(doc, dict):
        return None, "malformed"
    if any(doc.get(f) is None for f in FIELDS):
        return None, "missing_field"
    vals = [_typed(doc[f], 64 if f == "product_id" else 32) for f in FIELDS]
    if any(v == "bad" for v in vals):
        return None, "bad_type"
    version = doc.get("model_version")
    if version is None or version == "":
        version = "1.0"
    elif not isinstance(version, str):
        version = json.dumps(version)
    return (vals[0], version, vals[1], vals[2]), None


@pytest.fixture(scope="module")
def expected_posts(tables_dir):
    out = {}
    for r in _rows(tables_dir, "feedback_posts"):
        typed, reason = normalise(r["body"])
        out[r["post_id"]] = (*(typed or (None, None, None, None)), reason)
    return out


def test_remove_numbers_matches_python(spark, tables_dir):
    # Java's Unicode white space and Python's agree except U+001C..U+001F
    pattern = re.compile(r"[^\S\x1c-\x1f]?[0-9]+[^\S\x1c-\x1f]?")
    want = {}
    for r in _rows(tables_dir, "catalogue"):
        text = (r["designation"] or "") + " " + (r["description"] or "")
        want[r["row_id"]] = pattern.sub(" ", text)
    got = {r["row_id"]: r["text"] for r in X.remove_numbers(spark, tables_dir).collect()}
    assert got == want
