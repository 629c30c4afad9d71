"""Input that must be refused or kept exactly. All bodies are made up for the test."""

from __future__ import annotations

import pytest

from vitrine.functions.html import strip_html_text
from vitrine.operators import replies as rp
from vitrine.plans import requests as R


def post(**fields) -> str:
    import json

    return json.dumps({"product_id": 7, "real_category_id": 10, "pred_category_id": 40, **fields})


def test_replies(spark):
    good = '{"predictions": [{"10": "1.5"}]}'
    bodies = [good, good + " x", '{"predictions": [null]}', '{"predictions": {"10": "1"}}', '{"predictions": []}', good[:-1], good + "]} x"]
    rows = [(k, k, "1.0", None, 200, b) for k, b in enumerate(bodies)]
    usable, rejected = rp.parse_replies(spark.createDataFrame(
        rows, "reply_id long, request_id long, model_version string, replied_at timestamp_ntz, status int, body string"))
    assert {r.reply_id for r in usable.collect()} == {0, 4}
    assert {(r.reply_id, r.reason) for r in rejected.collect()} == {(k, "unparseable") for k in (1, 2, 3, 5, 6)}


def test_text_without_markup_stays_as_it_is():
    assert strip_html_text(" a < b && c <3 ") == "a < b && c <3"
    assert strip_html_text("<p>a&amp;b</p><!-- x --><b>c</b>") == "a&b c"
    assert strip_html_text("x<br/>y&nbsp;z") == "x y z"


def test_scorer_refuses_a_table_without_a_column(spark, tables_dir, tmp_path):
    spark.read.parquet(f"{tables_dir}/score_requests.parquet").drop("image_path").write.parquet(str(tmp_path / "score_requests.parquet"))
    with pytest.raises(ValueError, match="image_path"):
        R.scoring_input(spark, str(tmp_path))
