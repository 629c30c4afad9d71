"""Jobs that decide what is prepared, labelled and scored again."""

from __future__ import annotations

import datetime
import json

import pytest
from helpers import assert_same_rows, duck

from vitrine.operators import catalogue as cat
from vitrine.operators import replies as rp
from vitrine.operators import requests as rq
from vitrine.plans import dataset as D
from vitrine.plans import requests as R
from vitrine.sources.tables import Tables


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_changes_and_relabelling_equal_their_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    assert_same_rows(D.catalogue_changes(spark, path), con, D.CATALOGUE_CHANGES_SQL)
    assert_same_rows(D.relabel_from_feedback(spark, path), con, D.RELABEL_FROM_FEEDBACK_SQL)


def test_laws_of_changes(spark, tables_dir):
    t = Tables(spark, tables_dir)
    assert cat.changed_listings(t.catalogue, t.catalogue).count() == 0
    there, back = ({(r.row_id, r.change) for r in cat.changed_listings(*pair).collect()}
                   for pair in ((t.catalogue, t.catalogue_next), (t.catalogue_next, t.catalogue)))
    swap = {"added": "withdrawn", "withdrawn": "added", "changed": "changed"}
    assert there and back == {(row, swap[change]) for row, change in there}


def test_stale_predictions(spark):
    # made-up replies for the test: (reply, request, version, day)
    replies = [(1, 1, "1.9", 1), (2, 1, "1.10", 1), (3, 2, "1.9", 1), (4, 3, "1.9", 2), (5, 4, "1", 3), (6, 5, "1.0", 3),
               (7, 2, "v9", 4), (8, 6, "01.99", 1), (9, 2, "1.9", 1), (10, 7, "123456789012345678901.0", 5), (11, 8, "99.1", 5)]
    rows = [(reply, request, version, datetime.datetime(2026, 3, day)) for reply, request, version, day in replies]
    found = rp.stale_predictions(spark.createDataFrame(rows, "reply_id long, request_id long, model_version string, replied_at timestamp_ntz"))
    assert {(r.request_id, r.reply_id, r.model_version, r.newest_version) for r in found.collect()} == {
        (2, 9, "1.9", "1.10"), (4, 5, "1", "1.0"), (8, 11, "99.1", "123456789012345678901.0")}


def test_request_documents_round_trip(spark, tables_dir):
    documents = R.request_documents(spark, tables_dir)
    accepted = R.validate_requests(spark, tables_dir).where("reject_reason is null").select("request_id")
    want = R.scoring_input(spark, tables_dir).join(accepted, "request_id")
    back = rq.read_documents(documents)
    assert want.count() > 0 and want.exceptAll(back).count() == 0 and back.exceptAll(want).count() == 0
    # made-up text for the test
    odd = (1, "7", 'A "B" \\ \n\r\t\x00\x1f  é😀', '{"a": [1]}', "")
    document = rq.request_documents(spark.createDataFrame([odd], "request_id long, " + ", ".join(f"{c} string" for c in rq.INPUT_COLUMNS)))
    assert json.loads(document.first()["document"]) == {"dataframe_records": [dict(zip(rq.INPUT_COLUMNS, odd[1:]))]}
    assert tuple(rq.read_documents(document).first()) == odd
