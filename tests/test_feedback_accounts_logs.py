from __future__ import annotations

import pytest

from helpers import assert_same_rows
from vitrine.operators import evaluation as ev
from vitrine.operators import training_logs as tl
from vitrine.plans import accounts as A
from vitrine.plans import training_logs as L


@pytest.mark.parametrize("name", ["learning_curves", "early_stopping_summary"])
def test_logs_match_sql(spark, tables_dir, duckdb_con, name):
    assert_same_rows(getattr(L, name)(spark, tables_dir), duckdb_con, getattr(L, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["create_accounts", "update_accounts", "delete_accounts"])
def test_accounts_match_sql(spark, tables_dir, duckdb_con, name):
    assert_same_rows(getattr(A, name)(spark, tables_dir), duckdb_con, getattr(A, name.upper() + "_SQL"))


def test_report_golden_case(spark):
    df = spark.createDataFrame([(10, 10), (10, 40), (40, 40), (40, 50)], "real int, pred int")
    rows = {r["label"]: r for r in ev.classification_report(df, [], "real", "pred").collect()}
    assert (rows["10"]["precision"], rows["40"]["precision"], rows["50"]["precision"]) == (1.0, 0.5, 0.0)
    assert (rows["10"]["recall"], rows["40"]["recall"], rows["50"]["recall"]) == (0.5, 0.5, 0.0)
    assert abs(rows["10"]["f1"] - 0.666667) < 1e-6 and rows["accuracy"]["precision"] == 0.5
    assert (rows["10"]["support"], rows["40"]["support"], rows["50"]["support"]) == (2, 2, 0)
    cells = {(r["real_category_id"], r["pred_category_id"]): r["share"]
             for r in ev.confusion_matrix(df, [], "real", "pred").collect()}
    assert [cells[(10, p)] for p in (10, 40, 50)] == [0.5, 0.5, 0.0]
    assert [cells[(40, p)] for p in (10, 40, 50)] == [0.0, 0.5, 0.5]
    assert [cells[(50, p)] for p in (10, 40, 50)] == [0.0, 0.0, 0.0]


def test_early_stopping_golden_case(spark):
    vals = [0.5, 0.6, 0.6, 0.55, 0.9]
    log = spark.createDataFrame(
        [(i + 1, 1, "text", i, 0.0, 0.0, v, 0.0) for i, v in enumerate(vals)],
        "log_id long, run_id long, model string, epoch int, accuracy double, loss double, val_accuracy double, val_loss double",
    )
    r = tl.early_stopping(log, patience=2).first()
    assert (r["best_entry"], r["stop_entry"], r["entries"]) == (2, 4, 5)


def test_apply_changes_sequential_semantics(spark):
    from vitrine.operators import accounts as ac

    # made-up accounts and edits for the test
    accounts = spark.createDataFrame(
        [(1, "a@x.org", True, False), (2, "b@x.org", True, False)], "id long, email string, is_active boolean, is_admin boolean")
    changes = spark.createDataFrame(
        [(1, "delete", 2, None, None, None, []),
         (2, "create", None, "b@X.ORG", None, None, ["email"]),
         (3, " UPDATE", 3, "c@x.org", None, True, ["email", "is_admin"]),
         (4, "update", 2, "z@x.org", None, None, ["email"]),
         (5, "create", None, "bad", None, None, ["email"])],
        "change_id long, op string, account_id long, email string, is_active boolean, is_admin boolean, set_fields array<string>",
    )
    outcomes, snapshot = ac.apply_changes(changes, accounts)
    got = {r["change_id"]: r["outcome"] for r in outcomes.collect()}
    assert got == {1: "deleted", 2: "inserted", 3: "updated", 4: "not_found", 5: "invalid_email"}
    final = sorted(map(tuple, snapshot.collect()))
    assert final == [(1, "a@x.org", True, False), (3, "c@x.org", True, True)]
