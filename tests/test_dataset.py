from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from vitrine.operators.sampling import SingleRowClassError, split_quotas, split_sizes
from vitrine.plans import dataset as D


@pytest.mark.parametrize(
    "name",
    [
        "align_features_labels", "encode_categories", "image_file_names", "parse_image_paths",
        "attach_images", "pending_images", "label_distribution", "dataset_audit",
        "split_class_counts", "combined_text", "image_coverage_by_category",
    ],
)
def test_matches_sql(spark, tables_dir, duckdb_con, name):
    df = getattr(D, name)(spark, tables_dir)
    assert_same_rows(df, duckdb_con, getattr(D, name.upper() + "_SQL"))


def test_quota_golden_case():
    q = split_quotas({1: 50, 2: 30, 3: 20}, 0.8, 0.2)
    assert q == {1: (40, 10), 2: (24, 6), 3: (16, 4)}


def test_quotas_sum_and_bounds():
    counts = {10: 7, 40: 3, 50: 11, 60: 2, 1140: 5}
    q = split_quotas(counts, 0.8, 0.2)
    n_train, n_test = split_sizes(sum(counts.values()), 0.8, 0.2)
    assert sum(t for t, _ in q.values()) == n_train
    assert sum(t for _, t in q.values()) == n_test
    assert all(t + s <= counts[k] for k, (t, s) in q.items())


def test_exact_decimal_sizes():
    # 0.2 * 15 is 3.0000000000000004 in binary floating point
    assert split_sizes(15, 0.8, 0.2) == (12, 3)


def test_single_row_class_fails():
    with pytest.raises(SingleRowClassError, match="40"):
        split_quotas({10: 5, 40: 1})


def test_split_is_exact_repeatable_and_disjoint(spark, tables_dir, duckdb_con):
    a = D.create_split_dataset(spark, tables_dir)
    b = D.create_split_dataset(spark, tables_dir, output_path=None)
    got = {(r["prdtypecode"], r["split"]): r["n"] for r in a.groupBy("prdtypecode", "split").agg(F.count("*").alias("n")).collect()}
    want = {(r["category_id"], r["split"]): r["row_count"] for r in D.split_class_counts(spark, tables_dir).collect()}
    assert got == want
    assert a.select("row_id").distinct().count() == a.count()
    assert sorted(map(tuple, a.select("row_id", "split").collect())) == sorted(map(tuple, b.select("row_id", "split").collect()))


def test_split_profile_is_order_free(spark, tables_dir):
    p = {r["split"]: (r["row_count"], r["fingerprint"]) for r in D.split_profile(spark, tables_dir).collect()}
    q = {r["split"]: (r["row_count"], r["fingerprint"]) for r in D.split_profile(spark, tables_dir).collect()}
    assert p == q and set(p) == {"train", "test"}


def test_smoothed_targets_laws(spark, tables_dir):
    rows = D.smoothed_targets(spark, tables_dir).limit(50).collect()
    for r in rows:
        assert abs(sum(r["target"]) - 1) < 1e-9
        assert r["target"].index(max(r["target"])) == r["category_index"]
