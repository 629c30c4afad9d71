from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from vitrine.functions.html import strip_html_text
from vitrine.functions.stem import stem_word
from vitrine.functions.text import remove_numbers, tokenize
from vitrine.operators import ranking
from vitrine.operators import text as tx
from vitrine.plans import dataset as D
from vitrine.plans import text as X


@pytest.mark.parametrize("name", ["tokenize_text", "fit_vocabulary_idf", "tfidf_vectors", "duplicate_listings",
                                  "category_top_terms"])
def test_matches_sql(spark, tables_dir, duckdb_con, name):
    assert_same_rows(getattr(X, name)(spark, tables_dir), duckdb_con, getattr(X, name.upper() + "_SQL"))


def test_combined_text_sql(spark, tables_dir, duckdb_con):
    assert_same_rows(D.combined_text(spark, tables_dir), duckdb_con, D.COMBINED_TEXT_SQL)


def test_strip_html_golden():
    assert strip_html_text("<p>a&amp;b</p><!-- x --><b>c</b>") == "a&b c"
    assert strip_html_text("  plain  ") == "plain"
    assert strip_html_text("<script>var t = '</p>';</script>x") == "var t = '</p>'; x"
    assert strip_html_text("a&nbsp;b") == "a b"
    assert strip_html_text(None) is None


def test_plain_tags_end_text_nodes_as_in_the_parser():
    assert strip_html_text("<p>a &eacute;</p><br />b<br/> c <li>1 &lt; 2</li>") == "a é b  c  1 < 2"
    assert strip_html_text("<p>a</p><p class='x'>b</p> <!-- <p> -->c") == "a b   c"
    assert strip_html_text("a < b</p>c") == "a < b c"


def test_texts_are_parsed_once_for_their_terms(spark):
    rows = spark.createDataFrame([(1, "<p>un</p>", "deux")], "row_id long, designation string, description string")
    counts = tx.token_counts(tx.document_tokens(X.cleaned_documents(rows), "row_id"), "row_id")
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


@pytest.mark.parametrize("sent_bytes", [16 << 20, 0])
def test_features_follow_from_each_row_alone(spark, monkeypatch, sent_bytes):
    monkeypatch.setattr(ranking, "SENT_BYTES", sent_bytes)
    # made-up texts for the test; keys may repeat or be missing
    texts = [(1, "chevaux cheval jouer"), (2, "rare jouer jouer"), (2, ""), (None, "cheval inconnu"), (3, None)]
    docs = tx.with_stem_counts(spark.createDataFrame(texts, "id long, text string"))
    vocabulary = spark.createDataFrame([("cheval", 0, 1.5), ("jou", 1, 1.0), ("rar", 2, 2.0)], "term string, term_index int, idf double")
    features = tx.with_features(docs, vocabulary)
    if sent_bytes:
        assert "Exchange" not in features._jdf.queryExecution().executedPlan().toString()
    found = sorted((r.id or 0, r.indices, [round(v, 6) for v in r["values"]]) for r in features.collect())
    assert found == [(0, [0], [1.0]), (1, [0, 1], [0.948683, 0.316228]), (2, [], []), (2, [1, 2], [0.707107, 0.707107]), (3, [], [])]


def test_remove_numbers_and_tokens(spark):
    df = spark.createDataFrame([("Tome 1 - PS4 x2y",), ("L'été à Noël",), ("a 12 b",)], "t string")
    got = df.select(remove_numbers(F.col("t")).alias("r"), tokenize(F.col("t")).alias("k")).collect()
    assert got[0]["r"] == "Tome - PS x y"
    assert got[1]["k"] == ["été", "noël"]
    assert got[2]["r"] == "a b"


def test_tfidf_golden_case(spark):
    docs = spark.createDataFrame([(1, "aa bb bb"), (2, "bb cc"), (3, "bb")], "row_id long, text string")
    counts = tx.token_counts(tx.document_tokens(docs, "row_id"), "row_id")
    vocab = {r["term"]: (r["term_index"], r["idf"]) for r in tx.fit_vocabulary(counts, 3).collect()}
    assert vocab["aa"][0] == 0 and vocab["bb"][0] == 1 and vocab["cc"][0] == 2
    assert math.isclose(vocab["aa"][1], 1.693147, abs_tol=1e-6) and math.isclose(vocab["bb"][1], 1.0)
    weights = {(r["row_id"], r["term_index"]): r["weight"]
               for r in tx.tfidf(counts, tx.fit_vocabulary(counts, 3), "row_id").collect()}
    assert math.isclose(weights[(1, 0)], 0.646129, abs_tol=1e-6)
    assert math.isclose(weights[(1, 1)], 0.763228, abs_tol=1e-6)
    assert math.isclose(weights[(3, 1)], 1.0)


def test_stemmer_examples():
    examples = {
        "continuation": "continu", "continuellement": "continuel", "chevaux": "cheval",
        "majestueusement": "majestu", "abandonnait": "abandon", "accompagnement": "accompagn",
        "parisienne": "parisien", "jouer": "jou", "yeux": "yeux",
    }
    assert {w: stem_word(w) for w in examples} == examples


def test_vocabulary_round_trip_is_exact(spark, tables_dir):
    a = sorted(map(tuple, X.vocabulary_round_trip(spark, tables_dir).collect()))
    b = sorted(map(tuple, X.fit_vocabulary_idf(spark, tables_dir).collect()))
    assert a == b


def test_vocabulary_estimate_within_5_percent(spark, tables_dir, duckdb_con):
    got = X.vocabulary_size_estimate(spark, tables_dir).first()
    exact = len({t for r in X.tokenize_text(spark, tables_dir).collect() for t in r["tokens"]})
    assert abs(got["distinct_tokens"] - exact) / exact < 0.05


def test_term_counts_sum_to_token_count(spark, tables_dir):
    tc = X.term_counts(spark, tables_dir).groupBy("row_id").agg(F.sum("n").alias("n"))
    tok = X.tokenize_text(spark, tables_dir).select("row_id", F.size("tokens").alias("m")).where("m > 0")
    assert tc.join(tok, "row_id", "full").where("n is null or m is null or n != m").count() == 0


def test_text_features_fit_on_train_only(spark, tables_dir):
    feats = X.text_features(spark, tables_dir)
    rows = feats.collect()
    assert len(rows) == D.create_split_dataset(spark, tables_dir).count()
    for r in rows[:200]:
        assert r["indices"] == sorted(r["indices"])
        if r["values"]:
            assert math.isclose(sum(v * v for v in r["values"]), 1.0, abs_tol=1e-9)


def test_lookup_join_matches_plain_join(spark):
    from vitrine.operators.ranking import lookup_join

    # made-up rows for the test: key 1 is hot
    big = spark.createDataFrame([(i, 1 if i % 3 else i) for i in range(300)], "id long, k long")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(0, 300, 3)] + [(1, "hot")], "k long, v string")
    want = sorted(map(tuple, big.join(small, "k").collect()))
    assert sorted(map(tuple, lookup_join(big, small, "k").collect())) == want
