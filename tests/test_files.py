from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F

from vitrine.operators import replies as rp
from vitrine.operators import requests as rq
from vitrine.sources import files


def test_catalogue_csv_round_trip_keeps_quotes_and_newlines(spark, tmp_path):
    # made-up listings for the test, with quotes, commas and a newline inside fields
    pdf = pd.DataFrame({
        "designation": ['Lot "2" de, 3', "Simple"],
        "description": ["ligne 1\nligne 2", None],
        "productid": [3000000001, 42],
        "imageid": [1, 2],
    }, index=[10, 11])
    path = tmp_path / "X.csv"
    pdf.to_csv(path)
    got = files.read_catalogue_csv(spark, str(path)).orderBy("row_id").collect()
    assert [r["row_id"] for r in got] == [10, 11]
    assert got[0]["designation"] == 'Lot "2" de, 3' and got[0]["description"] == "ligne 1\nligne 2"
    assert got[0]["productid"] == 3000000001 and got[1]["description"] is None


def test_wide_scores_and_reply_bodies(spark):
    cats = [(0, 10, "a"), (1, 1140, "b"), (2, 40, "c")]
    df = spark.createDataFrame([("p1", [0.2, 0.325, 0.475])], "product_id string, probability array<double>")
    wide = rp.wide_scores(df, "product_id", cats)
    assert wide.columns == ["product_id", "10", "1140", "40"]
    row = wide.first()
    assert (row["10"], row["1140"], row["40"]) == (20.0, 32.5, 47.5)
    body = json.loads(rp.reply_bodies(wide, "product_id", "product_id", cats).first()["body"])
    assert body["predictions"][0]["product_id"] == "p1" and body["predictions"][0]["40"] == "47.5"


def test_lookup_by_email(spark):
    # made-up accounts for the test
    accounts = spark.createDataFrame([(1, "a@x.org", True, False)], "id long, email string, is_active boolean, is_admin boolean")
    emails = spark.createDataFrame([("a@x.org",), ("b@x.org",)], "email string")
    got = {r["email"]: r["found"] for r in rq.lookup_by_email(emails, accounts).collect()}
    assert got == {"a@x.org": True, "b@x.org": False}


def test_image_folder_sources(spark, tmp_path):
    folder = tmp_path / "images"
    (folder / "sub").mkdir(parents=True)
    # made-up files for the test: neither holds a decodable image
    (folder / "a.jpg").write_bytes(b"not an image")
    (folder / "sub" / "b.jpg").write_bytes(b"also not an image")
    listed = {r["path"].rsplit("/", 1)[-1]: r["length"] for r in files.list_image_files(spark, str(folder)).collect()}
    assert listed == {"a.jpg": 12, "b.jpg": 17}
    decoded = files.read_image_folder(spark, str(folder)).collect()
    assert len(decoded) == 2 and all(r["image"]["nChannels"] == -1 for r in decoded)


def test_text_featurizer_pipeline(spark, tables_dir):
    from pyspark.ml import Pipeline

    from vitrine.operators.pipeline import TextFeaturizer
    from vitrine.sources.tables import Tables

    listings = Tables(spark, tables_dir).catalogue.dropDuplicates(["row_id"]).limit(200)
    model = Pipeline(stages=[TextFeaturizer("row_id")]).fit(listings)
    out = model.transform(listings)
    assert out.count() == 200 and {"indices", "values"} <= set(out.columns)


def test_reply_json_round_trip(spark, tables_dir):
    from vitrine.sources.tables import Tables

    t = Tables(spark, tables_dir)
    cats = rp.category_list(t.category_codes)
    usable, _ = rp.parse_replies(t.model_replies)
    wide = rp.wide_percentages(usable, cats).where("position = 1").drop("position")
    bodies = rp.reply_bodies(wide, "reply_id", "product_id", cats).join(
        usable.select("reply_id", "request_id", "model_version", "replied_at"), "reply_id"
    ).select("reply_id", "request_id", "model_version", "replied_at", F.lit(200).alias("status"), "body")
    again, rejected = rp.parse_replies(bodies)
    assert rejected.count() == 0
    back = rp.wide_percentages(again, cats).drop("position")
    assert back.exceptAll(wide).count() == 0 and wide.exceptAll(back).count() == 0
