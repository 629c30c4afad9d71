"""Model jobs: training the text, image and fusion classifiers, bundles,
scoring requests by route, and evaluation.

Trained models are published per dataset in a registry folder under the work
folder, so scoring jobs load a trained bundle instead of retraining.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import network as nn
from vitrine.operators import catalogue as cat
from vitrine.operators import evaluation as ev
from vitrine.operators import images as im
from vitrine.operators import replies as rp
from vitrine.operators import requests as rq
from vitrine.operators import training as tr
from vitrine.operators.batch_model import apply_batch_model as batch_model_column
from vitrine.operators.batch_model import network_predictor
from vitrine.operators.ranking import lookup_join
from vitrine.operators.text import with_features
from vitrine.plans.dataset import create_split_dataset
from vitrine.plans.text import cleaned_terms, train_vocabulary, transform_text_features
from vitrine.session import cut_lineage, new_output_path, work_dir, written
from vitrine.sources.tables import Tables
from vitrine.sources.vocabulary import read_vocabulary_table, write_vocabulary_table

log = logging.getLogger(__name__)

HIDDEN_UNITS = 128
FUSION_HIDDEN = (512, 128)
IMAGE_SIZE = 224
#: Models are fitted on so many training rows at most; every row is scored.
FIT_ROWS = 200_000
#: Inputs of the text model. All terms count: those of a larger vocabulary share inputs.
TEXT_INPUTS = 50_000
MODELS = ("text", "image", "fusion")
#: Parts of the labelled listings that are judged in turn by a model of the others.
FOLDS = 3


def text_spec(vocabulary_size: int, classes: int) -> nn.NetSpec:
    """TF-IDF input, 128 ReLU units, dropout 0.2, softmax; Adam at 0.001."""
    return nn.NetSpec(min(vocabulary_size, TEXT_INPUTS), (HIDDEN_UNITS,), classes, sparse_input=True, dropout=0.2,
                      optimizer="adam", learning_rate=0.001)


def image_spec(features: int, classes: int) -> nn.NetSpec:
    """Frozen image features, dropout 0.2, softmax; SGD at 0.005 with momentum 0.9."""
    return nn.NetSpec(features, (), classes, input_dropout=0.2, dropout=0.0, optimizer="sgd",
                      learning_rate=0.005, momentum=0.9)


def fusion_spec(features: int, classes: int) -> nn.NetSpec:
    """512 then 128 ReLU units with dropout 0.2 after each, softmax; SGD at 0.005, momentum 0.9."""
    return nn.NetSpec(features, FUSION_HIDDEN, classes, dropout=0.2, optimizer="sgd",
                      learning_rate=0.005, momentum=0.9)


def registry_dir(spark: SparkSession, tables_dir: str) -> str:
    """The model registry folder of one dataset."""
    address = tables_dir.rstrip("/") if ":" in tables_dir else os.path.abspath(tables_dir)
    return f"{work_dir(spark)}/models/{hashlib.sha1(address.encode()).hexdigest()[:16]}"


def _note(spark: SparkSession, tables_dir: str, name: str, run: str, text_run: str | None = None) -> None:
    """Point ``name`` in the registry to a run folder; one small write, so a reader never meets half a model."""
    spark.createDataFrame([(run, text_run)], "run string, text_run string").coalesce(1).write.mode("overwrite").parquet(
        f"{registry_dir(spark, tables_dir)}/{name}")


def _noted(spark: SparkSession, tables_dir: str, name: str) -> Row | None:
    path = f"{registry_dir(spark, tables_dir)}/{name}"
    return spark.read.parquet(path).first() if written(spark, path) else None


def begin_run(spark: SparkSession, tables_dir: str, name: str, spec: nn.NetSpec) -> str:
    """The run folder for a training job: that of a job that stopped before it was published, else a new one.

    Its checkpoints only serve a network of the same shape.
    """
    started, published = _noted(spark, tables_dir, f"{name}-started"), _noted(spark, tables_dir, name)
    if started and (published is None or published.run != started.run):
        if written(spark, f"{started.run}/spec") and _load_spec(spark, f"{started.run}/spec") == spec:
            return started.run
    run = new_output_path(spark, f"{name}-run")
    _save_spec(spark, spec, f"{run}/spec")
    _note(spark, tables_dir, f"{name}-started", run)
    return run


def _save_spec(spark: SparkSession, spec: nn.NetSpec, path: str) -> None:
    spark.createDataFrame([(json.dumps(tr.spec_to_row(spec)),)], "spec string").write.mode("overwrite").parquet(path)


def _load_spec(spark: SparkSession, path: str) -> nn.NetSpec:
    return tr.spec_from_row(json.loads(spark.read.parquet(path).first()["spec"]))


def _labelled(split_rows: DataFrame, category_codes: DataFrame) -> DataFrame:
    cats = cat.categories_dim(category_codes).select(F.col("category_id").alias("prdtypecode"), F.col("category_index").alias("label"))
    return split_rows.join(cats, "prdtypecode")


def _decode(pred: DataFrame, category_codes: DataFrame, key: str) -> DataFrame:
    ids = cat.categories_dim(category_codes).select("category_index", "category_id")
    return pred.join(ids, "category_index").select(key, "category_id", "probability")


# ----------------------------------------------------------------------------- text model


def _fit_rows(split_rows: DataFrame) -> DataFrame:
    """The split table with a bounded number of training rows."""
    return tr.bounded_training_rows(split_rows.where("split = 'train'"), "row_id", FIT_ROWS).unionByName(
        split_rows.where("split != 'train'"))


def _train(spark: SparkSession, tables_dir: str, name: str, labelled: DataFrame, spec: nn.NetSpec,
           vocabulary: DataFrame | None = None, text_run: str | None = None, publish: bool = True,
           max_epochs_this_call: int | None = None) -> dict:
    """Train on the labelled features (row_id, label, split, ...), store the model in its run folder and publish it."""
    run = begin_run(spark, tables_dir, name, spec)
    if vocabulary is not None:
        write_vocabulary_table(vocabulary, f"{run}/vocabulary")
    test = labelled.where(F.col("split") == "test")
    table = tr.training_table(labelled.where(F.col("split") == "train"), test, "row_id", spec)
    result = tr.fit(table, spec, run, name, max_epochs_this_call=max_epochs_this_call)
    tr.save_params(spark, result.state, spec, f"{run}/model")
    if publish:
        _note(spark, tables_dir, name, run, text_run)
    return {"run": run, "spec": spec, "state": result.state, "test": test, "result": result}


def _published(spark: SparkSession, run: str) -> tuple[nn.NetSpec, np.ndarray]:
    spec = _load_spec(spark, f"{run}/spec")
    return spec, tr.load_params(spark, f"{run}/model", spec)


def train_text_model(spark: SparkSession, tables_dir: str, **options) -> dict:
    """Fit TF-IDF on the train split, train the text classifier, publish it."""
    t = Tables(spark, tables_dir)
    split_rows = _labelled(create_split_dataset(spark, tables_dir), t.category_codes)
    documents = cleaned_terms(split_rows.select("row_id", "label", "split", "designation", "description"))
    vocab = train_vocabulary(documents)  # terms are counted on the whole train split
    labelled = cut_lineage(with_features(_fit_rows(documents), vocab))
    spec = text_spec(vocab.count(), t.category_codes.count())
    return _train(spark, tables_dir, "text", labelled, spec, vocab, **options)


def text_run(spark: SparkSession, tables_dir: str) -> str:
    """Run folder of the dataset's published text model (trained now if there is none)."""
    found = _noted(spark, tables_dir, "text")
    return found.run if found else train_text_model(spark, tables_dir)["run"]


def text_model(spark: SparkSession, tables_dir: str) -> tuple[nn.NetSpec, np.ndarray, DataFrame]:
    run = text_run(spark, tables_dir)
    return *_published(spark, run), read_vocabulary_table(spark, f"{run}/vocabulary")


def train_text_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the text classifier with early stopping and return test-split predictions."""
    t = Tables(spark, tables_dir)
    out = train_text_model(spark, tables_dir)
    pred = tr.predict(out["test"], out["spec"], out["state"], "row_id")
    return _decode(pred, t.category_codes, "row_id")


# ----------------------------------------------------------------------------- image model


def usable_images(rows: DataFrame, images: DataFrame, key: str = "row_id") -> DataFrame:
    """``key, path, image`` for rows whose original .jpg file is decodable with three channels."""
    expected = F.concat(F.lit(cat.DEFAULT_IMAGE_DIR), cat.image_name(F.col("imageid"), F.col("productid")))
    files = images.where(F.col("image.nChannels") == 3).select("path", "image")
    return rows.select(key, expected.alias("path")).join(files, "path")


def image_features(wanted: DataFrame, key: str, feature_table: DataFrame) -> DataFrame:
    """``key, features`` for rows of ``key, path``, looked up in a table of ``path, embedding``."""
    return lookup_join(wanted.select(key, "path"), feature_table, "path").select(key, F.col("embedding").alias("features"))


def embed_requested(wanted: DataFrame, images: DataFrame) -> DataFrame:
    """``path, embedding`` of the distinct paths of ``wanted``: each image is embedded once, however often it is asked for."""
    return im.embed_images(images.join(wanted.select("path").distinct(), "path", "left_semi"), size=IMAGE_SIZE)


def image_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of every decodable image of a dataset (``path, embedding``), kept in its registry folder.

    Images that came since the last call are embedded now and added.
    """
    folder, schema = f"{registry_dir(spark, tables_dir)}/image_features", "path string, embedding array<float>, part string"
    images = Tables(spark, tables_dir).product_images
    if written(spark, f"{folder}/part=first"):
        known = spark.read.schema(schema).parquet(folder).select("path")
        fresh = cut_lineage(images.where("image.height > 0").select("path").join(known, "path", "left_anti"))
        if not fresh.isEmpty():
            embed_requested(fresh, images).write.parquet(f"{folder}/part={uuid.uuid4().hex}")
    else:
        im.embed_images(images, size=IMAGE_SIZE).write.mode("overwrite").parquet(f"{folder}/part=first")
    return spark.read.schema(schema).parquet(folder).drop("part")


def train_image_model(spark: SparkSession, tables_dir: str, **options) -> dict:
    t = Tables(spark, tables_dir)
    split_rows = _fit_rows(_labelled(create_split_dataset(spark, tables_dir), t.category_codes))
    feats = image_features(usable_images(split_rows, t.product_images), "row_id", image_feature_table(spark, tables_dir))
    labelled = cut_lineage(feats.join(split_rows.select("row_id", "label", "split"), "row_id"))
    spec = image_spec(len(labelled.first()["features"]), t.category_codes.count())
    return _train(spark, tables_dir, "image", labelled, spec, **options)


def image_model(spark: SparkSession, tables_dir: str) -> tuple[nn.NetSpec, np.ndarray]:
    found = _noted(spark, tables_dir, "image")
    return _published(spark, found.run if found else train_image_model(spark, tables_dir)["run"])


def train_image_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the image classifier on image features; test-split predictions."""
    t = Tables(spark, tables_dir)
    out = train_image_model(spark, tables_dir)
    pred = tr.predict(out["test"], out["spec"], out["state"], "row_id")
    return _decode(pred, t.category_codes, "row_id")


# ----------------------------------------------------------------------------- fusion model


def text_hidden(rows: DataFrame, key: str, spec: nn.NetSpec, state: np.ndarray, vocab: DataFrame) -> DataFrame:
    """``key, hidden``: the text model's hidden layer for rows with designation and description."""
    feats = transform_text_features(rows.select(key, "designation", "description"), vocab, key)
    return tr.predict(feats, spec, state, key, hidden_layer=0).select(key, "hidden")


def fused(text_h: DataFrame, image_f: DataFrame, key: str) -> DataFrame:
    """``key, features``: text hidden units followed by image features."""
    return text_h.join(image_f, key).select(
        key, F.concat(F.col("hidden"), F.col("features")).alias("features")
    )


def train_fusion_model(spark: SparkSession, tables_dir: str, **options) -> dict:
    t = Tables(spark, tables_dir)
    based_on = text_run(spark, tables_dir)
    tspec, tstate, vocab = text_model(spark, tables_dir)
    split_rows = _fit_rows(_labelled(create_split_dataset(spark, tables_dir), t.category_codes))
    usable = usable_images(split_rows, t.product_images)
    img_f = image_features(usable, "row_id", image_feature_table(spark, tables_dir))
    txt_h = text_hidden(split_rows.join(usable.select("row_id"), "row_id"), "row_id", tspec, tstate, vocab)
    labelled = cut_lineage(fused(txt_h, img_f, "row_id").join(split_rows.select("row_id", "label", "split"), "row_id"))
    spec = fusion_spec(len(labelled.first()["features"]), t.category_codes.count())
    return _train(spark, tables_dir, "fusion", labelled, spec, text_run=based_on, **options)


def fusion_model(spark: SparkSession, tables_dir: str) -> tuple[nn.NetSpec, np.ndarray]:
    """The published fusion model; trained now if there is none for the hidden layer of the current text model."""
    found = _noted(spark, tables_dir, "fusion")
    current = found and found.text_run == text_run(spark, tables_dir)
    return _published(spark, found.run if current else train_fusion_model(spark, tables_dir)["run"])


def train_fusion_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the fusion classifier on text hidden units and image features; test-split predictions.

    The three models and the vocabulary are saved together as a bundle in the run folder.
    """
    t = Tables(spark, tables_dir)
    out = train_fusion_model(spark, tables_dir)
    save_bundle(spark, tables_dir, f"{out['run']}/bundle")
    pred = tr.predict(out["test"], out["spec"], out["state"], "row_id")
    return _decode(pred, t.category_codes, "row_id")


# ----------------------------------------------------------------------------- evaluation and features


def evaluate_classifier(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Classification report of the text classifier on the test split; the report
    and the normalised confusion matrix are written beside each other."""
    spec, state, vocab = text_model(spark, tables_dir)
    split_rows = create_split_dataset(spark, tables_dir)
    test = split_rows.where(F.col("split") == "test")
    feats = transform_text_features(test.select("row_id", "designation", "description"), vocab, "row_id")
    pred = _decode(tr.predict(feats, spec, state, "row_id"), Tables(spark, tables_dir).category_codes, "row_id")
    truth = test.select("row_id", F.col("prdtypecode").alias("real"))
    pairs = pred.select("row_id", F.col("category_id").alias("pred")).join(truth, "row_id")
    pairs = cut_lineage(pairs)
    report = ev.classification_report(pairs, [], "real", "pred").orderBy("_order").drop("_order")
    path = output_path or new_output_path(spark, "evaluation")
    report.write.mode("overwrite").parquet(f"{path}/report")
    ev.confusion_matrix(pairs, [], "real", "pred").write.mode("overwrite").parquet(f"{path}/confusion_matrix")
    return spark.read.parquet(f"{path}/report").select("label", "precision", "recall", "f1", "support")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the three published models per category, on the test listings that all of them can judge."""
    t = Tables(spark, tables_dir)
    bundle = current_bundle(spark, tables_dir)
    test = _labelled(create_split_dataset(spark, tables_dir), t.category_codes).where("split = 'test'")
    rows = cut_lineage(test.join(usable_images(test, t.product_images).select("row_id", "path"), "row_id"))
    right = rows.select("row_id", "prdtypecode", "label")
    for name, scores in listing_scores(spark, tables_dir, rows, bundle).items():
        right = right.join(scores.select("row_id", F.col("category_index").alias(name)), "row_id")
    names = ("text", "image", "fusion")
    counted = right.select(
        F.explode(F.array(F.col("prdtypecode").cast("string"), F.lit("all"))).alias("label"),
        *[(F.col(n) == right["label"]).cast("double").alias(n) for n in names])
    report = counted.groupBy("label").agg(
        F.count(F.lit(1)).alias("listings"), *[F.avg(n).alias(f"{n}_accuracy") for n in names])
    best = F.greatest(*[F.col(f"{n}_accuracy") for n in names])
    return report.withColumn("best_model", F.coalesce(*[F.when(F.col(f"{n}_accuracy") == best, n) for n in names]))


def listing_scores(spark: SparkSession, tables_dir: str, rows: DataFrame, bundle: Bundle) -> dict[str, DataFrame]:
    """Scores of listings (row_id, designation, description, path) by each of the three models that their columns allow."""
    (tspec, tstate), (ispec, istate), (fspec, fstate) = (bundle.models[n] for n in ("text", "image", "fusion"))
    texts = cut_lineage(transform_text_features(rows.select("row_id", "designation", "description"), bundle.vocabulary))
    images = cut_lineage(image_features(rows.where("path is not null"), "row_id", image_feature_table(spark, tables_dir)))
    hidden = tr.predict(texts, tspec, tstate, "row_id", hidden_layer=0).select("row_id", "hidden")
    return {
        "text": tr.predict(texts, tspec, tstate, "row_id"),
        "image": tr.predict(images, ispec, istate, "row_id"),
        "fusion": tr.predict(fused(hidden, images, "row_id"), fspec, fstate, "row_id"),
    }


def categorise_unlabelled_listings(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Give every listing without a usable label the most probable category, by the model that its text and image allow."""
    t = Tables(spark, tables_dir)
    bundle = current_bundle(spark, tables_dir)
    eligible = cat.eligible_listings(t.catalogue, t.product_labels, t.category_codes).select("row_id")
    open_rows = cat.distinct_listings(t.catalogue).join(eligible, "row_id", "left_anti")
    rows = cut_lineage(open_rows.join(usable_images(open_rows, t.product_images).select("row_id", "path"), "row_id", "left"))
    routed = rows.select("row_id", rq.route(F.col("designation"), F.col("description"), F.col("path")).alias("route"))
    scored = [s.select("row_id", "category_index", F.array_max("probability").alias("_p"), F.lit(name).alias("route"))
              for name, s in listing_scores(spark, tables_dir, rows, bundle).items()]
    ids = cat.categories_dim(bundle.categories).select("category_index", "category_id")
    best = scored[0].unionByName(scored[1]).unionByName(scored[2]).join(ids, "category_index")
    found = routed.join(best, ["row_id", "route"], "left").select(
        "row_id", "route", "category_id", (F.rint(F.col("_p") * 10000) / 100).alias("percent"))
    path = output_path or new_output_path(spark, "categorised-listings")
    found.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _most_probable(scores: DataFrame, category_codes: DataFrame, name: str) -> DataFrame:
    """``row_id``, the most probable category and its percentage, as columns that begin with ``name``."""
    return _decode(scores, category_codes, "row_id").select(
        "row_id", F.col("category_id").alias(f"{name}_category_id"), _percent(F.array_max("probability")).alias(f"{name}_percent"))


def _percent(probability: Column) -> Column:
    return F.rint(probability * 10000) / 100


def image_text_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with text and image that the published text and image models put into different categories."""
    t = Tables(spark, tables_dir)
    bundle = current_bundle(spark, tables_dir, ("text", "image"))
    described = cat.distinct_listings(t.catalogue).where("coalesce(designation, '') != '' or coalesce(description, '') != ''")
    rows = cut_lineage(described.join(usable_images(described, t.product_images).select("row_id", "path"), "row_id"))
    texts = transform_text_features(rows.select("row_id", "designation", "description"), bundle.vocabulary)
    images = image_features(rows, "row_id", image_feature_table(spark, tables_dir))
    by_text = _most_probable(tr.predict(texts, *bundle.models["text"], "row_id"), t.category_codes, "text")
    by_image = _most_probable(tr.predict(images, *bundle.models["image"], "row_id"), t.category_codes, "image")
    labels = cat.eligible_listings(t.catalogue, t.product_labels, t.category_codes).select("row_id", F.col("prdtypecode").alias("category_id"))
    return by_text.join(by_image, "row_id").where("text_category_id != image_category_id").join(labels, "row_id", "left").select(
        "row_id", "category_id", "text_category_id", "text_percent", "image_category_id", "image_percent")


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled listings whose text speaks for another category, judged by models that have not seen them.

    The listings are dealt into parts. For each part, vocabulary, network and the epoch to stop at come from the others.
    """
    t = Tables(spark, tables_dir)
    eligible = cat.eligible_listings(t.catalogue, t.product_labels, t.category_codes)
    rows = cut_lineage(_labelled(eligible, t.category_codes).select("row_id", "designation", "description", "prdtypecode", "label"))
    documents, classes = cleaned_terms(rows.select("row_id", "label", "designation", "description")), t.category_codes.count()
    part = F.pmod(F.xxhash64("row_id"), F.lit(FOLDS))
    validates = F.pmod(F.xxhash64("row_id", F.lit(1)), F.lit(5)) == 0

    def judge(fold: int) -> DataFrame:
        role = F.when(part == fold, "judged").when(validates, "test").otherwise("train")
        dealt = documents.withColumn("split", role)
        vocabulary = train_vocabulary(dealt)
        features = cut_lineage(with_features(_fit_rows(dealt), vocabulary))
        spec = text_spec(vocabulary.count(), classes)
        of = {name: features.where(F.col("split") == name) for name in ("train", "test", "judged")}
        run = new_output_path(spark, "label-check")  # never resumed, since an earlier run may have learned from these rows
        result = tr.fit(tr.training_table(of["train"], of["test"], "row_id", spec), spec, run, "label-check")
        return tr.predict(of["judged"], spec, result.state, "row_id")

    # An epoch is a short job of few tasks, so the networks are trained side by side.
    with ThreadPoolExecutor(FOLDS) as pool:
        scores = list(pool.map(inheritable_thread_target(spark)(judge), range(FOLDS)))
    judged = reduce(DataFrame.unionByName, scores).join(rows.select("row_id", "prdtypecode", "label"), "row_id")
    found = judged.where("category_index != label")
    ids = cat.categories_dim(t.category_codes).select("category_index", F.col("category_id").alias("suggested_id"))
    return found.join(ids, "category_index").select(
        "row_id", F.col("prdtypecode").alias("category_id"), "suggested_id",
        _percent(F.array_max("probability")).alias("suggested_percent"),
        _percent(F.col("probability")[F.col("label")]).alias("label_percent"))


def hidden_layer_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text model's 128 hidden units for every distinct listing."""
    spec, state, vocab = text_model(spark, tables_dir)
    listings = cat.distinct_listings(Tables(spark, tables_dir).catalogue)
    return text_hidden(listings, "row_id", spec, state, vocab).select("row_id", F.col("hidden").alias("embedding"))


def fuse_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's text hidden units followed by its image features (listings with a usable image)."""
    t = Tables(spark, tables_dir)
    spec, state, vocab = text_model(spark, tables_dir)
    listings = cat.distinct_listings(t.catalogue)
    usable = usable_images(listings, t.product_images)
    txt = text_hidden(listings.join(usable.select("row_id"), "row_id"), "row_id", spec, state, vocab)
    return fused(txt, image_features(usable, "row_id", image_feature_table(spark, tables_dir)), "row_id")


def validation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss and accuracy of the published text model on both splits after each epoch of its training."""
    run = text_run(spark, tables_dir)
    return spark.read.schema(tr.HISTORY_SCHEMA).parquet(f"{run}/history")


# ----------------------------------------------------------------------------- bundles


def save_bundle(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the text, image and fusion models with vocabulary, idf and categories as one bundle."""
    bundle = current_bundle(spark, tables_dir)
    for name, (spec, state) in bundle.models.items():
        tr.save_params(spark, state, spec, f"{path}/{name}/model")
        _save_spec(spark, spec, f"{path}/{name}/spec")
    write_vocabulary_table(bundle.vocabulary, f"{path}/vocabulary")
    bundle.categories.write.mode("overwrite").parquet(f"{path}/categories")


@dataclass
class Bundle:
    """Models by name, with categories and the text model's vocabulary."""

    models: dict[str, tuple[nn.NetSpec, np.ndarray]]
    vocabulary: DataFrame | None
    categories: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Bundle:
        return cls({name: _published(spark, f"{path}/{name}") for name in MODELS},
                   read_vocabulary_table(spark, f"{path}/vocabulary"), spark.read.parquet(f"{path}/categories"))

    @property
    def category_list(self) -> list[tuple[int, int, str]]:
        return rp.category_list(self.categories)


def current_bundle(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = MODELS) -> Bundle:
    """The dataset's models as published last, or those named; the vocabulary comes with the text model.

    Models that are not published yet are trained now, the image model beside the text model.
    """
    if "image" in names and _noted(spark, tables_dir, "image") is None:
        image_feature_table(spark, tables_dir)  # stored before two trainings ask for it
    with ThreadPoolExecutor(1) as pool:
        image = pool.submit(inheritable_thread_target(spark)(image_model), spark, tables_dir) if "image" in names else None
        models, vocabulary = {}, None
        if "text" in names:
            *text, vocabulary = text_model(spark, tables_dir)
            models["text"] = tuple(text)
        if "fusion" in names:
            models["fusion"] = fusion_model(spark, tables_dir)
        if image:
            models["image"] = image.result()
    return Bundle(models, vocabulary, Tables(spark, tables_dir).category_codes)


def save_load_model_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a bundle to a fresh path, load it back and report each component with a checksum."""
    path = new_output_path(spark, "bundle")
    save_bundle(spark, tables_dir, path)
    b = Bundle.load(spark, path)
    rows = [(name, spec.n_params(), int(np.abs(state[: spec.n_params()]).sum() * 1000))
            for name, (spec, state) in b.models.items()]
    rows.append(("vocabulary", b.vocabulary.count(), None))
    rows.append(("categories", b.categories.count(), None))
    return spark.createDataFrame(rows, "component string, size long, checksum long")


# ----------------------------------------------------------------------------- scoring


def accepted_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rq.validate(t.score_requests, t.product_images)


def score_routes(requests_checked: DataFrame, images: DataFrame, bundle: Bundle, names: tuple[str, ...] = MODELS) -> DataFrame:
    """``request_id, category_index, probability`` for accepted requests of the routes named, each by its route's model.

    Text is featurised once for the text and fusion routes, and each image is
    embedded once for the image and fusion routes; both are materialised and
    shared by the models that read them.
    """
    accepted = requests_checked.where(F.col("reject_reason").isNull() & F.col("route").isin(*names))
    inputs = cut_lineage(rq.scoring_input(accepted).join(accepted.select("request_id", "route"), "request_id"))
    routes = inputs.select("request_id", "route")
    scores = []
    if "text" in names or "fusion" in names:
        with_text = inputs.where(F.col("route").isin("text", "fusion"))
        text_feats = cut_lineage(transform_text_features(
            with_text.select("request_id", "designation", "description"), bundle.vocabulary, "request_id"
        ).join(routes, "request_id"))
    if "image" in names or "fusion" in names:
        with_image = inputs.where(F.col("route").isin("image", "fusion")).select(
            "request_id", F.col("image_path").alias("path"))
        img_feats = image_features(with_image, "request_id", embed_requested(with_image, images))
        img_feats = cut_lineage(img_feats.join(routes, "request_id"))
    if "text" in names:
        scores.append(tr.predict(text_feats.where(F.col("route") == "text"), *bundle.models["text"], "request_id"))
    if "image" in names:
        scores.append(tr.predict(img_feats.where(F.col("route") == "image"), *bundle.models["image"], "request_id"))
    if "fusion" in names:
        f_txt = tr.predict(text_feats.where(F.col("route") == "fusion"), *bundle.models["text"], "request_id",
                           hidden_layer=0).select("request_id", "hidden")
        f_img = img_feats.where(F.col("route") == "fusion").select("request_id", "features")
        scores.append(tr.predict(fused(f_txt, f_img, "request_id"), *bundle.models["fusion"], "request_id"))
    return reduce(DataFrame.unionByName, scores)


def _route_scores(spark: SparkSession, tables_dir: str, route: str) -> DataFrame:
    """Scores of one route's requests; only the models that it needs are loaded."""
    t = Tables(spark, tables_dir)
    bundle = current_bundle(spark, tables_dir, ("text", "fusion") if route == "fusion" else (route,))
    return _decode(score_routes(accepted_requests(spark, tables_dir), t.product_images, bundle, (route,)), bundle.categories, "request_id")


def score_text_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted text-only requests scored by the text model."""
    return _route_scores(spark, tables_dir, "text")


def score_images_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted image-only requests scored by the image model."""
    return _route_scores(spark, tables_dir, "image")


def score_fusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests with text and image scored by the fusion model."""
    return _route_scores(spark, tables_dir, "fusion")


RESULT_COLUMNS = ["request_id", "product_id", "route", "reject_reason", "rank", "category_id", "percent"]


def ranked_results(checked: DataFrame, scores: DataFrame, categories: list[tuple[int, int, str]]) -> DataFrame:
    """One row per rejected request, and ranks 1..limit per accepted request.

    Percentages are probabilities times 100 rounded half to even to two
    decimals; ties keep class-index order. Ranking happens inside each row.
    """
    percents = F.transform(F.col("probability"), lambda p: F.rint(p * 10000) / 100)
    accepted = checked.where(F.col("reject_reason").isNull()).select("request_id", "product_id", "route", "limit")
    scored = accepted.join(scores.select("request_id", percents.alias("_percents")), "request_id")
    ranked = rp.with_ranked_categories(scored, "_percents", categories, F.col("limit"), "_ranked").select(
        "request_id", "product_id", "route", F.posexplode("_ranked").alias("_pos", "_c"),
    ).select(
        "request_id", "product_id", "route", F.lit(None).cast("string").alias("reject_reason"),
        (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_c.category_id").alias("category_id"),
        F.col("_c.percent").alias("percent"),
    )
    rejected = checked.where(F.col("reject_reason").isNotNull()).select(
        "request_id", "product_id", "route", "reject_reason", F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("int").alias("category_id"), F.lit(None).cast("double").alias("percent"),
    )
    return ranked.unionByName(rejected).select(*RESULT_COLUMNS)


def score_requests(requests: DataFrame, images: DataFrame, bundle: Bundle) -> DataFrame:
    """Validate, route, score and rank a batch of requests."""
    checked = rq.validate(requests, images)
    checked = cut_lineage(checked.select("request_id", "product_id", "designation", "description", "image_path",
                                         "limit", "route", "reject_reason"))
    scores = score_routes(checked, images, bundle)
    return ranked_results(checked, scores, bundle.category_list)


def score_requests_batch(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Whole scoring job: results keyed by request written to a fresh folder and read back."""
    t = Tables(spark, tables_dir)
    bundle = current_bundle(spark, tables_dir)
    results = score_requests(t.score_requests, t.product_images, bundle)
    path = output_path or new_output_path(spark, "scores")
    results.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*RESULT_COLUMNS)


def apply_batch_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every accepted request that has an image with the image classifier, given to the workers
    as a caller's own batch model would be (``predict_batch_udf``)."""
    images = Tables(spark, tables_dir).product_images
    spec, state = image_model(spark, tables_dir)
    checked = accepted_requests(spark, tables_dir).where("reject_reason is null and route in ('image', 'fusion')")
    wanted = cut_lineage(checked.select("request_id", F.col("image_path").alias("path")))
    feats = image_features(wanted, "request_id", embed_requested(wanted, images))
    model = network_predictor(spec, spark.sparkContext.broadcast(state[: spec.n_params()].copy()))
    scored = feats.select("request_id", batch_model_column(model, F.col("features"), spec.input_size).alias("probability"))
    best = F.array_position("probability", F.array_max("probability")) - 1
    return scored.select("request_id", best.cast("int").alias("category_index"), "probability")
