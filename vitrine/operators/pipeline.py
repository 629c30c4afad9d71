"""``pyspark.ml`` stages for the text feature pipeline, so it can sit in a
``Pipeline`` next to other stages: HTML removal, number removal, tokens,
French stems and TF-IDF fitted on the rows given to ``fit``."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame


class TextFeaturizer(Estimator):
    """Fits the stemmed TF-IDF vocabulary on ``designation, description`` rows keyed by ``key``."""

    def __init__(self, key: str = "row_id"):
        super().__init__()
        self.key = key

    def _fit(self, dataset: DataFrame) -> "TextFeaturizerModel":
        from vitrine.plans.text import fit_text_features

        from pyspark.sql import functions as F

        rows = dataset.select(F.col(self.key).alias("row_id"), "designation", "description", F.lit("train").alias("split"))
        _, vocabulary = fit_text_features(rows)
        return TextFeaturizerModel(vocabulary, self.key)


class TextFeaturizerModel(Model):
    """Adds ``indices, values`` (sparse TF-IDF) to rows keyed by ``key``, using a fitted vocabulary."""

    def __init__(self, vocabulary: DataFrame, key: str = "row_id"):
        super().__init__()
        self.vocabulary = vocabulary
        self.key = key

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from vitrine.plans.text import transform_text_features

        feats = transform_text_features(dataset.select(self.key, "designation", "description"), self.vocabulary, self.key)
        return dataset.join(feats, self.key, "left")
