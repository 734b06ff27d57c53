"""The training job and the evaluation queries of the reorder model.

``train_reorder_model`` builds the labelled pairs from the marts, splits
them, fits the feature parameters and the forest on the training rows,
scores both splits, and saves the model bundle with its metadata and the
scored evaluation rows. The evaluation queries read that bundle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow import session
from basketflow.operators import features, marts, model, products, samples
from basketflow.sources import tables


Marts = tuple[DataFrame, DataFrame]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    session.ensure_checkpoint_dir(spark)
    return tables.order_lines(spark, data_dir)


def checkpointed_marts(spark: SparkSession, data_dir: str) -> Marts:
    """The customer and product marts, computed once for all that follows."""
    lines = _lines(spark, data_dir)
    return marts.customer_profiles(lines).checkpoint(), marts.product_stats(lines).checkpoint()


class TrainingData:
    """The marts and samples that training needs, computed once from the facts."""

    def __init__(self, spark: SparkSession, data_dir: str, n: int | None = 3000, seed: int = 42, computed: Marts | None = None):
        self.spark = spark
        self.seed = seed
        self.profiles, self.stats = computed or checkpointed_marts(spark, data_dir)
        self.core = self.profiles.select(
            "user_id", "order_count", "item_count", "avg_basket", "reorder_rate"
        )
        self.sampled = samples.sample_customers(self.profiles, n, seed)

    def positives(self) -> DataFrame:
        return samples.positive_samples(self.sampled, self.profiles, products.resolve_product_names(self.stats))

    def popular_negatives(self) -> DataFrame:
        pool = products.popular_products(self.stats, 200)
        return samples.popular_negatives(self.sampled, self.profiles, pool, self.seed)

    def random_negatives(self, shared: bool = False) -> DataFrame:
        return samples.random_negatives(self.sampled, self.profiles, self.stats, self.seed, shared=shared)

    def training_set(self) -> DataFrame:
        return samples.training_set(
            self.positives(), self.popular_negatives(), self.random_negatives(), self.core, self.stats
        )


def _data(spark, data_dir, n=3000, seed=42) -> TrainingData:
    return TrainingData(spark, data_dir, n, seed)


def sample_customers(spark: SparkSession, data_dir: str, n: int | None = 3000, seed: int = 42) -> DataFrame:
    return _data(spark, data_dir, n, seed).sampled


def positive_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).positives()


def popular_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).popular_negatives()


def random_negatives(spark: SparkSession, data_dir: str, shared: bool = False) -> DataFrame:
    return _data(spark, data_dir).random_negatives(shared)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).training_set()


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.label_balance(training_set(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str, computed: Marts | None = None) -> DataFrame:
    """The training set with ``split``, written once so every later step sees the same rows."""
    pairs_path = session.run_folder(spark, "training-set")
    TrainingData(spark, data_dir, computed=computed).training_set().write.parquet(pairs_path)
    path = session.run_folder(spark, "training-split")
    features.stratified_split(spark.read.parquet(pairs_path)).write.parquet(path)
    return spark.read.parquet(path)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("user_id", "product_id", "source", "label", "split")


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.impute_table(spark, split_rows(spark, data_dir))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(spark, data_dir)
    return features.derive_features(rows, features.fit_feature_params(spark, rows))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(spark, data_dir)
    return features.scaling_table(spark, features.fit_feature_params(spark, rows))


def train_bundle(spark: SparkSession, data_dir: str, model_dir: str | None = None, computed: Marts | None = None) -> dict:
    """Train on the current facts, evaluate, save, and publish the model in the store ``model_dir``.

    Every training gets a folder of its own, so serving goes on with the
    previous model until the new one is complete. Marts of these facts that
    are already ``computed`` are used as they are.
    """
    rows = split_rows(spark, data_dir, computed)
    params = features.fit_feature_params(spark, rows)
    fitted, seconds = model.fit(rows.where(F.col("split") == "train"), params)
    store = model_dir or session.run_folder(spark, "reorder-models")
    folder = f"{store}/model-{uuid.uuid4().hex[:12]}"
    scored_path = f"{folder}/evaluation"
    model.score(fitted, rows).write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    metrics = model.classification_metrics(scored, seconds).first().asDict()
    metrics["auc"] = model.roc_auc(scored.where(F.col("split") == "test")).first()["auc"]
    model.save_model(spark, fitted, params, metrics, folder)
    model.publish_model(spark, store, folder)
    return saved_bundle(spark, store) | {"metrics": metrics}


def saved_bundle(spark: SparkSession, store: str) -> dict:
    """The newest model of a store, with its metadata and scored evaluation rows."""
    folder = model.newest_model(spark, store)
    fitted, meta = model.load_model(spark, folder)
    return {
        "folder": folder, "model": fitted, "meta": meta, "scored": spark.read.parquet(f"{folder}/evaluation"),
        "fit_seconds": meta.first()["train_time"],
    }


def _bundle(spark: SparkSession, data_dir: str, model_dir: str | None) -> dict:
    """The newest model of the store ``model_dir``; without a store, one trained now."""
    return saved_bundle(spark, model_dir) if model_dir else train_bundle(spark, data_dir)


def train_reorder_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The training job; returns the metadata row saved beside the model."""
    return train_bundle(spark, data_dir, model_dir)["meta"]


def classification_metrics(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    b = _bundle(spark, data_dir, model_dir)
    return model.classification_metrics(b["scored"], b["fit_seconds"])


def roc_auc(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    return model.roc_auc(_bundle(spark, data_dir, model_dir)["scored"].where(F.col("split") == "test"))


def confusion_matrix(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    return model.confusion(_bundle(spark, data_dir, model_dir)["scored"].where(F.col("split") == "test"))


def fit_diagnosis(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    return model.fit_diagnosis(classification_metrics(spark, data_dir, model_dir))


def feature_importance(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    return model.feature_importance(spark, _bundle(spark, data_dir, model_dir)["model"])
