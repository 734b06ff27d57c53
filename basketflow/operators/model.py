"""The reorder classifier: an MLlib pipeline, its evaluation, and its saved bundle.

The pipeline is (1) one SQL transformation that fills, derives and scales
the nine features with parameters fitted on the training rows, (2) a vector
assembler and (3) a random forest. Saved with the pipeline is a metadata row
listing the feature names; loading checks them, so a model can never be
served with features it was not trained on.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.operators.features import FeatureParams, derive_sql
from basketflow.schemas import FEATURE_NAMES
from basketflow.sources.store import VersionedTable

FOREST = dict(
    numTrees=50,
    maxDepth=10,
    minInstancesPerNode=10,
    featureSubsetStrategy="sqrt",
    seed=42,
)
THRESHOLD = 0.5


def class_weights(train: DataFrame) -> DataFrame:
    """Add ``weight`` = rows / (2 x rows of the row's class): balanced classes."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("_c"))
    total = F.sum("_c").over(Window.partitionBy())
    w = counts.select("label", (total / (F.col("_c") * 2.0)).alias("weight"))
    return train.join(F.broadcast(w), "label")


def build_pipeline(params: FeatureParams) -> Pipeline:
    scaled = [f"s_{n}" for n in FEATURE_NAMES]
    return Pipeline(
        stages=[
            SQLTransformer(statement=derive_sql(params, with_scaled=True)),
            VectorAssembler(inputCols=scaled, outputCol="feature_vector"),
            RandomForestClassifier(
                featuresCol="feature_vector", labelCol="label", weightCol="weight",
                probabilityCol="probability_vector", rawPredictionCol="raw_prediction",
                predictionCol="forest_prediction", **FOREST,
            ),
        ]
    )


def fit(train: DataFrame, params: FeatureParams) -> tuple[PipelineModel, float]:
    """Fit on the train rows; returns the model and the wall-clock seconds of the fit."""
    weighted = class_weights(train.withColumn("label", F.col("label").cast("double")))
    start = time.perf_counter()
    model = build_pipeline(params).fit(weighted)
    return model, time.perf_counter() - start


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``probability`` = P(class 1) and ``prediction`` (probability >= 0.5)."""
    out = model.transform(rows)
    p = vector_to_array("probability_vector")[1]
    keep = [c for c in rows.columns]
    return out.select(*keep, p.alias("probability")).withColumn(
        "prediction", (F.col("probability") >= THRESHOLD).cast("int")
    )


def confusion(scored_test: DataFrame) -> DataFrame:
    """tn, fp, fn, tp of the scored rows."""
    y, yhat = F.col("label"), F.col("prediction")
    return scored_test.agg(
        F.count_if((y == 0) & (yhat == 0)).alias("tn"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
    )


def classification_metrics(scored: DataFrame, fit_seconds: float | None) -> DataFrame:
    """Train and test accuracy; precision, recall and F1 of class 1 on test (0 when undefined)."""
    y, yhat = F.col("label"), F.col("prediction")
    is_test = F.col("split") == "test"
    is_train = F.col("split") == "train"
    agg = scored.agg(
        (F.count_if(is_train & (y == yhat)) / F.count_if(is_train)).alias("train_accuracy"),
        (F.count_if(is_test & (y == yhat)) / F.count_if(is_test)).alias("test_accuracy"),
        F.count_if(is_test & (y == 1) & (yhat == 1)).alias("tp"),
        F.count_if(is_test & (y == 0) & (yhat == 1)).alias("fp"),
        F.count_if(is_test & (y == 1) & (yhat == 0)).alias("fn"),
    )
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    out = agg.select("train_accuracy", "test_accuracy", precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.select(
        F.col("train_accuracy").cast("double"), F.col("test_accuracy").cast("double"),
        F.col("precision").cast("double"), F.col("recall").cast("double"), f1.cast("double").alias("f1"),
        F.lit(fit_seconds).cast("double").alias("fit_seconds"),
    )


def roc_auc(scored_test: DataFrame) -> DataFrame:
    """Tie-aware area under the ROC curve from P(class 1), with the class counts.

    Rows are grouped by score first, so the work is over distinct scores;
    a positive beats every negative with a lower score and half of those
    with the same score.
    """
    by_score = scored_test.groupBy("probability").agg(
        F.count_if(F.col("label") == 1).alias("_p"), F.count_if(F.col("label") == 0).alias("_n")
    )
    spark = scored_test.sparkSession
    counts = scored_test.agg(
        F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") == 0).alias("n_neg")
    )
    n_pos, n_neg = counts.first()
    if not n_pos or not n_neg:
        return spark.createDataFrame([(None, int(n_pos or 0), int(n_neg or 0))], "auc double, n_pos long, n_neg long")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", weightCol="_w", metricName="areaUnderROC", numBins=0
    )
    weighted = by_score.select(
        F.col("probability"), F.lit(1.0).alias("label"), F.col("_p").cast("double").alias("_w")
    ).where(F.col("_w") > 0).unionByName(
        by_score.select(F.col("probability"), F.lit(0.0).alias("label"), F.col("_n").cast("double").alias("_w")).where(F.col("_w") > 0)
    )
    auc = evaluator.evaluate(weighted)
    return spark.createDataFrame([(float(auc), int(n_pos), int(n_neg))], "auc double, n_pos long, n_neg long")


def fit_diagnosis(metrics: DataFrame, overfit_gap: float = 0.05, leakage_accuracy: float = 0.90) -> DataFrame:
    gap = F.col("train_accuracy") - F.col("test_accuracy")
    diagnosis = F.when(gap > overfit_gap, "overfitting").when(
        F.col("test_accuracy") > leakage_accuracy, "possible_leakage"
    ).otherwise("acceptable")
    return metrics.select(gap.alias("gap"), diagnosis.alias("diagnosis"))


def feature_importance(spark: SparkSession, model: PipelineModel, n: int = 5) -> DataFrame:
    forest = model.stages[-1]
    imp = forest.featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    rows = sorted(((FEATURE_NAMES[i], float(v) / total) for i, v in enumerate(imp)), key=lambda r: (-r[1], r[0]))[:n]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)], "rank int, feature string, importance double")


METADATA_SCHEMA = (
    "training_date timestamp, model_type string, n_features int, feature_names array<string>, "
    "train_accuracy double, test_accuracy double, precision double, recall double, f1_score double, "
    "auc_roc double, train_time double"
)


def save_model(spark: SparkSession, model: PipelineModel, params: FeatureParams, metrics: dict, folder: str) -> DataFrame:
    """Save the pipeline (with its frozen feature parameters) and the metadata row beside it."""
    model.write().save(f"{folder}/pipeline")
    meta = spark.createDataFrame(
        [(
            dt.datetime.now(dt.timezone.utc), "random_forest", len(FEATURE_NAMES), list(FEATURE_NAMES),
            metrics.get("train_accuracy"), metrics.get("test_accuracy"), metrics.get("precision"),
            metrics.get("recall"), metrics.get("f1"), metrics.get("auc"), metrics.get("fit_seconds"),
        )],
        METADATA_SCHEMA,
    )
    meta.coalesce(1).write.json(f"{folder}/metadata")
    spark.createDataFrame(
        [(json.dumps({"fills": params.fills, "max_sales": params.max_sales, "means": params.means, "stds": params.stds}),)],
        "params string",
    ).coalesce(1).write.text(f"{folder}/feature_params")
    return spark.read.schema(METADATA_SCHEMA).json(f"{folder}/metadata")


def publish_model(spark: SparkSession, store: str, folder: str) -> None:
    """Make the complete model in ``folder`` the one that readers of ``store`` load from now on."""
    VersionedTable(spark, f"{store}/current").write(spark.createDataFrame([(folder,)], "folder string"))


def newest_model(spark: SparkSession, store: str) -> str:
    """Folder of the model last published in ``store``."""
    current = VersionedTable(spark, f"{store}/current").read()
    if current is None:
        raise FileNotFoundError(f"no model has been published in {store}")
    return current.first()["folder"]


def load_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, DataFrame]:
    """Load a saved bundle; raises if its feature names differ from the current definition."""
    meta = spark.read.schema(METADATA_SCHEMA).json(f"{folder}/metadata")
    names = meta.first()["feature_names"]
    if list(names) != list(FEATURE_NAMES):
        raise ValueError(f"model features {names} differ from {FEATURE_NAMES}")
    model = PipelineModel.load(f"{folder}/pipeline")
    assembler = model.stages[1]
    if assembler.getInputCols() != [f"s_{n}" for n in FEATURE_NAMES]:
        raise ValueError("saved pipeline assembles different features than its metadata lists")
    return model, meta
