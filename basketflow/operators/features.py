"""Splitting the training pairs and turning them into the nine model features.

Fill values, the training maximum of product sales and the scaling
parameters are all fitted on the training rows only, then frozen into one
SQL transformation that the saved model applies to test rows and to serving
pairs alike, so training and serving share a single feature definition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions import draw_key, global_rank
from basketflow.schemas import BASE_FEATURES, FEATURE_NAMES


def stratified_split(pairs: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Add ``split``: within each label, the first ceil(fraction x rows) by draw key are 'test'.

    The order is the MD5 of ``'<seed>:split:<user_id>:<product_id>:<source>'``.
    Positions come from one distributed sort (no per-label single task), and a
    two-row table of label counts gives each label's start and cut.
    """
    keyed = pairs.withColumn("_key", draw_key(seed, "split", "user_id", "product_id", "source"))
    counts = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    ties = [F.col(c).asc() for c in pairs.columns]
    order = [F.col("label").asc(), F.col("_key").asc()] + ties
    ranked = global_rank(keyed, order, "_pos")
    bounds = counts.select(
        "label",
        (F.sum("_n").over(Window.orderBy("label")) - F.col("_n")).alias("_start"),
        F.ceil(F.col("_n") * F.lit(test_fraction)).alias("_cut"),
    )
    out = ranked.join(F.broadcast(bounds), "label")
    split = F.when(F.col("_pos") - F.col("_start") <= F.col("_cut"), "test").otherwise("train")
    return out.withColumn("split", split).select(*pairs.columns, "split")


@dataclass(frozen=True)
class FeatureParams:
    """Everything fitted on the training rows that the features need."""

    fills: dict
    max_sales: float | None
    means: list
    stds: list

    def fill_value(self, name: str) -> float:
        v = self.fills.get(name)
        return 0.0 if v is None else float(v)


def impute_summary(train: DataFrame) -> DataFrame:
    """Per base feature: NULL count on the train rows and the exact median of the others."""
    aggs = []
    for f in BASE_FEATURES:
        aggs.append(F.count_if(F.col(f).isNull()).alias(f"{f}__nulls"))
        aggs.append(F.median(F.col(f)).alias(f"{f}__median"))
    one = train.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_pos"),
                F.lit(f).alias("feature"),
                F.col(f"{f}__nulls").alias("null_count"),
                F.col(f"{f}__median").cast("double").alias("fill_value"),
            )
            for i, f in enumerate(BASE_FEATURES)
        ]
    )
    return one.select(F.inline(rows)).orderBy("_pos").drop("_pos")


def _lit(x: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if x is None else f"CAST('{float(x)!r}' AS DOUBLE)"


def derive_sql(params: FeatureParams, with_scaled: bool = True) -> str:
    """SQL (over ``__THIS__``) adding the nine filled features and, optionally, their scaled copies."""
    filled = {f: f"coalesce(CAST({f} AS DOUBLE), {_lit(params.fill_value(f))})" for f in BASE_FEATURES}
    exprs = {f: filled[f] for f in BASE_FEATURES}
    exprs["popularity_ratio"] = f"try_divide({filled['product_sales']}, {_lit(params.max_sales)})"
    exprs["client_loyalty"] = f"{filled['customer_reorder_rate']} * {filled['order_count']}"
    exprs["product_popularity_score"] = f"ln(1 + {filled['product_sales']}) / ({filled['avg_cart_position']} + 1)"
    exprs["client_engagement"] = f"{filled['order_count']} * {filled['avg_basket']}"
    cols = [f"{exprs[name]} AS f_{name}" for name in FEATURE_NAMES]
    if with_scaled:
        for i, name in enumerate(FEATURE_NAMES):
            std = params.stds[i]
            if not std:
                cols.append(f"CAST(0.0 AS DOUBLE) AS s_{name}")
            else:
                cols.append(f"({exprs[name]} - {_lit(params.means[i])}) / {_lit(std)} AS s_{name}")
    return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


def _apply_sql(df: DataFrame, statement: str) -> DataFrame:
    from pyspark.ml.feature import SQLTransformer

    return SQLTransformer(statement=statement).transform(df)


def fit_feature_params(spark: SparkSession, split_rows: DataFrame) -> FeatureParams:
    """Fill values, training maximum and scaling parameters from the 'train' rows."""
    train = split_rows.where(F.col("split") == "train")
    fills = {r["feature"]: r["fill_value"] for r in impute_summary(train).collect()}
    max_sales = train.agg(F.max(F.coalesce(F.col("product_sales"), F.lit(fills.get("product_sales"))))).first()[0]
    partial = FeatureParams(fills, max_sales, [0.0] * 9, [0.0] * 9)
    derived = _apply_sql(train, derive_sql(partial, with_scaled=False))
    row = derived.agg(
        *[F.avg(f"f_{n}").alias(f"m{i}") for i, n in enumerate(FEATURE_NAMES)],
        *[F.stddev_pop(f"f_{n}").alias(f"s{i}") for i, n in enumerate(FEATURE_NAMES)],
    ).first()
    means = [row[f"m{i}"] for i in range(9)]
    stds = [row[f"s{i}"] for i in range(9)]
    return FeatureParams(fills, max_sales, means, stds)


def derive_features(split_rows: DataFrame, params: FeatureParams) -> DataFrame:
    """The nine features, in fixed order, as an array for every row."""
    derived = _apply_sql(split_rows, derive_sql(params, with_scaled=False))
    return derived.select(
        "user_id", "product_id", "split", F.array(*[F.col(f"f_{n}") for n in FEATURE_NAMES]).alias("features"), "label"
    )


def scaling_table(spark: SparkSession, params: FeatureParams) -> DataFrame:
    rows = [(i + 1, n, params.means[i], params.stds[i]) for i, n in enumerate(FEATURE_NAMES)]
    return spark.createDataFrame(rows, "position int, feature string, mean double, std double")


def impute_table(spark: SparkSession, split_rows: DataFrame) -> DataFrame:
    return impute_summary(split_rows.where(F.col("split") == "train"))
