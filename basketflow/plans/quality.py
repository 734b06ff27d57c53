"""The data-quality page and its checks over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow import session
from basketflow.operators import quality
from basketflow.sources import tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.order_lines(spark, data_dir)


def quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_overview(_lines(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_completeness(_lines(spark, data_dir))


def raw_event_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return quality.raw_event_completeness(tables.order_messages(spark, data_dir))


def oversized_baskets(spark: SparkSession, data_dir: str, threshold: int = 50, k: int | None = 10) -> DataFrame:
    return quality.oversized_baskets(_lines(spark, data_dir), threshold, k)


def hyperactive_customers(spark: SparkSession, data_dir: str, threshold: int = 100, k: int | None = 10) -> DataFrame:
    return quality.hyperactive_customers(_lines(spark, data_dir), threshold, k)


def freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return quality.freshness(_lines(spark, data_dir), as_of)


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.daily_orders(_lines(spark, data_dir))


def quality_page(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                 basket_threshold: int = 50, customer_threshold: int = 100) -> DataFrame:
    """All checks of the quality page as one long table: section, metric, value.

    The facts are read once, into counts that all six checks share. Each result
    is flattened to (section, item, metric, value) text rows, and the whole page
    is written as one table under the workspace.
    """
    session.ensure_checkpoint_dir(spark)
    counts = quality.PageCounts(_lines(spark, data_dir))
    lines = F.col("lines")
    parts = {
        "overview": (counts.quality_overview(), None),
        "completeness": (counts.column_completeness(), "column_name"),
        "oversized_baskets": (quality.oversized_baskets(counts.orders, basket_threshold, each=lines), "order_id"),
        "hyperactive_customers": (quality.hyperactive_customers(counts.orders, customer_threshold, each=lines), "user_id"),
        "daily_orders": (quality.daily_orders(counts.orders), "event_date"),
        "freshness": (quality.freshness(counts.orders, as_of), None),
    }
    out = None
    for name, (df, item) in parts.items():
        metrics = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("string").alias("value")) for c in df.columns if c != item]
        flat = df.select(F.lit(name).alias("section"), (F.col(item) if item else F.lit(None)).cast("string").alias("item"), F.inline(F.array(*metrics)))
        out = flat if out is None else out.unionByName(flat)
    path = session.run_folder(spark, "quality-page")
    out.write.parquet(path)
    return spark.read.parquet(path)
