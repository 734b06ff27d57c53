"""Browsing jobs over the marts computed from a data folder's facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow import session
from basketflow.operators import affinity, marts, products
from basketflow.sources import tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.order_lines(spark, data_dir)


def popular_products(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    return products.popular_products(marts.product_stats(_lines(spark, data_dir)), n)


def list_products(spark: SparkSession, data_dir: str, departments=(), limit: int | None = None) -> DataFrame:
    return products.list_products(marts.product_stats(_lines(spark, data_dir)), departments, limit)


def resolve_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.resolve_product_names(marts.product_stats(_lines(spark, data_dir)))


def top_customers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return products.top_customers(marts.customer_profile_core(_lines(spark, data_dir)), n)


def customer_lookup(spark: SparkSession, data_dir: str, user_ids=None) -> DataFrame:
    """Profiles of ``user_ids``; by default, of every user the profile store holds.

    The store's users include shoppers who no longer appear in the facts;
    they get no row.
    """
    lines = _lines(spark, data_dir)
    ids = user_ids if user_ids is not None else tables.stored_profiles(spark, data_dir).select("user_id")
    return products.customer_lookup(lines, ids)


def bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return affinity.bought_together(_lines(spark, data_dir), k)
