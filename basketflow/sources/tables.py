"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "departments",
    "aisles",
    "products",
    "order_headers",
    "order_messages",
    "order_lines",
    "stored_profiles",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_messages")


def order_headers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_headers")


def catalog(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(products, aisles, departments)."""
    return (
        read_table(spark, folder, "products"),
        read_table(spark, folder, "aisles"),
        read_table(spark, folder, "departments"),
    )


def stored_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_profiles")
