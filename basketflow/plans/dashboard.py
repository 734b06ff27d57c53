"""Dashboard queries over the stored fact lines of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow import session
from basketflow.operators import sales
from basketflow.operators.filters import LineFilter
from basketflow.operators.filters import filtered_lines as _filtered
from basketflow.sources import tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.order_lines(spark, data_dir)


def filtered_lines(spark: SparkSession, data_dir: str, departments=(), date_min=None, date_max=None) -> DataFrame:
    return _filtered(_lines(spark, data_dir), LineFilter(departments, date_min, date_max))


def kpi_summary(spark: SparkSession, data_dir: str, departments=(), date_min=None, date_max=None) -> DataFrame:
    return sales.kpi_summary(_lines(spark, data_dir), LineFilter(departments, date_min, date_max))


def top_products(spark: SparkSession, data_dir: str, departments=(), date_min=None, date_max=None, n: int = 10) -> DataFrame:
    return sales.top_products(_lines(spark, data_dir), LineFilter(departments, date_min, date_max), n)


def department_share(spark: SparkSession, data_dir: str, departments=(), date_min=None, date_max=None) -> DataFrame:
    return sales.department_share(_lines(spark, data_dir), LineFilter(departments, date_min, date_max))


def top_department_share(spark: SparkSession, data_dir: str, departments=(), date_min=None, date_max=None) -> DataFrame:
    return sales.top_department_share(_lines(spark, data_dir), LineFilter(departments, date_min, date_max))


def orders_by_hour(spark: SparkSession, data_dir: str, departments=(), date_min=None, date_max=None) -> DataFrame:
    return sales.orders_by_hour(_lines(spark, data_dir), LineFilter(departments, date_min, date_max))


def department_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.department_facets(_lines(spark, data_dir))


def latest_lines(spark: SparkSession, data_dir: str, departments=(), date_min=None, date_max=None, n: int = 100) -> DataFrame:
    return sales.latest_lines(_lines(spark, data_dir), LineFilter(departments, date_min, date_max), n)
