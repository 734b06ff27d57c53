"""Demand forecasting jobs over a data folder's facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow import session
from basketflow.operators import forecast
from basketflow.sources import tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.order_lines(spark, data_dir)


def daily_department_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.daily_department_lines(_lines(spark, data_dir))


def department_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    session.ensure_checkpoint_dir(spark)
    return forecast.department_demand_weekly(_lines(spark, data_dir))


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.demand_heatmap(_lines(spark, data_dir))


def forecast_demand(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit on the earlier dates, save the model, and return the test-period forecast."""
    series_path = session.run_folder(spark, "demand-series")
    daily_department_lines(spark, data_dir).write.parquet(series_path)
    rows, model = forecast.forecast_demand(spark.read.parquet(series_path))
    folder = model_dir or session.run_folder(spark, "demand-model")
    model.write().save(f"{folder}/pipeline")
    rows.write.parquet(f"{folder}/forecast")
    return spark.read.parquet(f"{folder}/forecast")


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_vs_actual(forecast_demand(spark, data_dir))
