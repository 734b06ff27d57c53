"""Taking customers out of tables on their request, without touching any count of sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def known_customers(ids: DataFrame) -> DataFrame:
    """The distinct ``user_id`` of ``ids``; 0 stands for unknown customers and cannot be forgotten."""
    return ids.select(F.col("user_id").cast("long")).where("user_id <> 0").distinct()


def replace_customers(rows: DataFrame, ids: DataFrame, replacement: Column) -> DataFrame:
    """All ``rows``, copies included, with ``replacement`` as ``user_id`` of the customers in ``ids``."""
    marked = rows.join(ids.withColumn("_forgotten", F.lit(True)), "user_id", "left")
    user = F.when(F.col("_forgotten"), replacement).otherwise(F.col("user_id")).alias("user_id")
    return marked.select(*[user if c == "user_id" else F.col(c) for c in rows.columns])


def remove_customers(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without those of the customers in ``ids``."""
    return rows.join(ids, "user_id", "left_anti").select(*rows.columns)
