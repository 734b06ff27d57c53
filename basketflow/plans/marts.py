"""Mart jobs: compute the four marts, upsert them into versioned stores, record the refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow import session
from basketflow.operators import marts, retention, revenue
from basketflow.operators.enrich import latest_order_headers
from basketflow.operators.mart_groups import LineGroups
from basketflow.sources import tables
from basketflow.sources.store import VersionedTable, upsert

MART_KEYS = {
    "customers": ["user_id"],
    "products": ["product_id"],
    "departments": ["department"],
    "patterns": ["pattern_id"],
}


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.order_lines(spark, data_dir)


def with_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.with_basket_size(_lines(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_profiles(_lines(spark, data_dir))


def customer_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_departments(_lines(spark, data_dir))


def customer_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_top_products(_lines(spark, data_dir))


def approx_customer_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.approx_customer_top_products(_lines(spark, data_dir))


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_stats(_lines(spark, data_dir))


def department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.department_performance(_lines(spark, data_dir))


def temporal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.temporal_patterns(_lines(spark, data_dir))


def customer_reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = latest_order_headers(tables.order_headers(spark, data_dir))
    return marts.customer_reorder_intervals(headers, _lines(spark, data_dir))


def profile_store(spark: SparkSession, root: str, seed: DataFrame | None) -> VersionedTable:
    """The customer-profile store at ``root``, started from ``seed`` when it has no version yet."""
    store = VersionedTable(spark, root)
    if store.latest_version() is None and seed is not None:
        store.write(seed)
    return store


def merge_profiles(store: VersionedTable, profiles: DataFrame, refreshed_at: dt.datetime) -> dict:
    """Upsert fresh profiles by user id; stored-only columns (``segment``) keep their values."""
    new = profiles.withColumn("updated_at", F.lit(refreshed_at).cast("timestamp"))
    compare = [c for c in profiles.columns if c != "user_id"]
    return upsert(store, new, ["user_id"], compare=compare)


def upsert_customer_profiles(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                             refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Merge profiles computed from the facts into the stored profiles; return the merged table."""
    lines = _lines(spark, data_dir)
    root = store_dir or session.run_folder(spark, "profile-store")
    store = profile_store(spark, root, tables.stored_profiles(spark, data_dir))
    merge_profiles(store, marts.customer_profiles(lines), refreshed_at or dt.datetime.now(dt.timezone.utc))
    return store.read().select(
        "user_id", "order_count", "item_count", "avg_basket", "last_order_number", "first_seen",
        "last_seen", "reorder_rate", "departments", "top_products", "segment", "updated_at",
    )


def refresh_marts(spark: SparkSession, data_dir: str, stores_dir: str | None = None,
                  refreshed_at: dt.datetime | None = None) -> DataFrame:
    """The hourly mart job; returns the refresh record (mart, rows, refreshed_at).

    The facts are read once, into groups that all four marts share. Each mart
    is upserted by key into its versioned store; the record is written only
    after all four upserts succeeded, so a failure leaves no record.
    """
    root = stores_dir or session.run_folder(spark, "marts")
    at = refreshed_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    groups = LineGroups(_lines(spark, data_dir), session.run_folder(spark, "mart-groups"))
    computed = {
        "customers": groups.customer_profiles(),
        "products": groups.product_stats(),
        "departments": groups.department_performance(),
        "patterns": groups.temporal_patterns(),
    }
    counts = {}
    seed = tables.stored_profiles(spark, data_dir)
    store = profile_store(spark, f"{root}/customers", seed)
    counts["customers"] = merge_profiles(store, computed["customers"], at)["new_rows"]
    for name in ("products", "departments", "patterns"):
        mart = computed[name].withColumn("updated_at", F.lit(at).cast("timestamp"))
        counts[name] = upsert(VersionedTable(spark, f"{root}/{name}"), mart, MART_KEYS[name])["new_rows"]
    record = spark.createDataFrame(
        [(name, int(counts[name]), at) for name in ("customers", "products", "departments", "patterns")],
        "mart string, rows long, refreshed_at timestamp",
    )
    record.coalesce(1).write.mode("append").parquet(f"{root}/_refresh_log")
    return spark.read.parquet(f"{root}/_refresh_log").where(F.col("refreshed_at") == F.lit(at).cast("timestamp"))


def mart_inventory(spark: SparkSession, data_dir: str, stores_dir: str | None = None) -> DataFrame:
    """Row count, smallest key and last refresh time of each mart store, after a refresh."""
    root = stores_dir or session.run_folder(spark, "marts")
    refresh_marts(spark, data_dir, root)
    return inventory_of(spark, root)


def inventory_of(spark: SparkSession, root: str) -> DataFrame:
    last = spark.read.parquet(f"{root}/_refresh_log").agg(F.max("refreshed_at")).first()[0]
    parts = []
    for name, key in MART_KEYS.items():
        df = VersionedTable(spark, f"{root}/{name}").read()
        k = F.col(key[0])
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.min(k).cast("string").alias("sample_key"),
            ).select(F.lit(name).alias("mart"), "row_count", "sample_key")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("last_refresh", F.lit(last).cast("timestamp"))


def department_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.department_revenue_daily(_lines(spark, data_dir), tables.read_table(spark, data_dir, "prices"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.customer_retention(_lines(spark, data_dir))
