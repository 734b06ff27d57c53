"""Browsing the marts: best sellers, product lists, name resolution, top customers, lookups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions import rank_top
from basketflow.operators import marts

def by_sales() -> list:
    """Best sellers first, ties by product id."""
    return [F.col("sales").desc(), F.col("product_id").asc()]


def popular_products(stats: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` best-selling products, ties by product id; the pool of popular negatives."""
    return rank_top(stats, by_sales(), n).select(
        F.col("rank").cast("int"), "product_id", "product_name", "sales"
    )


POPULAR_PRODUCTS_SQL = """
WITH ps AS (""" + marts.PRODUCT_STATS_SQL + """)
SELECT (row_number() OVER (ORDER BY sales DESC, product_id))::INT AS rank, product_id, product_name, sales
FROM ps ORDER BY sales DESC, product_id LIMIT 200
"""


def list_products(stats: DataFrame, departments: Iterable[str] = (), limit: int | None = None) -> DataFrame:
    """Product statistics within ``departments`` (all when empty), best sellers first."""
    deps = list(departments or ())
    rows = stats.where(F.col("department").isin(deps)) if deps else stats
    ranked = rank_top(rows, by_sales(), limit)
    return ranked.select(
        F.col("rank").cast("int"),
        "product_id",
        "product_name",
        "aisle",
        "department",
        "sales",
        "customer_count",
        "order_count",
        "reorder_rate",
        "avg_cart_position",
    )


LIST_PRODUCTS_SQL = """
WITH ps AS (""" + marts.PRODUCT_STATS_SQL + """)
SELECT (row_number() OVER (ORDER BY sales DESC, product_id))::INT AS rank, product_id, product_name, aisle, department,
       sales, customer_count, order_count, reorder_rate, avg_cart_position
FROM ps
"""


def resolve_product_names(stats: DataFrame) -> DataFrame:
    """One product per distinct name: the best seller, ties by the smallest id."""
    best = F.max(F.struct(F.col("sales"), (-F.col("product_id")).alias("_neg_id")))
    return stats.groupBy("product_name").agg(best.alias("_b"), F.count(F.lit(1)).alias("products_with_name")).select(
        "product_name",
        (-F.col("_b._neg_id")).alias("product_id"),
        F.col("_b.sales").alias("sales"),
        "products_with_name",
    )


RESOLVE_PRODUCT_NAMES_SQL = """
WITH ps AS (""" + marts.PRODUCT_STATS_SQL + """)
SELECT product_name, arg_max(product_id, (sales, -product_id)) AS product_id, max(sales)::BIGINT AS sales,
       count(*)::BIGINT AS products_with_name
FROM ps GROUP BY product_name
"""


def top_customers(core: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` users with the most orders, ties by user id."""
    order = [F.col("order_count").desc(), F.col("user_id").asc()]
    return rank_top(core, order, n).select(
        F.col("rank").cast("int"), "user_id", "order_count", "item_count", "avg_basket"
    )


TOP_CUSTOMERS_SQL = """
WITH core AS (""" + marts.CUSTOMER_PROFILE_CORE_SQL + """)
SELECT (row_number() OVER (ORDER BY order_count DESC, user_id))::INT AS rank, user_id, order_count, item_count, avg_basket
FROM core ORDER BY order_count DESC, user_id LIMIT 5
"""


def customer_lookup(lines: DataFrame, user_ids) -> DataFrame:
    """Profiles of the given users; ``user_ids`` is a list or a one-column DataFrame.

    Only the listed users' lines and the whole orders they appear in are
    aggregated: a semi-join on the ids, then a semi-join on their orders so
    that basket sizes still count every line of those orders.
    """
    if isinstance(user_ids, DataFrame):
        ids = user_ids.select(F.col(user_ids.columns[0]).cast("long").alias("user_id")).distinct()
        theirs = lines.join(ids, "user_id", "left_semi")
    else:
        wanted = sorted({int(u) for u in user_ids})
        if not wanted:
            return marts.customer_profiles(lines.limit(0))
        theirs = lines.where(F.col("user_id").isin(wanted))
        ids = None
    orders = theirs.select("order_id").distinct()
    scope = lines.join(orders, "order_id", "left_semi")
    profiles = marts.customer_profiles(scope)
    if ids is not None:
        return profiles.join(ids, "user_id", "left_semi")
    return profiles.where(F.col("user_id").isin(wanted))
