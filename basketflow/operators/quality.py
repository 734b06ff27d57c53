"""Data-quality checks over the fact table and the raw messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions import minute_boundaries, rank_top, rounded_ratio
from basketflow.sources.messages import PAYLOAD_FIELDS, parse_messages

ACCEPTABLE_PERCENT = 95.0
KEY_COLUMNS = ("order_id", "product_id", "user_id", "event_time")


def quality_overview(lines: DataFrame) -> DataFrame:
    """One row: lines, distinct orders, users and products, and the event-time range."""
    return lines.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("product_id").alias("products"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


QUALITY_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS total_lines, count(DISTINCT order_id)::BIGINT AS orders,
       count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT product_id)::BIGINT AS products,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM order_lines
"""


def completeness(df: DataFrame, present: dict[str, Column], name_col: str, threshold: float = ACCEPTABLE_PERCENT) -> DataFrame:
    """Total, non-null count, percent and pass flag per named check, in the given order.

    All counts come from one aggregate over one scan; the row per check is
    then produced by unpivoting the single result row.
    """
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(cond).alias(f"_nn{i}") for i, cond in enumerate(present.values())
    ]
    return _rated(df.agg(*aggs), list(present), name_col, threshold)


def _rated(one: DataFrame, present: list[str], name_col: str, threshold: float) -> DataFrame:
    """A row per check from the one row of counts ``_total``, ``_nn0``, ``_nn1`` and so on."""
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("_pos"), F.lit(name).alias(name_col), F.col(f"_nn{i}").alias("non_null"))
            for i, name in enumerate(present)
        ]
    )
    long = one.select("_total", F.inline(rows))
    pct = rounded_ratio(F.col("non_null") * 100, F.col("_total"))
    return long.select(
        F.col(name_col),
        F.col("_total").alias("total"),
        F.col("non_null").cast("long"),
        pct.alias("percent"),
        (pct >= F.lit(threshold)).alias("passes"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def column_completeness(lines: DataFrame, columns=KEY_COLUMNS, threshold: float = ACCEPTABLE_PERCENT) -> DataFrame:
    """Share of non-null values of the key fact columns against the acceptance level."""
    return completeness(lines, {c: F.col(c).isNotNull() for c in columns}, "column_name", threshold)


COLUMN_COMPLETENESS_SQL = """
WITH t AS (SELECT count(*) AS total, count(order_id) AS c1, count(product_id) AS c2, count(user_id) AS c3,
                  count(event_time) AS c4 FROM order_lines),
u AS (SELECT 1 AS pos, 'order_id' AS column_name, total, c1 AS non_null FROM t
      UNION ALL SELECT 2, 'product_id', total, c2 FROM t
      UNION ALL SELECT 3, 'user_id', total, c3 FROM t
      UNION ALL SELECT 4, 'event_time', total, c4 FROM t)
SELECT column_name, total::BIGINT AS total, non_null::BIGINT AS non_null,
       CASE WHEN total > 0 THEN round_even(10000.0 * non_null / total, 0) / 100 END AS percent,
       CASE WHEN total > 0 THEN round_even(10000.0 * non_null / total, 0) / 100 >= 95 END AS passes
FROM u ORDER BY pos
"""


def raw_event_completeness(messages: DataFrame, threshold: float = ACCEPTABLE_PERCENT) -> DataFrame:
    """Completeness of the payload fields of the raw messages, decoded as for ingestion."""
    parsed = parse_messages(messages)
    present = {f: F.col("is_object") & F.col(f).isNotNull() for f in PAYLOAD_FIELDS}
    return completeness(parsed, present, "field", threshold)


def oversized_baskets(lines: DataFrame, threshold: int = 50, k: int | None = 10, each: Column | int = 1) -> DataFrame:
    """(order_id, user_id) groups with more than ``threshold`` lines, largest first; a row stands for ``each`` lines."""
    groups = lines.groupBy("order_id", "user_id").agg(F.sum(F.lit(each)).alias("line_count"))
    big = groups.where(F.col("line_count") > threshold)
    order = [F.col("line_count").desc(), F.col("order_id").asc(), F.col("user_id").asc()]
    if k is None:
        return big.orderBy(*order)
    return rank_top(big, order, k).orderBy("rank").drop("rank")


OVERSIZED_BASKETS_SQL = """
SELECT order_id, user_id, count(*)::BIGINT AS line_count FROM order_lines GROUP BY order_id, user_id
HAVING count(*) > 50 ORDER BY line_count DESC, order_id, user_id LIMIT 10
"""


def hyperactive_customers(lines: DataFrame, threshold: int = 100, k: int | None = 10, each: Column | int = 1) -> DataFrame:
    """Users with more than ``threshold`` distinct orders, busiest first; a row stands for ``each`` lines."""
    pairs = lines.groupBy("user_id", "order_id").agg(F.sum(F.lit(each)).alias("_n"))
    users = pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("_n").cast("long").alias("line_count")
    )
    busy = users.where(F.col("order_count") > threshold)
    order = [F.col("order_count").desc(), F.col("user_id").asc()]
    if k is None:
        return busy.orderBy(*order)
    return rank_top(busy, order, k).orderBy("rank").drop("rank")


HYPERACTIVE_CUSTOMERS_SQL = """
SELECT user_id, count(DISTINCT order_id)::BIGINT AS order_count, count(*)::BIGINT AS line_count
FROM order_lines GROUP BY user_id HAVING count(DISTINCT order_id) > 100
ORDER BY order_count DESC, user_id LIMIT 10
"""


def freshness(lines: DataFrame, as_of: dt.datetime | None = None, fresh_minutes: int = 5, stale_minutes: int = 60) -> DataFrame:
    """Minutes since the last fact line, graded fresh, warning, stale or no_data."""
    now = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    last = lines.agg(F.max("event_time").alias("last_event"))
    minutes = minute_boundaries("last_event", "as_of")
    status = (
        F.when(F.col("last_event").isNull(), "no_data")
        .when(F.col("minutes") < fresh_minutes, "fresh")
        .when(F.col("minutes") < stale_minutes, "warning")
        .otherwise("stale")
    )
    return (
        last.select("last_event", now.alias("as_of"))
        .withColumn("minutes", minutes)
        .withColumn("status", status)
    )


def daily_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders per UTC ingest date."""
    return (
        lines.groupBy(F.to_date("event_time").alias("event_date"))
        .agg(F.count_distinct("order_id").alias("order_count"))
        .orderBy("event_date")
    )


DAILY_ORDERS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(DISTINCT order_id)::BIGINT AS order_count
FROM order_lines GROUP BY 1 ORDER BY 1
"""

RAW_EVENT_COMPLETENESS_FIELDS = PAYLOAD_FIELDS


class PageCounts:
    """What the quality page needs of the facts, counted in one scan.

    ``orders`` has a row for each order, customer and date, and ``products`` one
    for each product; ``lines`` says how many fact lines a row stands for. All
    checks then read these counts, which are far fewer than the facts.
    """

    def __init__(self, facts: DataFrame):
        order = [F.col("order_id"), F.col("user_id"), F.to_date("event_time").alias("event_date")]
        keyed = facts.select(*order, "product_id", "event_time")
        keys = ["order_id", "user_id", "event_date", "product_id"]
        counts = keyed.groupingSets([keys[:3], keys[3:]], *keys).agg(
            F.grouping("product_id").alias("by_order"), F.count(F.lit(1)).alias("lines"),
            F.min("event_time").alias("first_event"), F.max("event_time").alias("event_time"),
        ).checkpoint()
        self.orders = counts.where("by_order = 1").drop("product_id", "by_order")
        self.products = counts.where("by_order = 0").select("product_id", "lines")

    def quality_overview(self) -> DataFrame:
        """As the function ``quality_overview``."""
        products = self.products.agg(F.count("product_id").alias("products")).first()[0]
        return self.orders.agg(
            F.coalesce(F.sum("lines"), F.lit(0)).alias("total_lines"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("user_id").alias("users"),
            F.lit(products).alias("products"),
            F.min("first_event").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )

    def column_completeness(self, threshold: float = ACCEPTABLE_PERCENT) -> DataFrame:
        """As the function ``column_completeness``, for the key columns."""
        filled = lambda c: F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("lines"))), F.lit(0))
        product = self.products.agg(filled("product_id")).first()[0]
        present = [F.lit(product) if c == "product_id" else filled(c) for c in KEY_COLUMNS]
        total = F.coalesce(F.sum("lines"), F.lit(0)).alias("_total")
        return _rated(self.orders.agg(total, *[p.alias(f"_nn{i}") for i, p in enumerate(present)]), list(KEY_COLUMNS), "column_name", threshold)
