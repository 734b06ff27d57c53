"""Revenue per department and day, with every line at the price of its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_changes(prices: DataFrame, last_sale: F.Column) -> DataFrame:
    """Price changes by ``product_id`` and ``month``; a month opens with the price that it takes over."""
    following = Window.partitionBy("product_id").orderBy("valid_from", "price_cents")
    changes = prices.where("product_id IS NOT NULL").select("product_id", "valid_from", "price_cents").distinct()
    first = F.trunc("valid_from", "month")
    last = F.trunc(F.least(F.lead("valid_from").over(following), last_sale), "month")
    months = changes.withColumn("first", first).withColumn("last", last).where("first <= last")
    return months.select("product_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"), "valid_from", "price_cents")


def priced_lines(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """``department``, ``event_time`` and ``price_cents`` of every line; the price is null where none applies.

    Lines and price changes of a product are put in order of time together,
    month by month, and each line takes the last change before it. So a line
    is moved once, however often prices change, and a product that sells all
    the time is spread over as many tasks as it has months.
    """
    last_sale = lines.agg(F.max("event_time")).select(F.date_format("max(event_time)", "yyyy-MM-dd")).first()[0]
    sold = lines.select("product_id", F.trunc("event_time", "month").alias("month"), F.col("event_time").alias("at"), F.lit(True).alias("is_line"), "department")
    changes = monthly_changes(prices, F.lit(last_sale).cast("timestamp")).select(
        "product_id", "month", F.col("valid_from").alias("at"), F.lit(False).alias("is_line"), F.struct("price_cents").alias("change")
    )
    # A price applies from its first moment on, so it comes before the lines of that moment.
    so_far = Window.partitionBy("product_id", "month").orderBy("at", "is_line", "change").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = sold.unionByName(changes, allowMissingColumns=True)
    return both.withColumn("change", F.last("change", ignorenulls=True).over(so_far)).where("is_line").select(
        "department", F.col("at").alias("event_time"), "change.price_cents"
    )


def department_revenue_daily(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Lines, lines without a price and revenue in cents per department and UTC date."""
    return priced_lines(lines, prices).groupBy("department", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("price_cents").isNull()).alias("unpriced_lines"),
        F.coalesce(F.sum("price_cents"), F.lit(0)).cast("long").alias("revenue_cents"),
    )


DEPARTMENT_REVENUE_DAILY_SQL = """
WITH once AS (SELECT DISTINCT product_id, valid_from, price_cents FROM prices)
SELECT department, CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*)::BIGINT AS lines,
       count_if(price_cents IS NULL)::BIGINT AS unpriced_lines, coalesce(sum(price_cents), 0)::BIGINT AS revenue_cents
FROM order_lines s ASOF LEFT JOIN once p ON s.product_id = p.product_id AND s.event_time >= p.valid_from
GROUP BY 1, 2
"""
