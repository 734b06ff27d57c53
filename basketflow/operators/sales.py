"""Filtered sales analytics behind the dashboard.

"Sales" always means a count of order lines. Every operator takes the fact
lines and a ``LineFilter``; the filter becomes scan-level predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import rank_top, rounded_ratio
from basketflow.operators.filters import NO_FILTER, LineFilter


def kpi_summary(lines: DataFrame, flt: LineFilter = NO_FILTER) -> DataFrame:
    """One row: distinct orders, lines, distinct customers and average basket size.

    Baskets are the distinct (order_id, user_id) pairs after filtering. Lines
    are first reduced to one row per pair (partial aggregation before the
    shuffle), and the distinct counts then run over pairs, not lines.
    """
    pairs = flt.apply(lines).groupBy("order_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    total_lines = F.coalesce(F.sum("_n"), F.lit(0)).cast("long")
    return pairs.agg(
        F.count_distinct("order_id").alias("total_orders"),
        total_lines.alias("total_lines"),
        F.count_distinct("user_id").alias("total_customers"),
        rounded_ratio(total_lines, F.count(F.lit(1))).alias("avg_basket"),
    )


KPI_SUMMARY_SQL = """
WITH baskets AS (SELECT order_id, user_id, count(*) AS n FROM order_lines GROUP BY order_id, user_id)
SELECT count(DISTINCT order_id)::BIGINT AS total_orders,
       coalesce(sum(n), 0)::BIGINT AS total_lines,
       count(DISTINCT user_id)::BIGINT AS total_customers,
       round_even(100.0 * sum(n) / count(*), 0) / 100 AS avg_basket
FROM baskets
"""


def top_products(lines: DataFrame, flt: LineFilter = NO_FILTER, n: int = 10) -> DataFrame:
    """The ``n`` product names with most lines, ties by name; ``rank`` 1..n."""
    sales = flt.apply(lines).groupBy("product_name").agg(F.count(F.lit(1)).alias("sales"))
    ranked = rank_top(sales, [F.col("sales").desc(), F.col("product_name").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "product_name", "sales")


TOP_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, product_name)::INT AS rank, product_name, count(*)::BIGINT AS sales
FROM order_lines GROUP BY product_name ORDER BY sales DESC, product_name LIMIT 10
"""


def shares(counts: DataFrame) -> DataFrame:
    """``department`` and ``sales`` with each department's percent of all sales."""
    # One row per department: the grand total is a window over a handful of rows.
    total = F.sum("sales").over(Window.partitionBy())
    return counts.select("department", "sales", rounded_ratio(F.col("sales") * 100, total).alias("percent"))


def department_share(lines: DataFrame, flt: LineFilter = NO_FILTER) -> DataFrame:
    """Lines and percent of all lines per department within the date range.

    The department part of the filter is accepted but ignored, so the shares
    are always of all departments.
    """
    counts = flt.dates_only().apply(lines).groupBy("department").agg(F.count(F.lit(1)).alias("sales"))
    return shares(counts).orderBy(F.col("sales").desc(), F.col("department").asc())


DEPARTMENT_SHARE_SQL = """
SELECT department, count(*)::BIGINT AS sales,
       round_even(10000.0 * count(*) / sum(count(*)) OVER (), 0) / 100 AS percent
FROM order_lines GROUP BY department ORDER BY sales DESC, department
"""


def top_department_share(lines: DataFrame, flt: LineFilter = NO_FILTER, n: int = 10) -> DataFrame:
    """The first ``n`` departments of ``department_share``, percentages rebased on them."""
    counts = flt.dates_only().apply(lines).groupBy("department").agg(F.count(F.lit(1)).alias("sales"))
    top = counts.orderBy(F.col("sales").desc(), F.col("department").asc()).limit(n)
    return shares(top).orderBy(F.col("sales").desc(), F.col("department").asc())


TOP_DEPARTMENT_SHARE_SQL = """
WITH top AS (SELECT department, count(*) AS sales FROM order_lines GROUP BY department
             ORDER BY sales DESC, department LIMIT 10)
SELECT department, sales::BIGINT AS sales, round_even(10000.0 * sales / sum(sales) OVER (), 0) / 100 AS percent
FROM top ORDER BY sales DESC, department
"""


def orders_by_hour(lines: DataFrame, flt: LineFilter = NO_FILTER) -> DataFrame:
    """Distinct orders per original order hour; hours without lines are absent."""
    return (
        flt.apply(lines)
        .groupBy("hour")
        .agg(F.count_distinct("order_id").alias("order_count"))
        .orderBy("hour")
    )


ORDERS_BY_HOUR_SQL = """
SELECT hour, count(DISTINCT order_id)::BIGINT AS order_count FROM order_lines GROUP BY hour ORDER BY hour
"""


def department_facets(lines: DataFrame) -> DataFrame:
    """Departments by line count over all facts, for the filter widget."""
    return (
        lines.groupBy("department")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy(F.col("line_count").desc(), F.col("department").asc())
    )


DEPARTMENT_FACETS_SQL = """
SELECT department, count(*)::BIGINT AS line_count FROM order_lines GROUP BY department
ORDER BY line_count DESC, department
"""


def latest_lines(lines: DataFrame, flt: LineFilter = NO_FILTER, n: int = 100) -> DataFrame:
    """The ``n`` newest filtered lines, ties by order, user, product name and department."""
    cols = ["event_time", "order_id", "user_id", "product_name", "department"]
    order = [F.col("event_time").desc()] + [F.col(c).asc() for c in cols[1:]]
    ranked = rank_top(flt.apply(lines).select(*cols), order, n)
    return ranked.select(F.col("rank").cast("int"), *cols)


LATEST_LINES_SQL = """
SELECT row_number() OVER (ORDER BY event_time DESC, order_id, user_id, product_name, department)::INT AS rank,
       event_time, order_id, user_id, product_name, department
FROM order_lines ORDER BY event_time DESC, order_id, user_id, product_name, department LIMIT 100
"""

FILTERED_LINES_SQL = "SELECT * FROM order_lines"
