"""Aggregate marts over the fact lines: customers, products, departments, weekday x hour.

Basket size means the number of fact rows of an order in the whole table. The
marts need it weighted by lines (the mean basket size over a group's rows),
which equals sum(n x size) / sum(n) over the group's (order, group) line
counts ``n``. Each mart therefore first reduces lines to one row per
(order, group key) with a partial aggregate, and attaches the order's size
with a window over those few rows per order, so no full-line window and no
second scan is needed, and a hot order stays a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import rounded_ratio
from basketflow.functions.ranking import rank_within




def _with_order_size(groups: DataFrame) -> DataFrame:
    """Add ``_size``, the order's total line count, to per-(order, key) counts ``_n``."""
    return groups.withColumn("_size", F.sum("_n").over(Window.partitionBy("order_id")))


def order_sizes(lines: DataFrame) -> DataFrame:
    """Line count per order, copies included."""
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size"))


def with_basket_size(lines: DataFrame) -> DataFrame:
    """Each fact line with the size of its whole order.

    A join to per-order counts rather than a window over all lines: the join
    lets adaptive execution split a hot order across tasks, and broadcast the
    counts when they turn out small.
    """
    return lines.select("event_time", "order_id", "user_id", "product_id", "add_to_cart_order").join(
        order_sizes(lines), "order_id"
    ).select("event_time", "order_id", "user_id", "product_id", "add_to_cart_order", "basket_size")


def customer_reorder_intervals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer: orders, median days between them, and the share that reorders something.

    ``headers`` has one current row per order; orders without a customer are
    left out. Lines are first reduced to one row per order.
    """
    baskets = lines.groupBy("order_id").agg(F.max("reordered").alias("_again"))
    orders = headers.where(F.col("user_id").isNotNull()).join(baskets, "order_id", "left")
    again = F.count_if(F.col("_again") == 1)
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.median("days_since_prior_order").alias("median_days"),
        F.count("_again").alias("orders_with_lines"),
        again.alias("_reordering"),
    ).select(
        "user_id", "order_count", "median_days", "orders_with_lines",
        rounded_ratio(F.col("_reordering") * 100, "orders_with_lines").alias("reorder_pct"),
    )


WITH_BASKET_SIZE_SQL = """
SELECT event_time, order_id, user_id, product_id, add_to_cart_order,
       (count(*) OVER (PARTITION BY order_id))::BIGINT AS basket_size
FROM order_lines
"""


def customer_profile_core(lines: DataFrame) -> DataFrame:
    """Per user: orders, lines, line-weighted basket, last order number, time range, reorder rate."""
    pairs = lines.groupBy("order_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("order_number").alias("_last"),
        F.min("event_time").alias("_first_t"),
        F.max("event_time").alias("_last_t"),
        F.sum("reordered").alias("_re"),
    )
    users = _with_order_size(pairs).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_n").alias("item_count"),
        F.sum(F.col("_n") * F.col("_size")).alias("_weighted"),
        F.max("_last").alias("last_order_number"),
        F.min("_first_t").alias("first_seen"),
        F.max("_last_t").alias("last_seen"),
        F.sum("_re").alias("_re"),
    )
    return users.select(
        "user_id",
        "order_count",
        F.col("item_count").cast("long"),
        rounded_ratio("_weighted", "item_count").alias("avg_basket"),
        F.col("last_order_number").cast("int"),
        "first_seen",
        "last_seen",
        rounded_ratio(F.col("_re") * 100, "item_count").alias("reorder_rate"),
    )


def customer_departments(lines: DataFrame) -> DataFrame:
    """Each user's departments ranked by line count, ties by name."""
    counts = lines.groupBy("user_id", "department").agg(F.count(F.lit(1)).alias("line_count"))
    ranked = rank_within(counts, ["user_id"], [F.col("line_count").desc(), F.col("department").asc()], None)
    return ranked.select("user_id", "department", "line_count", F.col("rank").cast("int"))


CUSTOMER_DEPARTMENTS_SQL = """
SELECT user_id, department, count(*)::BIGINT AS line_count,
       (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, department))::INT AS rank
FROM order_lines GROUP BY user_id, department
"""


def customer_top_products(lines: DataFrame, n: int = 5) -> DataFrame:
    """Each user's ``n`` most frequent product names, exact, ties by name.

    The per-group limit runs before the shuffle as well as after it, so at
    most ``n`` names per user and task cross the network.
    """
    counts = lines.groupBy("user_id", "product_name").agg(F.count(F.lit(1)).alias("line_count"))
    ranked = rank_within(counts, ["user_id"], [F.col("line_count").desc(), F.col("product_name").asc()], n)
    return ranked.select("user_id", F.col("rank").cast("int"), "product_name", "line_count")


CUSTOMER_TOP_PRODUCTS_SQL = """
SELECT user_id, rank, product_name, line_count FROM (
  SELECT user_id, product_name, count(*)::BIGINT AS line_count,
         (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_name))::INT AS rank
  FROM order_lines GROUP BY user_id, product_name) WHERE rank <= 5
"""


def approx_customer_top_products(lines: DataFrame, n: int = 5, max_items: int = 1024) -> DataFrame:
    """Each user's top ``n`` names by a mergeable frequent-items sketch.

    ``approx_top_k`` keeps at most ``max_items`` counters per user, so a user
    with a huge history costs bounded memory; counts are within about
    3.5 / max_items of the user's line count. Sketches merge across tasks
    like any partial aggregate.
    """
    sketch = F.call_function("approx_top_k", F.col("product_name"), F.lit(n), F.lit(max_items))
    tops = lines.groupBy("user_id").agg(sketch.alias("_top"))
    items = tops.select("user_id", F.inline("_top")).select(
        "user_id", F.col("item").alias("product_name"), F.col("count").cast("long").alias("line_count")
    )
    ranked = rank_within(items, ["user_id"], [F.col("line_count").desc(), F.col("product_name").asc()], n)
    return ranked.select("user_id", F.col("rank").cast("int"), "product_name", "line_count")


def _sorted_names(col: str, key) -> F.Column:
    return F.transform(F.array_sort(F.collect_list(F.struct(key.alias("k"), F.col(col).alias("v")))), lambda x: x["v"])


def customer_profiles(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Customer mart: the profile core plus ranked departments and top product names."""
    core = customer_profile_core(lines)
    deps = (
        lines.groupBy("user_id", "department")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("user_id")
        .agg(_sorted_names("department", -F.col("_c")).alias("departments"))
    )
    tops = (
        customer_top_products(lines, top_n)
        .groupBy("user_id")
        .agg(_sorted_names("product_name", F.col("rank")).alias("top_products"))
    )
    return core.join(deps, "user_id", "left").join(tops, "user_id", "left").select(
        "user_id",
        "order_count",
        "item_count",
        "avg_basket",
        "last_order_number",
        "first_seen",
        "last_seen",
        "reorder_rate",
        "departments",
        "top_products",
    )


CUSTOMER_PROFILE_CORE_SQL = """
WITH pairs AS (
  SELECT order_id, user_id, count(*) AS n, max(order_number) AS last_no, min(event_time) AS ft,
         max(event_time) AS lt, sum(reordered) AS re FROM order_lines GROUP BY order_id, user_id),
sized AS (SELECT *, sum(n) OVER (PARTITION BY order_id) AS size FROM pairs)
SELECT user_id, count(*)::BIGINT AS order_count, sum(n)::BIGINT AS item_count,
       round_even(100.0 * sum(n * size) / sum(n), 0) / 100 AS avg_basket,
       max(last_no)::INT AS last_order_number, min(ft) AS first_seen, max(lt) AS last_seen,
       round_even(100.0 * 100 * sum(re) / sum(n), 0) / 100 AS reorder_rate
FROM sized GROUP BY user_id
"""

CUSTOMER_PROFILES_SQL = """
WITH core AS (""" + CUSTOMER_PROFILE_CORE_SQL + """),
deps AS (SELECT user_id, list(department ORDER BY c DESC, department) AS departments
         FROM (SELECT user_id, department, count(*) AS c FROM order_lines GROUP BY user_id, department) GROUP BY user_id),
tops AS (SELECT user_id, list(product_name ORDER BY c DESC, product_name) AS top_products FROM (
           SELECT user_id, product_name, c, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, product_name) AS r
           FROM (SELECT user_id, product_name, count(*) AS c FROM order_lines GROUP BY user_id, product_name))
         WHERE r <= 5 GROUP BY user_id)
SELECT core.*, deps.departments, tops.top_products FROM core
LEFT JOIN deps USING (user_id) LEFT JOIN tops USING (user_id)
"""


def product_stats(lines: DataFrame) -> DataFrame:
    """Product mart: labels of the latest line, sales, reach, reorder rate, mean cart position.

    Labels come from the product's row with the latest ``event_time``; among
    tied rows the greatest (product_name, aisle, department). The counts are
    one hash aggregate with fixed-width buffers, and so is the latest time of
    each spelling of a product's labels; the labels are then picked among these
    few rows, so no sort-based aggregate runs over all lines.
    """
    names = ["product_name", "aisle", "department"]
    agg = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("user_id").alias("customer_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("reordered").alias("_re"),
        F.sum("add_to_cart_order").alias("_pos"),
    )
    spellings = lines.groupBy("product_id", *names).agg(F.max("event_time").alias("_latest_t"))
    labels = spellings.groupBy("product_id").agg(F.max(F.struct("_latest_t", *names)).alias("_l"))
    return agg.join(labels, "product_id").select(
        "product_id",
        F.col("_l.product_name").alias("product_name"),
        F.col("_l.aisle").alias("aisle"),
        F.col("_l.department").alias("department"),
        "sales",
        "customer_count",
        "order_count",
        rounded_ratio(F.col("_re") * 100, "sales").alias("reorder_rate"),
        rounded_ratio("_pos", "sales").alias("avg_cart_position"),
    )


PRODUCT_STATS_SQL = """
SELECT product_id,
       arg_max(product_name, (event_time, product_name, aisle, department)) AS product_name,
       arg_max(aisle, (event_time, product_name, aisle, department)) AS aisle,
       arg_max(department, (event_time, product_name, aisle, department)) AS department,
       count(*)::BIGINT AS sales, count(DISTINCT user_id)::BIGINT AS customer_count,
       count(DISTINCT order_id)::BIGINT AS order_count,
       round_even(10000.0 * sum(reordered) / count(*), 0) / 100 AS reorder_rate,
       round_even(100.0 * sum(add_to_cart_order) / count(*), 0) / 100 AS avg_cart_position
FROM order_lines GROUP BY product_id
"""


def department_performance(lines: DataFrame) -> DataFrame:
    """Department mart: sales, distinct products, customers and orders, reorder rate, basket size.

    The basket size counts lines of other departments too: it is the mean,
    over the department's lines, of their whole order's size. Products,
    customers and orders are told apart one by one: counted in one aggregate,
    every line would enter it once for each of them.
    """
    per_order = lines.groupBy("order_id", "department").agg(F.count(F.lit(1)).alias("_n"), F.sum("reordered").alias("_re"))
    orders = _with_order_size(per_order).groupBy("department").agg(
        F.sum("_n").alias("sales"),
        F.count("order_id").alias("order_count"),
        F.sum("_re").alias("_re"),
        F.sum(F.col("_n") * F.col("_size")).alias("_weighted"),
    )
    each = lambda key, name: lines.select("department", key).distinct().groupBy("department").agg(F.count(key).alias(name))
    return orders.join(each("product_id", "product_count"), "department").join(each("user_id", "customer_count"), "department").select(
        "department",
        "sales",
        "product_count",
        "customer_count",
        "order_count",
        rounded_ratio(F.col("_re") * 100, "sales").alias("reorder_rate"),
        rounded_ratio("_weighted", "sales").alias("avg_basket"),
    )


DEPARTMENT_PERFORMANCE_SQL = """
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS size FROM order_lines)
SELECT department, count(*)::BIGINT AS sales, count(DISTINCT product_id)::BIGINT AS product_count,
       count(DISTINCT user_id)::BIGINT AS customer_count, count(DISTINCT order_id)::BIGINT AS order_count,
       round_even(10000.0 * sum(reordered) / count(*), 0) / 100 AS reorder_rate,
       round_even(100.0 * sum(size) / count(*), 0) / 100 AS avg_basket
FROM sized GROUP BY department
"""


def temporal_patterns(lines: DataFrame) -> DataFrame:
    """Per original (dow, hour): distinct orders, lines and line-weighted basket size."""
    per_order = lines.groupBy("order_id", "dow", "hour").agg(F.count(F.lit(1)).alias("_n"))
    pat = _with_order_size(per_order).groupBy("dow", "hour").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_n").alias("item_count"),
        F.sum(F.col("_n") * F.col("_size")).alias("_weighted"),
    )
    return pat.select(
        F.concat_ws("_", F.col("dow").cast("string"), F.col("hour").cast("string")).alias("pattern_id"),
        "dow",
        "hour",
        "order_count",
        F.col("item_count").cast("long"),
        rounded_ratio("_weighted", "item_count").alias("avg_basket"),
    )


TEMPORAL_PATTERNS_SQL = """
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS size FROM order_lines)
SELECT CAST(dow AS VARCHAR) || '_' || CAST(hour AS VARCHAR) AS pattern_id, dow, hour,
       count(DISTINCT order_id)::BIGINT AS order_count, count(*)::BIGINT AS item_count,
       round_even(100.0 * sum(size) / count(*), 0) / 100 AS avg_basket
FROM sized GROUP BY dow, hour
"""
