"""All four marts from one pass over the fact lines.

The facts are read once, into a compact copy of what the marts need, and each
mart is put together from a few groups of these lines. Most lines are nearly
alone in their group, so grouping them before the shuffle would fill a task's
memory and save little. They are dealt out by order or by customer instead,
and the later steps within an order or customer need no other shuffle. The
marts equal those of ``operators.marts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import rounded_ratio
from basketflow.functions.ranking import rank_within

LABELS = ["product_name", "aisle", "department"]
# Each group's keys, and what is summed up in it besides its lines.
GROUPS = {
    "order_user": (["order_id", "user_id"], ["reordered", "last_number", "first_time", "last_time"]),
    "order_department": (["order_id", "department"], ["reordered"]),
    "order_time": (["order_id", "dow", "hour"], []),
    "order_product": (["order_id", "product_id"], []),
    "user_department": (["user_id", "department"], []),
    "user_name": (["user_id", "product_name"], []),
    "user_product": (["user_id", "product_id"], []),
    "labels": (["product_id", *LABELS], ["reordered", "positions", "last_time"]),
}
SOURCES = {
    "reordered": (F.sum, "reordered"),
    "positions": (F.sum, "add_to_cart_order"),
    "last_number": (F.max, "order_number"),
    "first_time": (F.min, "event_time"),
    "last_time": (F.max, "event_time"),
}


# What the marts need of a line.
COLUMNS = ["order_id", "user_id", "product_id", "dow", "hour", *LABELS, "reordered", "add_to_cart_order", "order_number", "event_time"]


class LineGroups:
    """The fact lines, written once as the marts need them, and their groups."""

    def __init__(self, lines: DataFrame, path: str):
        lines.select(*COLUMNS).write.option("compression", "zstd").parquet(path)
        self.lines = lines.sparkSession.read.parquet(path)

    def part(self, name: str) -> DataFrame:
        """Line counts of a group's keys, with its sums and times."""
        keys, sums = GROUPS[name]
        # Products are few, and their lines are summed up before they are shuffled.
        dealt = self.lines if keys[0] == "product_id" else self.lines.repartition(keys[0])
        totals = [SOURCES[s][0](SOURCES[s][1]).alias(s) for s in sums]
        return dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), *totals)

    def _baskets(self, name: str) -> DataFrame:
        """Groups within orders, with ``weighted``: their lines times the lines of the whole order."""
        size = F.sum("lines").over(Window.partitionBy("order_id"))
        return self.part(name).withColumn("weighted", F.col("lines") * size)

    def customer_profiles(self, top_n: int = 5) -> DataFrame:
        core = self._baskets("order_user").groupBy("user_id").agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("lines").cast("long").alias("item_count"),
            rounded_ratio(F.sum("weighted"), F.sum("lines")).alias("avg_basket"),
            F.max("last_number").cast("int").alias("last_order_number"),
            F.min("first_time").alias("first_seen"),
            F.max("last_time").alias("last_seen"),
            rounded_ratio(F.sum("reordered") * 100, F.sum("lines")).alias("reorder_rate"),
        )

        def names(name: str, column: str, out: str, n: int | None) -> DataFrame:
            best = rank_within(self.part(name), ["user_id"], [F.col("lines").desc(), F.col(column).asc()], n, "place")
            ordered = F.array_sort(F.collect_list(F.struct("place", column)))
            return best.groupBy("user_id").agg(F.transform(ordered, lambda x: x[column]).alias(out))

        return core.join(names("user_department", "department", "departments", None), "user_id", "left").join(
            names("user_name", "product_name", "top_products", top_n), "user_id", "left"
        )

    def product_stats(self) -> DataFrame:
        latest = F.max_by(F.struct(*LABELS), F.struct("last_time", *LABELS)).alias("label")
        products = self.part("labels").groupBy("product_id").agg(
            latest, F.sum("lines").alias("sales"), F.sum("reordered").alias("reordered"), F.sum("positions").alias("positions")
        ).select("product_id", "label.*", "sales", "reordered", "positions")
        buyers = self.part("user_product").groupBy("product_id").agg(F.count(F.lit(1)).alias("customer_count"))
        orders = self.part("order_product").groupBy("product_id").agg(F.count(F.lit(1)).alias("order_count"))
        return products.join(buyers, "product_id").join(orders, "product_id").select(
            "product_id", *LABELS, "sales", "customer_count", "order_count",
            rounded_ratio(F.col("reordered") * 100, "sales").alias("reorder_rate"),
            rounded_ratio("positions", "sales").alias("avg_cart_position"),
        )

    def department_performance(self) -> DataFrame:
        orders = self._baskets("order_department").groupBy("department").agg(
            F.sum("lines").alias("sales"),
            F.count(F.lit(1)).alias("order_count"),
            rounded_ratio(F.sum("reordered") * 100, F.sum("lines")).alias("reorder_rate"),
            rounded_ratio(F.sum("weighted"), F.sum("lines")).alias("avg_basket"),
        )
        products = self.part("labels").groupBy("department").agg(F.count_distinct("product_id").alias("product_count"))
        customers = self.part("user_department").groupBy("department").agg(F.count(F.lit(1)).alias("customer_count"))
        return orders.join(products, "department").join(customers, "department").select(
            "department", "sales", "product_count", "customer_count", "order_count", "reorder_rate", "avg_basket"
        )

    def temporal_patterns(self) -> DataFrame:
        return self._baskets("order_time").groupBy("dow", "hour").agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("lines").cast("long").alias("item_count"),
            rounded_ratio(F.sum("weighted"), F.sum("lines")).alias("avg_basket"),
        ).select(F.concat_ws("_", "dow", "hour").alias("pattern_id"), "dow", "hour", "order_count", "item_count", "avg_basket")
