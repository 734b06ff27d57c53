"""Each customer's frequent products from stored daily sketches.

``TopProductSketches`` keeps one frequent-items sketch per customer and day.
A refresh only reads the days it has not stored yet; the estimate merges a
customer's sketches, so the history is never counted again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.ranking import rank_within
from basketflow.sources.store import VersionedTable

# Counters of a sketch; counts are within about 3.5 / COUNTERS of a customer's lines.
COUNTERS = 1024


class TopProductSketches:
    """Sketches under ``root``: a folder per refresh, and a log of the days that are stored."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.days = VersionedTable(spark, f"{root}/days")

    def refresh(self, lines: DataFrame) -> int:
        """Add sketches of the complete days of ``lines`` that are not stored yet; returns how many days.

        ``lines`` must hold whole days only. The day range becomes a filter on
        ``event_time``, so the scan skips what is older.
        """
        stored = self.days.read()
        last = None if stored is None else stored.agg(F.max("day")).first()[0]
        new = lines if last is None else lines.where(F.col("event_time") >= F.date_add(F.lit(last), 1).cast("timestamp"))
        sketch = F.call_function("approx_top_k_accumulate", F.col("product_name"), F.lit(COUNTERS))
        daily = new.groupBy("user_id", F.to_date("event_time").alias("day")).agg(sketch.alias("sketch"))
        # Sketches of a refresh that was interrupted before its days were logged are never read.
        folder = f"sketches-{uuid.uuid4().hex[:12]}"
        daily.write.parquet(f"{self.root}/{folder}")
        added = self.spark.read.parquet(f"{self.root}/{folder}").select("day").distinct().withColumn("folder", F.lit(folder))
        count = added.count()
        if count:
            self.days.write(added if stored is None else stored.unionByName(added))
        return count

    def top_products(self, n: int = 5) -> DataFrame:
        """Each customer's ``n`` most frequent product names, with estimated line counts, ties by name."""
        folders = [r["folder"] for r in self.days.read().select("folder").distinct().collect()]
        sketches = self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in folders])
        merged = sketches.groupBy("user_id").agg(F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(COUNTERS)).alias("sketch"))
        top = merged.select("user_id", F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(n))))
        counts = top.select("user_id", F.col("item").alias("product_name"), F.col("count").cast("long").alias("line_count"))
        ranked = rank_within(counts, ["user_id"], [F.col("line_count").desc(), F.col("product_name").asc()], n)
        return ranked.select("user_id", F.col("rank").cast("int"), "product_name", "line_count")
