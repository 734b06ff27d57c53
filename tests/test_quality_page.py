"""The page's shared counts give the same figures as each check on its own."""

import datetime as dt

from pyspark.sql import functions as F

from basketflow.operators import quality


def test_counts_agree_with_the_checks(spark):
    day = lambda n: dt.datetime(2026, 5, n, 23, 59)
    rows = [(1, 10, 5, day(1)), (1, 10, 5, day(1)), (1, 10, 6, day(2)), (2, 10, None, day(2)), (None, 11, 6, None), (3, None, 7, day(4))]
    for given in (rows, []):
        lines = spark.createDataFrame(given, "order_id long, user_id long, product_id long, event_time timestamp")
        counts, n = quality.PageCounts(lines), F.col("lines")
        pairs = [
            (counts.quality_overview(), quality.quality_overview(lines)),
            (counts.column_completeness(), quality.column_completeness(lines)),
            (quality.oversized_baskets(counts.orders, 1, each=n), quality.oversized_baskets(lines, 1)),
            (quality.hyperactive_customers(counts.orders, 1, each=n), quality.hyperactive_customers(lines, 1)),
            (quality.daily_orders(counts.orders), quality.daily_orders(lines)),
            (quality.freshness(counts.orders, day(5)), quality.freshness(lines, day(5))),
        ]
        for shared, own in pairs:
            assert shared.columns == own.columns and shared.collect() == own.collect()
