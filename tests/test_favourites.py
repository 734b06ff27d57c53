"""Frequent products from daily sketches, refreshed day by day."""

import datetime as dt

from pyspark.sql import functions as F

from basketflow.operators.favourites import TopProductSketches
from basketflow.session import run_folder
from basketflow.sources import tables
from tests import oracle


def test_refreshes_read_new_days_only_and_keep_the_error_bound(spark):
    lines = tables.order_lines(spark, oracle.data_dir("sf0.01")).select("user_id", "event_time", "product_name")
    store = TopProductSketches(spark, run_folder(spark, "sketches"))
    cut = dt.datetime(2026, 3, 1)
    old = lines.where(F.col("event_time") < F.lit(cut))
    days = lambda df: df.select(F.to_date("event_time")).distinct().count()
    assert store.refresh(old) == days(old)
    # Rows of stored days are gone from the input; the result must still count them.
    new = lines.where(F.col("event_time") >= F.lit(cut))
    assert store.refresh(new) == days(new) and store.refresh(lines) == 0
    exact = {}
    for r in lines.groupBy("user_id", "product_name").count().collect():
        exact.setdefault(r["user_id"], {})[r["product_name"]] = r["count"]
    found = {}
    for r in store.top_products().collect():
        found.setdefault(r.user_id, {})[r.product_name] = r.line_count
    assert found.keys() == exact.keys()
    for user, own in exact.items():
        total, ranked = sum(own.values()), sorted(own.values(), reverse=True)
        fifth = ranked[4] if len(ranked) > 4 else 0
        assert all(abs(n - own[name]) <= 0.01 * total for name, n in found[user].items())
        assert {name for name, n in own.items() if n > fifth + 0.02 * total} <= found[user].keys()
        assert all(own[name] >= fifth - 0.02 * total for name in found[user])
