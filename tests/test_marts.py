"""The mart refresh: one pass over the facts, upserts into the stores, the refresh record."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketflow.operators import marts
from basketflow.operators.mart_groups import LineGroups
from basketflow.plans import marts as jobs
from basketflow.session import run_folder
from basketflow.sources import tables
from basketflow.sources.store import VersionedTable, upsert
from tests import oracle

MARTS = ["customer_profiles", "product_stats", "department_performance", "temporal_patterns"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_marts_from_one_pass_equal_those_computed_alone(spark, scale):
    lines = tables.order_lines(spark, oracle.data_dir(scale))
    groups = LineGroups(lines, run_folder(spark, "groups"))
    for name in MARTS:
        together, alone = getattr(groups, name)(), getattr(marts, name)(lines)
        assert together.columns == alone.columns
        assert [f.dataType for f in together.schema] == [f.dataType for f in alone.schema]
        assert together.exceptAll(alone).isEmpty() and alone.exceptAll(together).isEmpty(), name


def test_refresh_upserts_every_mart_and_keeps_stored_customers(spark):
    folder, root = oracle.data_dir("sf0.001"), run_folder(spark, "marts")
    at = dt.datetime(2026, 7, 1, 12, tzinfo=dt.timezone.utc)
    lines, stored = tables.order_lines(spark, folder), tables.stored_profiles(spark, folder)
    record = {r["mart"]: r for r in jobs.refresh_marts(spark, folder, root, at).collect()}
    keys = {"customers": "user_id", "products": "product_id", "departments": "department"}
    counts = {m: lines.select(k).distinct().count() for m, k in keys.items()}
    counts["patterns"] = lines.select("dow", "hour").distinct().count()
    assert {m: r["rows"] for m, r in record.items()} == counts
    assert len({r["refreshed_at"] for r in record.values()}) == 1

    customers = VersionedTable(spark, f"{root}/customers").read()
    users = {r[0] for r in lines.select("user_id").union(stored.select("user_id")).distinct().collect()}
    assert {r["user_id"] for r in customers.collect()} == users
    left = customers.join(lines, "user_id", "left_anti").drop("updated_at")
    assert left.exceptAll(stored.select(left.columns)).isEmpty()

    inventory = {r["mart"]: r for r in jobs.inventory_of(spark, root).collect()}
    assert inventory["customers"]["row_count"] == len(users) and inventory["products"]["row_count"] == counts["products"]
    assert inventory["customers"]["sample_key"] == str(min(users))
    # A second refresh finds every key and adds none.
    jobs.refresh_marts(spark, folder, root, at + dt.timedelta(hours=1))
    log = VersionedTable(spark, f"{root}/products").history().orderBy("version").collect()
    assert [r["inserted"] for r in log] == [counts["products"], 0]


def test_profile_upsert_updates_known_users_and_keeps_their_segment(spark):
    folder = oracle.data_dir("sf0.001")
    merged = {r["user_id"]: r for r in jobs.upsert_customer_profiles(spark, folder).collect()}
    fresh = {r["user_id"]: r for r in marts.customer_profiles(tables.order_lines(spark, folder)).collect()}
    for old in tables.stored_profiles(spark, folder).collect():
        now = merged[old["user_id"]]
        assert now["segment"] == old["segment"]
        assert now["item_count"] == fresh.get(old["user_id"], old)["item_count"]
    assert merged.keys() >= fresh.keys()


def test_approximate_top_products_keep_their_error_bound(spark):
    lines = tables.order_lines(spark, oracle.data_dir("sf0.01"))
    exact = {}
    for r in lines.groupBy("user_id", "product_name").count().collect():
        exact.setdefault(r["user_id"], {})[r["product_name"]] = r["count"]
    for r in marts.approx_customer_top_products(lines).groupBy("user_id").agg(F.collect_list(F.struct("product_name", "line_count")).alias("top")).collect():
        own = exact[r["user_id"]]
        total, fifth = sum(own.values()), sorted(own.values(), reverse=True)[:5][-1] if len(own) >= 5 else 0
        assert all(abs(t["line_count"] - own[t["product_name"]]) <= 0.01 * total for t in r["top"])
        assert {n for n, c in own.items() if c > fifth + 0.02 * total} <= {t["product_name"] for t in r["top"]}


def test_lines_enter_the_department_mart_once_for_each_count(spark, capsys):
    lines = spark.createDataFrame([], "order_id long, product_id long, user_id long, department string, reordered int")
    marts.department_performance(lines).explain()
    assert "Expand" not in capsys.readouterr().out


def test_groups_hold_only_what_their_marts_need(spark):
    groups = LineGroups(tables.order_lines(spark, oracle.data_dir("sf0.001")), run_folder(spark, "groups"))
    assert groups.part("order_product").columns == ["order_id", "product_id", "lines"]
    assert groups.part("order_department").columns == ["order_id", "department", "lines", "reordered"]


def test_lines_are_shuffled_once_for_the_sizes_and_groups_of_orders(spark, capsys):
    groups = LineGroups(tables.order_lines(spark, oracle.data_dir("sf0.001")), run_folder(spark, "groups"))
    groups._baskets("order_department").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_upsert_computes_the_new_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(key):
        computed.add(1)
        return key

    rows = spark.range(5).select(F.udf(seen, "long")("id").alias("id"))
    store = VersionedTable(spark, run_folder(spark, "store"))
    assert upsert(store, rows, ["id"])["inserted"] == 5
    assert computed.value == 5
    assert upsert(store, rows.where("id < 0"), ["id"])["version"] == 1
