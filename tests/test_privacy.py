"""Forgetting customers: no id is left, nothing else changes, and a repeated run changes nothing."""

import collections
import os

from pyspark.sql import functions as F

from basketflow.plans.privacy import forget_customers
from basketflow.sources.store import VersionedTable
from basketflow.sources.tables import read_table
from tests.oracle import data_root

TABLES = ("order_lines", "order_headers", "late_order_headers", "stored_profiles")


def rows(df):
    return collections.Counter(repr(tuple(r)) for r in df.collect())


def test_lapsed_customers_leave_every_table(spark, tmp_path):
    folder, root = os.path.join(data_root(), "odd"), str(tmp_path / "stores")
    profiles = read_table(spark, folder, "stored_profiles")
    lapsed = [r.user_id for r in profiles.where("segment = 'lapsed' AND user_id <> 0").collect()]
    assert lapsed
    facts = rows(forget_customers(spark, folder, store_dir=root))
    gone = F.col("user_id").isin(lapsed)
    for name in TABLES:
        before, newest = read_table(spark, folder, name), VersionedTable(spark, f"{root}/{name}").read()
        after = before if newest is None else newest
        assert after.where(gone).isEmpty()
        assert after.schema.simpleString() == before.schema.simpleString()
        if name == "stored_profiles":
            expected = before.where(~gone)
        else:
            expected = before.withColumn("user_id", F.when(~gone, F.col("user_id")).when(gone, 0 if name == "order_lines" else None))
        assert rows(after) == rows(expected), name
        if name == "order_lines":
            assert rows(after) == facts
    versions = [VersionedTable(spark, f"{root}/{name}").latest_version() for name in TABLES]
    assert rows(forget_customers(spark, folder, store_dir=root)) == facts
    assert versions == [VersionedTable(spark, f"{root}/{name}").latest_version() for name in TABLES]


def test_nobody_to_forget_writes_nothing(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    for ids in ([], [0], [987654321987]):
        facts = forget_customers(spark, folder, ids, str(tmp_path / "none"))
        assert rows(facts) == rows(read_table(spark, folder, "order_lines"))
    assert not (tmp_path / "none").exists()
