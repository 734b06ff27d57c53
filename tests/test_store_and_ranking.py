"""Versioned keyed stores, upserts, and distributed ranking."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from basketflow.functions import global_rank, rank_top
from basketflow.sources.store import VersionedTable, upsert


def test_upsert_inserts_changes_and_keeps(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = VersionedTable(spark, root)
    store.write(spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, 30, "c")], "user_id long, n long, segment string"))
    new = spark.createDataFrame([(1, 11), (2, 20), (4, 40)], "user_id long, n long")
    res = upsert(store, new, ["user_id"])
    assert (res["inserted"], res["changed"]) == (1, 1)
    got = {r.user_id: (r.n, r.segment) for r in store.read().collect()}
    assert got == {1: (11, "a"), 2: (20, "b"), 3: (30, "c"), 4: (40, None)}
    again = upsert(store, new, ["user_id"])
    assert (again["inserted"], again["changed"]) == (0, 0)
    assert {r.user_id: (r.n, r.segment) for r in store.read().collect()} == got
    before = store.latest_version()
    empty = upsert(store, new.limit(0), ["user_id"])
    assert empty["inserted"] == 0 and store.latest_version() == before


def test_global_rank_matches_python_sort(spark):
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rnd = random.Random(7)
    vals = [(i, rnd.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(vals, "id long, v long").repartition(7)
    ranked = global_rank(df, [F.col("v").desc(), F.col("id").asc()], "r")
    got = [r.id for r in ranked.orderBy("r").collect()]
    assert got == [i for i, _ in sorted(vals, key=lambda t: (-t[1], t[0]))]
    assert [r.r for r in ranked.orderBy("r").collect()] == list(range(1, 2001))


def test_rank_top_small_and_unbounded(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(100)], "id long, v long")
    top = rank_top(df, [F.col("v").desc(), F.col("id").asc()], 3)
    assert [(r.rank, r.id) for r in top.orderBy("rank").collect()] == [(1, 4), (2, 9), (3, 14)]
    everything = rank_top(df, [F.col("id").asc()], None)
    assert everything.count() == 100


def test_results_ignore_partitioning(spark):
    from basketflow.operators import marts
    from basketflow.sources import tables
    from tests import oracle

    lines = tables.order_lines(spark, oracle.data_dir("sf0.001"))
    a = {r.user_id: r.asDict() for r in marts.customer_profiles(lines).collect()}
    b = {r.user_id: r.asDict() for r in marts.customer_profiles(lines.repartition(13, "product_id")).collect()}
    assert a == b
