"""The fact table that is queried by name, and restating stored facts."""

import datetime as dt
import re
import uuid

from basketflow.operators import enrich
from basketflow.schemas import FACT_COLUMNS, FACT_SCHEMA
from basketflow.session import run_folder

DAY = dt.datetime(2024, 5, 1, 12)
HEADERS = (
    "order_id long, user_id long, eval_set string, order_number int, order_dow int, order_hour_of_day int, "
    "days_since_prior_order double, loaded_at timestamp"
)
DIMENSION = "product_id long, product_name string, aisle string, department string"


def line(order, product, cart, hours=0, name="Old", user=1):
    return (DAY + dt.timedelta(hours=hours), order, user, "prior", 3, 2, 9, 1.5, product, cart, 1, name, "a", "d")


def test_restated_lines_follow_headers_and_catalog(spark):
    lines = spark.createDataFrame([
        line(1, 10, 1, hours=2), line(1, 10, 1, hours=1, name="Zed"), line(1, 10, 1, hours=1, name="Bee"), line(1, 10, 1, hours=1, name=None),
        line(1, 11, 2, name=" Kept "), line(2, 10, 1, user=7), line(2, 12, None, user=7), line(2, 12, None, user=7),
    ], FACT_SCHEMA)
    headers = spark.createDataFrame([(1, 5, "old", 1, 1, 1, 1.0, DAY), (1, 6, None, None, 4, 20, None, DAY + dt.timedelta(1))], HEADERS)
    dim = spark.createDataFrame([(10, "New", "x", "y"), (11, None, "x", "y")], DIMENSION)
    once = enrich.restate_facts(lines, headers, dim)
    rows = {(r.order_id, r.product_id, r.add_to_cart_order): tuple(r) for r in once.collect()}
    assert once.columns == FACT_COLUMNS and once.count() == len(rows) == 4
    assert rows[1, 10, 1] == (DAY + dt.timedelta(hours=1), 1, 6, "unknown", 0, 4, 20, 0.0, 10, 1, 1, "New", "x", "y")
    assert rows[1, 11, 2][2:8] == (6, "unknown", 0, 4, 20, 0.0) and rows[1, 11, 2][11:] == (" Kept ", "a", "d")
    assert rows[2, 10, 1] == line(2, 10, 1, user=7)[:11] + ("New", "x", "y")
    assert rows[2, 12, None] == line(2, 12, None, user=7)
    assert sorted(map(str, enrich.restate_facts(once, headers, dim).collect())) == sorted(map(str, once.collect()))


def test_ties_go_to_the_row_that_sorts_first(spark):
    lines = spark.createDataFrame([line(1, 10, 1, name=n) for n in ("b", None, "B", "é")], FACT_SCHEMA)
    only = enrich.restate_facts(lines, spark.createDataFrame([], HEADERS), spark.createDataFrame([], DIMENSION)).collect()
    assert [r.product_name for r in only] == ["B"]


def test_restating_deals_out_the_lines_by_order_once(spark, capsys):
    lines = spark.createDataFrame([], FACT_SCHEMA)
    enrich.restate_facts(lines, spark.createDataFrame([], HEADERS), spark.createDataFrame([], DIMENSION)).explain()
    plan = capsys.readouterr().out
    assert not re.search(r"hashpartitioning\(order_id#\d+L, product_id", plan)
