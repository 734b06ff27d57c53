"""Interrupted, repeated and empty writes, and the replay of live rejects."""

import datetime as dt
import json

import pytest

from basketflow.operators import forecast, marts
from basketflow.schemas import MESSAGE_SCHEMA
from basketflow.session import run_folder
from basketflow.sources import messages
from basketflow.sources.store import VersionedTable

DAY = dt.datetime(2026, 6, 1, 12)
HEADERS = (
    "order_id long, user_id long, eval_set string, order_number int, order_dow int, order_hour_of_day int, "
    "days_since_prior_order float, loaded_at timestamp"
)


def message(offset, value, at=DAY):
    return ("order_lines_live", 0, offset, at, b"1", value if isinstance(value, bytes) else json.dumps(value).encode())


def batch(spark, *rows):
    return spark.createDataFrame(list(rows), MESSAGE_SCHEMA)


def header(order_id, loaded_at, hour=9):
    return (order_id, 7, "prior", 1, 2, hour, 3.0, loaded_at)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(2, "Tea", "drinks", "pantry")], "product_id long, product_name string, aisle string, department string")


# Payloads made up for the test.
@pytest.mark.parametrize("value, usable", [
    (b'{"order_id":1,"product_id":2}', True),
    (b' {"order_id":1,"product_id":2} ', True),
    (b'{"order_id":1,"product_id":2} x', False),
    (b'{"order_id":1,"product_id":2},"end"', False),
    (b'{"order_id":1,"product_id":2},"end"] junk', False),
    (b'{"order_id":"x","product_id":2,"order_id":1}', True),
    (b'{"order_id":1,"product_id":2}{}', False),
    (b'{"order_id":"12\\n","product_id":2}', False),
    (b'[1]', False),
])
def test_only_whole_objects_with_plain_ids_are_events(spark, value, usable):
    assert messages.decode_order_messages(batch(spark, message(1, value))).count() == int(usable)


def test_a_time_without_a_date_is_unreadable(spark):
    rows = batch(spark, message(1, {"order_id": 1, "product_id": 2, "event_time": "12:30"}),
                 message(2, {"order_id": 1, "product_id": 2, "event_time": "2026-06-01T12:30:00Z"}))
    got = {r["offset"]: r["event_time"] for r in messages.decode_order_messages(rows).collect()}
    assert got == {1: None, 2: dt.datetime(2026, 6, 1, 12, 30)}


def test_interrupted_version_blocks_nothing(spark, monkeypatch):
    table = VersionedTable(spark, run_folder(spark, "store"))
    table.write(spark.range(1))
    with monkeypatch.context() as m:
        m.setattr(spark, "createDataFrame", lambda *a: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError):
            table.write(spark.range(2))
    assert table.read().count() == 1
    table.write(spark.range(3))
    assert table.read().count() == 3


def test_weekly_demand_fills_quiet_weeks(spark):
    rows = [("pantry", "tea", dt.datetime(2026, 6, 7, 23), 1), ("pantry", "tea", dt.datetime(2026, 6, 7, 22), 1),
            ("dairy", "milk", dt.datetime(2026, 6, 15, 0), 2)]
    got = forecast.department_demand_weekly(spark.createDataFrame(rows, "department string, aisle string, event_time timestamp, order_id long"))
    weeks = [dt.date(2026, 6, 1), dt.date(2026, 6, 8), dt.date(2026, 6, 15)]
    assert sorted(map(tuple, got.collect())) == [
        *(("dairy", "milk", w, n, n) for w, n in zip(weeks, (0, 0, 1))), *(("pantry", "tea", w, *n) for w, n in zip(weeks, ((2, 1), (0, 0), (0, 0))))
    ]


def test_reorder_intervals(spark):
    headers = spark.createDataFrame([(1, 7, None), (2, 7, 4.0), (3, 7, 9.0), (4, 8, None), (5, None, 1.0)], "order_id long, user_id long, days_since_prior_order float")
    lines = spark.createDataFrame([(1, 0), (1, 0), (2, 1), (2, 0), (3, 0), (9, 1)], "order_id long, reordered int")
    got = marts.customer_reorder_intervals(headers, lines).orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [(7, 3, 6.5, 3, 33.33), (8, 1, None, 0, None)]
