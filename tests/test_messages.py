"""Message decoding against a plain-Python decoder of the same rules."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from basketflow.sources import messages as msg
from tests import oracle

DIGITS = re.compile(r"^[0-9]+$")


def python_decode(value: bytes):
    """(reason, fields) of one payload, by the decoding rules, in plain Python."""
    try:
        text = value.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None

    def ident(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, str) and DIGITS.match(v):
            return int(v)
        return None

    if obj.get("order_id") is None:
        return "missing_order_id", None
    if obj.get("product_id") is None:
        return "missing_product_id", None
    oid, pid = ident(obj["order_id"]), ident(obj["product_id"])
    if oid is None or pid is None:
        return "bad_id", None

    def integer(v):
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    ts = obj.get("event_time")
    when = None
    if isinstance(ts, str):
        try:
            when = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
            if when.tzinfo is None:
                when = when.replace(tzinfo=dt.timezone.utc)
            when = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
            when = when.replace(microsecond=when.microsecond // 1000 * 1000)
        except ValueError:
            when = None
    return None, (oid, pid, integer(obj.get("add_to_cart_order")), integer(obj.get("reordered")), when)


# Payloads made up for the test: quoted ids, decimals, nulls, arrays, junk.
HANDMADE = [
    b'{"order_id": 7, "product_id": "12", "add_to_cart_order": 3.0, "reordered": "1"}',
    b'{"product_id": 5, "order_id": "0012", "event_time": "2026-06-09T05:29:23.5819Z"}',
    b'{"order_id": 5, "product_id": 1e3}',
    b'{"order_id": "-5", "product_id": 3}',
    b'{"order_id": null, "product_id": 3}',
    b'{"order_id": 4}',
    b'[1, 2]',
    b'',
    b'\xff\xfe{"order_id": 1}',
    b'{"order_id": 8, "product_id": 9, "event_time": "not a time", "source": "app"}',
    b'{"order_id": 8, "product_id": 9, "event_time": "2026-06-09T05:29:23"}',
]


def _messages(spark, scale):
    if scale == "handmade":
        rows = [("t", 0, i, dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), None, v) for i, v in enumerate(HANDMADE)]
        return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"), rows
    path = f"{oracle.data_dir(scale)}/order_messages.parquet"
    t = pq.read_table(path).to_pylist()
    return spark.read.parquet(path), [(r["topic"], r["partition"], r["offset"], None, None, r["value"]) for r in t]


@pytest.mark.parametrize("scale", ["handmade", "sf0.001", "odd"])
def test_decode_and_quarantine_match_python(spark, scale):
    df, rows = _messages(spark, scale)
    expected_events, expected_bad = {}, {}
    for topic, part, off, _, _, value in rows:
        reason, fields = python_decode(value)
        if reason:
            expected_bad[(topic, part, off)] = reason
        else:
            expected_events[(topic, part, off)] = fields
    events = {
        (r.topic, r.partition, r.offset): (r.order_id, r.product_id, r.add_to_cart_order, r.reordered,
                                           r.event_time.replace(tzinfo=None) if r.event_time else None)
        for r in msg.decode_order_messages(df).collect()
    }
    bad = {(r.topic, r.partition, r.offset): r.reason for r in msg.quarantine_bad_messages(df).collect()}
    assert events == expected_events
    assert bad == expected_bad


def test_quarantine_keeps_payload_text(spark):
    df, _ = _messages(spark, "handmade")
    text = {r.offset: r.value for r in msg.quarantine_bad_messages(df).collect()}
    assert text[8] == "��" + '{"order_id": 1}'
    assert text[7] == ""
