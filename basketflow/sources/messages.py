"""Decoding raw order-line messages.

A message carries a UTF-8 JSON object with ``order_id`` and ``product_id``
(required) and optional ``add_to_cart_order``, ``reordered`` and
``event_time``. The payload is parsed once into a VARIANT, which keeps JSON
types, so a JSON integer, a quoted id, a decimal and a null are told apart
without any Python code. Each message gets a reject reason or the decoded
fields of the fixed event schema.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

META_COLUMNS = ["topic", "partition", "offset", "timestamp"]
ID_FIELDS = ["order_id", "product_id"]
INT_FIELDS = ["add_to_cart_order", "reordered"]
TIME_FIELD = "event_time"
PAYLOAD_FIELDS = ID_FIELDS + INT_FIELDS + [TIME_FIELD]

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_DIGITS = r"^[0-9]+\z"
_FULL_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

REASONS = ("malformed", "missing_order_id", "missing_product_id", "bad_id")


def _field_type(name: str) -> Column:
    return F.col(f"_t_{name}")


def parse_messages(messages: DataFrame) -> DataFrame:
    """All messages with their payload decoded and a reject reason.

    Output: the metadata columns, ``value_text`` (the payload as text with
    invalid UTF-8 replaced by U+FFFD), ``is_object``, the five decoded fields
    (NULL where absent, null or of the wrong type), ``<field>_present`` flags
    for the two ids, and ``reason`` (NULL for a usable event). Where an object
    repeats a key, its last value counts (``session.prepare`` allows such objects).
    """
    text = F.col("value").cast("string")
    mark = uuid.uuid4().hex
    stage1 = messages.select(
        *META_COLUMNS,
        F.make_valid_utf8(text).alias("value_text"),
        # The parser stops after the first value. Inside an array that ends with
        # a mark no payload can know, anything that follows the payload shows.
        F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]')))).alias("_framed"),
    ).select(
        *META_COLUMNS,
        "value_text",
        F.when(
            (F.try_variant_get("_framed", "$[1]", "string") == mark) & F.variant_get("_framed", "$[2]", "variant").isNull(),
            F.variant_get("_framed", "$[0]", "variant"),
        ).alias("_payload"),
    )
    stage2 = stage1.select(
        *META_COLUMNS,
        "value_text",
        F.coalesce(F.schema_of_variant("_payload").startswith("OBJECT"), F.lit(False)).alias("is_object"),
        *[F.variant_get("_payload", f"$.{f}", "variant").alias(f"_v_{f}") for f in PAYLOAD_FIELDS],
    )
    stage3 = stage2.select(
        "*", *[F.schema_of_variant(f"_v_{f}").alias(f"_t_{f}") for f in PAYLOAD_FIELDS]
    )

    decoded = []
    for f in ID_FIELDS:
        as_int = F.when(_field_type(f).isin(_INTEGER_TYPES), F.try_variant_get(f"_v_{f}", "$", "bigint"))
        as_text = F.when(_field_type(f) == "STRING", F.try_variant_get(f"_v_{f}", "$", "string"))
        from_text = F.when(as_text.rlike(_DIGITS), as_text.try_cast("bigint"))
        decoded.append(F.when(F.col("is_object"), F.coalesce(as_int, from_text)).alias(f))
        present = F.col("is_object") & F.coalesce(_field_type(f) != "VOID", F.lit(False))
        decoded.append(present.alias(f"{f}_present"))
    for f in INT_FIELDS:
        decoded.append(
            F.when(F.col("is_object") & _field_type(f).isin(_INTEGER_TYPES), F.try_variant_get(f"_v_{f}", "$", "int")).alias(f)
        )
    ts_text = F.when(_field_type(TIME_FIELD) == "STRING", F.try_variant_get(f"_v_{TIME_FIELD}", "$", "string"))
    decoded.append(
        F.when(F.col("is_object"), F.date_trunc("millisecond", F.when(ts_text.rlike(_FULL_DATE), F.try_to_timestamp(ts_text)))).alias(TIME_FIELD)
    )
    stage4 = stage3.select(*META_COLUMNS, "value_text", "is_object", *decoded)

    reason = (
        F.when(~F.col("is_object"), "malformed")
        .when(~F.col("order_id_present"), "missing_order_id")
        .when(~F.col("product_id_present"), "missing_product_id")
        .when(F.col("order_id").isNull() | F.col("product_id").isNull(), "bad_id")
    )
    return stage4.withColumn("reason", reason)


def _keep(parsed: DataFrame, events: bool, cols: list) -> DataFrame:
    # A plain filter on the decoded columns would be pushed below the
    # projections and re-run the JSON parse once per referenced field. A
    # generator that emits zero or one row per message keeps the parse in one
    # projection, evaluated once per message.
    row = F.struct(*cols, F.col("reason").alias("_reason"))
    wanted = (lambda x: x["_reason"].isNull()) if events else (lambda x: x["_reason"].isNotNull())
    return parsed.select(F.inline(F.filter(F.array(row), wanted))).drop("_reason")


def events_of(parsed: DataFrame) -> DataFrame:
    """Usable events of ``parse_messages`` output, in the fixed event layout."""
    return _keep(parsed, True, META_COLUMNS + PAYLOAD_FIELDS)


def quarantine_of(parsed: DataFrame) -> DataFrame:
    """Messages that cannot become events, with the first reason that applies."""
    return _keep(parsed, False, META_COLUMNS + ["reason", F.col("value_text").alias("value")])


def decode_order_messages(messages: DataFrame) -> DataFrame:
    """Typed order-line events: one row per message with two usable ids."""
    return events_of(parse_messages(messages))


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Every message that cannot become an event, with its reason and payload text."""
    return quarantine_of(parse_messages(messages))
