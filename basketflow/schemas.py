"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

UNKNOWN_LABEL = "Inconnu"  # catalog label given to products that do not resolve

FACT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("dow", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("days_since_prior", T.FloatType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle", T.StringType()),
        T.StructField("department", T.StringType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Fields of an order-line message payload, as decoded.
EVENT_FIELDS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

ORDER_HEADER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.FloatType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("department_id", T.IntegerType()),
    ]
)
AISLE_SCHEMA = T.StructType(
    [T.StructField("aisle_id", T.IntegerType()), T.StructField("aisle", T.StringType())]
)
DEPARTMENT_SCHEMA = T.StructType(
    [
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department", T.StringType()),
    ]
)

PROFILE_COLUMNS = [
    "user_id",
    "order_count",
    "item_count",
    "avg_basket",
    "last_order_number",
    "first_seen",
    "last_seen",
    "reorder_rate",
    "departments",
    "top_products",
]

# The nine model features, in vector order.
BASE_FEATURES = [
    "order_count",
    "avg_basket",
    "customer_reorder_rate",
    "product_sales",
    "avg_cart_position",
]
DERIVED_FEATURES = [
    "popularity_ratio",
    "client_loyalty",
    "product_popularity_score",
    "client_engagement",
]
FEATURE_NAMES = BASE_FEATURES + DERIVED_FEATURES
