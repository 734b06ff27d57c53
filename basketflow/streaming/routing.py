"""Routing order events that arrive as CSV or JSON files onto the order-line topic.

Both file streams are read with the fixed event schema, unioned, turned into
topic records and handed to Kafka, which assigns partitions and offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.sources.topic import TOPIC, write_topic

EVENT_FILE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
    T.StructField("event_time", T.StringType()),
])


def event_file_streams(spark: SparkSession, csv_dir: str | None, json_dir: str | None,
                       max_files_per_trigger: int = 10) -> DataFrame:
    """One stream of events from CSV files (with a header) and JSON-lines files."""
    parts = []
    if csv_dir:
        parts.append(
            spark.readStream.schema(EVENT_FILE_SCHEMA).option("header", "true")
            .option("maxFilesPerTrigger", str(max_files_per_trigger)).csv(csv_dir)
            .withColumn("source_format", F.lit("csv"))
        )
    if json_dir:
        parts.append(
            spark.readStream.schema(EVENT_FILE_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
            .json(json_dir).withColumn("source_format", F.lit("json"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def to_records(events: DataFrame) -> DataFrame:
    """Events as topic records: ``key`` is the order id as text, ``value`` the JSON payload, which names its source."""
    payload = F.struct("order_id", "product_id", "add_to_cart_order", "reordered", "event_time", F.col("source_format").alias("source"))
    return events.select(F.col("order_id").cast("string").cast("binary").alias("key"), F.to_json(payload).cast("binary").alias("value"))


def start_routing(events: DataFrame, servers: str, checkpoint: str, topic: str = TOPIC, trigger: dict | None = None):
    """Publish the events of new files to ``topic`` on Kafka."""
    return write_topic(to_records(events), servers, checkpoint, topic, trigger)
