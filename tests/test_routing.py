"""Event files become topic records that decode to the same events."""

import json

from pyspark.sql import functions as F

from basketflow.sources.messages import decode_order_messages
from basketflow.streaming import routing


def test_csv_and_json_files_reach_the_topic(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "json").mkdir()
    (tmp_path / "csv" / "a.csv").write_text("order_id,product_id,add_to_cart_order,reordered,event_time\n1,2,1,0,2026-06-01T10:00:00Z\n1,3,,1,\n")
    (tmp_path / "json" / "b.json").write_text(json.dumps({"order_id": 4, "product_id": 5}) + "\n")
    records = routing.to_records(routing.event_file_streams(spark, str(tmp_path / "csv"), str(tmp_path / "json")))
    records.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start(
        str(tmp_path / "topic")
    ).awaitTermination()
    stored = spark.read.parquet(str(tmp_path / "topic"))
    assert {(bytes(r.key), json.loads(r.value)["source"]) for r in stored.collect()} == {(b"1", "csv"), (b"4", "json")}
    position = [F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp")]
    events = decode_order_messages(stored.select(*position, "key", "value"))
    assert {(r.order_id, r.product_id, r.add_to_cart_order, r.reordered) for r in events.collect()} == {(1, 2, 1, 0), (1, 3, None, 1), (4, 5, None, None)}
