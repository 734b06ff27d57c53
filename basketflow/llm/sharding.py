"""Shards of nearly equal size, by range partitioning with sampled splitters.

Rows are ordered by a hash of their text, so equal texts lie side by side. A
sample in which a row's chance grows with its size gives splitters between
ranges of about equal size. Half of the chance is the same for every row, so
that no range is overfull with very short texts. Each range is then measured exactly; where a range
crosses the border of a shard, or holds more than one shard's share, it is
subdivided at the exact byte. Only DataFrame operations run.

Defined results: a null text has size 1 and no bytes; repeated rows are kept,
each with a slot of its own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.storage import saved
from basketflow.sources.tables import read_table

SHARDS = 16
# Rows that one range holds on average; ranges are sorted in one task each.
RANGE_ROWS = 200_000
SAMPLES_PER_RANGE = 50


def _range_of(key: Column, splitters: list[str]) -> Column:
    """Number of splitters at or below ``key``, found in two steps of about sqrt(n) comparisons."""
    width = max(1, int(len(splitters) ** 0.5))
    groups = [splitters[i : i + width] for i in range(0, len(splitters), width)]
    if not groups:
        return F.lit(0)
    below = lambda values: F.size(F.filter(values, lambda s: s <= key))
    outer = below(F.array(*[F.lit(g[0]) for g in groups]))
    inner = F.array(*[F.array(*map(F.lit, g)) for g in groups])
    return F.when(outer == 0, 0).otherwise((outer - 1) * width + below(F.get(inner, outer - 1)))


def assign_shards(docs: DataFrame, shards: int = SHARDS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Put every document into one of ``shards`` shards with nearly the same bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot`` (position in the shard, from 0).
    Shard sizes differ by less than the largest document.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            # The row number keeps a large group of equal rows divisible.
            F.concat(F.hex(F.xxhash64(text)), F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0")).alias("key"),
        ).withColumn("key", F.lpad("key", 32, "0")),
        "rows",
    )
    total = rows.agg(F.count("key").alias("rows"), F.sum("size").alias("size")).first()
    if not total["rows"]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = max(shards, total["rows"] // range_rows)
    # Rows are drawn by a hash of their key.
    wanted = ranges * SAMPLES_PER_RANGE
    draw = F.pmod(F.xxhash64(F.lit("draw"), "key"), F.lit(1 << 30)) / float(1 << 30)
    chance = F.col("size") * (wanted / 2 / total["size"]) + wanted / 2 / total["rows"]
    sample = [r["key"] for r in rows.where(draw < chance).select("key").sort("key").toLocalIterator()]
    splitters = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []

    placed = rows.withColumn("range", _range_of(F.col("key"), splitters))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range: a few, whatever the number of documents.
    sums = placed.groupBy("range").agg(F.count("key").alias("n"), F.sum("size").alias("s"))
    offsets = sums.select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("s").over(before), F.lit(0)).alias("bytes_before")
    )
    within = Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = saved(
        placed.select("*", F.count("key").over(within).alias("n"), F.sum("size").over(within).alias("s"))
        .join(F.broadcast(offsets), "range")
        .select(
            "doc_id", "size", "text_crc32",
            (F.col("rows_before") + F.col("n") - 1).alias("place"),
            # The shard in whose share of all bytes the middle of the document lies.
            F.floor((F.col("bytes_before") + F.col("s") - F.col("size") / 2) * shards / F.lit(total["size"])).cast("int").alias("shard"),
        ),
        "places",
    )
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str) -> None:
    """Write documents that carry a ``shard`` column as one folder per shard."""
    docs.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; the law is equal bytes."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
