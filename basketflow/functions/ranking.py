"""Ordering helpers that stay distributed.

A window without ``partitionBy`` sends every row to one task. These helpers
avoid that: small top-n results are cut with ``orderBy().limit()`` (each task
keeps only its best ``n`` rows) before they are numbered, and full rankings
use a range-partitioned sort plus per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def global_rank(df: DataFrame, order_cols: list, name: str = "rank") -> DataFrame:
    """Number all rows 1..N in the order of ``order_cols`` without a single-task window.

    The rows are range-partitioned and sorted, each row records its partition
    and position, and the result is checkpointed so that the positions cannot
    shift between the two passes. A tiny table of per-partition counts then
    gives each partition its starting offset. ``order_cols`` must give a total
    order for the numbering to be repeatable.
    """
    pos = (
        df.orderBy(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        pos.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_part", "_mono", "_offset")
    )


def rank_top(df: DataFrame, order_cols: list, n: int | None, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in the order of ``order_cols``, numbered 1..n (all rows if ``n`` is None)."""
    if n is None:
        return global_rank(df, order_cols, name)
    top = df.orderBy(*order_cols).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)))


def rank_within(df: DataFrame, keys: list, order_cols: list[Column], n: int | None, name: str = "rank") -> DataFrame:
    """Number rows 1.. within each key by ``order_cols`` and keep the first ``n``.

    Spark plans the ``rank <= n`` filter as a group limit that also runs before
    the shuffle, so each task forwards at most ``n`` rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    out = df.withColumn(name, F.row_number().over(w))
    return out if n is None else out.where(F.col(name) <= n)
