"""Reading fact files written before and after a column was added.

Parquet files of different generations are read together with schema
merging; a column that old files lack reads as NULL there and is given its
declared default, without rewriting any file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_with_defaults(spark: SparkSession, path: str, added: dict[str, tuple[str, object]]) -> DataFrame:
    """Read ``path`` with ``added`` = {column: (type, default)} filled for rows that lack it."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    for name, (dtype, default) in added.items():
        value = F.lit(default).cast(dtype)
        if name in df.columns:
            df = df.withColumn(name, F.coalesce(F.col(name).cast(dtype), value))
        else:
            df = df.withColumn(name, value)
    return df
