"""Keyed tables kept as immutable versions.

Parquet has no MERGE and a path cannot be overwritten while it is read, so
every change writes a complete new version folder and then appends one row
to the table's version log. Readers take the newest logged version, which is
always complete. Nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A table at ``root``: one folder per version, and a log at ``root/_log`` that names them.

    Every write gets a folder of its own. One that was interrupted before its
    log row leaves a folder that nobody reads, and blocks nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.log_path)
        except Exception as exc:  # no version written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def latest_version(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self) -> DataFrame | None:
        """The newest complete version, or None if the table has none."""
        log = self._log()
        newest = None if log is None else log.agg(F.max_by("folder", "version").alias("folder")).first()["folder"]
        return None if newest is None else self.spark.read.parquet(f"{self.root}/{newest}")

    def history(self) -> DataFrame | None:
        """The version log: version, folder, committed_at, rows, inserted, changed."""
        return self._log()

    def read_or_empty(self, schema) -> DataFrame:
        df = self.read()
        return df if df is not None else self.spark.createDataFrame([], schema)

    def write(self, df: DataFrame, rows: int | None = None, inserted: int | None = None,
              changed: int | None = None) -> int:
        """Write ``df`` as the next version and log it once the data is complete."""
        current = self.latest_version()
        version = 1 if current is None else current + 1
        folder = f"v{version}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.root}/{folder}")
        entry = self.spark.createDataFrame(
            [(version, folder, dt.datetime.now(dt.timezone.utc), rows, inserted, changed)],
            "version long, folder string, committed_at timestamp, rows long, inserted long, changed long",
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return version


def merge_by_key(old: DataFrame, new: DataFrame, key: list[str], compare: list[str]) -> DataFrame:
    """Rows of ``new``, plus the rows of ``old`` whose key is not in ``new``.

    ``_change`` says what happened to each row: inserted, changed (one of
    ``compare`` differs from the stored value), same or kept.

    Columns that only ``old`` has keep their old values for matched keys and
    are NULL for new keys. One shuffled full outer join on the key.
    """
    old_only = [c for c in old.columns if c not in new.columns and c not in key]
    new_cols = [c for c in new.columns if c not in key]
    o = old.select(*key, *[F.col(c).alias(f"_old_{c}") for c in old.columns if c not in key], F.lit(True).alias("_in_old"))
    n = new.select(*key, *[F.col(c).alias(f"_new_{c}") for c in new_cols], F.lit(True).alias("_in_new"))
    j = o.join(n, key, "full")
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    out = [F.col(k) for k in key]
    for c in new_cols:
        if c in old.columns:
            out.append(F.when(in_new, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c))
        else:
            out.append(F.when(in_new, F.col(f"_new_{c}")).alias(c))
    for c in old_only:
        out.append(F.col(f"_old_{c}").alias(c))
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"_new_{c}").eqNullSafe(F.col(f"_old_{c}"))
    change = (
        F.when(F.col("_in_new").isNull(), "kept")
        .when(F.col("_in_old").isNull(), "inserted")
        .when(differs, "changed")
        .otherwise("same")
    )
    return j.select(*out, change.alias("_change"))


def upsert(store: VersionedTable, new: DataFrame, key: list[str], compare: list[str] | None = None) -> dict:
    """Merge ``new`` into ``store`` by ``key`` and write the result as a new version.

    Returns the counts of inserted and changed keys. A matched key counts as
    changed when any of ``compare`` (default: every column both sides share)
    differs from the stored value. An empty ``new`` writes nothing.
    """
    old = store.read()
    if old is None:
        merged = new.withColumn("_change", F.lit("inserted"))
    else:
        merged = merge_by_key(old, new, key, compare or [c for c in new.columns if c not in key and c in old.columns])
    merged = merged.persist()
    try:
        counts = merged.agg(
            F.count_if(F.col("_change") == "inserted").alias("inserted"),
            F.count_if(F.col("_change") == "changed").alias("changed"),
            F.count_if(F.col("_change") != "kept").alias("new_rows"),
            F.count(F.lit(1)).alias("rows"),
        ).first()
        if counts["new_rows"] == 0:
            return {"inserted": 0, "changed": 0, "rows": None, "new_rows": 0, "version": store.latest_version()}
        version = store.write(
            merged.drop("_change"),
            rows=int(counts["rows"]),
            inserted=int(counts["inserted"]),
            changed=int(counts["changed"]),
        )
    finally:
        merged.unpersist()
    return {
        "inserted": int(counts["inserted"]),
        "changed": int(counts["changed"]),
        "rows": int(counts["rows"]),
        "new_rows": int(counts["new_rows"]),
        "version": version,
    }
