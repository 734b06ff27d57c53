"""Erasing customers from all stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow import session
from basketflow.operators import privacy
from basketflow.sources import tables
from basketflow.sources.store import VersionedTable

LAPSED = "lapsed"


def forget_customers(spark: SparkSession, data_dir: str, user_ids: list[int] | None = None, store_dir: str | None = None) -> DataFrame:
    """Erase ``user_ids`` from facts, order headers and profiles; return the facts as they are then.

    Without ``user_ids``, the customers of the profile segment "lapsed" are
    erased. Their lines stay, as those of an unknown customer, so no sales
    figure changes; their headers lose the id, so that lines enriched later do
    not bring it back.

    Each table that names one of them gets a new version under ``store_dir``,
    readable once complete; later runs go on from there. Profiles come last: a
    run that was interrupted still finds there whom it has to erase. Versions
    and input tables that this replaces still hold the ids, and are left for the
    storage's own retention to remove.
    """
    session.prepare(spark)
    root = store_dir or session.run_folder(spark, "forgotten")
    stores = {name: VersionedTable(spark, f"{root}/{name}") for name in ("order_lines", "order_headers", "late_order_headers", "stored_profiles")}

    def current(name: str) -> DataFrame:
        newest = stores[name].read()
        return tables.read_table(spark, data_dir, name) if newest is None else newest

    if user_ids is None:
        chosen = current("stored_profiles").where(F.col("segment") == LAPSED)
    else:
        chosen = spark.createDataFrame([(int(u),) for u in user_ids], "user_id long")
    ids = privacy.known_customers(chosen)

    unknown = {"order_lines": F.lit(0).cast("long"), "order_headers": F.lit(None).cast("long"), "late_order_headers": F.lit(None).cast("long")}
    for name, store in stores.items():
        rows = current(name)
        if rows.join(ids, "user_id", "left_semi").isEmpty():
            continue
        if name == "stored_profiles":
            store.write(privacy.remove_customers(rows, ids))
            continue
        # Files that each cover a range of the table's clock let time filters skip most of them.
        clock = ["event_time" if name == "order_lines" else "loaded_at", "order_id"]
        erased = privacy.replace_customers(rows, ids, unknown[name])
        store.write(erased.repartitionByRange(*clock).sortWithinPartitions(*clock))
    return current("order_lines")
