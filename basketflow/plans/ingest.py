"""Batch ingestion jobs: decode, enrich, quarantine, reject and replay order-line messages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow import session
from basketflow.operators import enrich
from basketflow.schemas import FACT_COLUMNS
from basketflow.sources import facts, messages, tables
from basketflow.sources.store import VersionedTable


def _prepared(spark: SparkSession) -> SparkSession:
    session.prepare(spark)
    return spark


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.product_dimension(*tables.catalog(_prepared(spark), data_dir))


def catalog_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.catalog_orphans(*tables.catalog(_prepared(spark), data_dir))


def latest_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.latest_order_headers(tables.order_headers(_prepared(spark), data_dir))


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_order_messages(tables.order_messages(_prepared(spark), data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the undecodable messages to their own table and return it."""
    out = out_dir or session.run_folder(_prepared(spark), "quarantine")
    bad = messages.quarantine_bad_messages(tables.order_messages(spark, data_dir))
    bad.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def enrich_order_lines(spark: SparkSession, data_dir: str, facts_dir: str | None = None) -> DataFrame:
    """Enrich every message into fact rows, append them to a fact table, and return them."""
    _prepared(spark)
    events = messages.decode_order_messages(tables.order_messages(spark, data_dir))
    dim = enrich.product_dimension(*tables.catalog(spark, data_dir))
    rows = enrich.enrich_events(events, tables.order_headers(spark, data_dir), dim)
    out = facts_dir or session.run_folder(spark, "facts")
    facts.append_facts(rows, out)
    return facts.read_facts(spark, out).select(*FACT_COLUMNS)


def publish_fact_table(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Keep stored and newly enriched facts in one table, and return it as SQL users see it.

    Without ``name`` the table gets a new one.
    """
    name = name or f"facts_{uuid.uuid4().hex[:12]}"
    facts.declare_table(_prepared(spark), name, session.run_folder(spark, "fact-table"))
    facts.append_to_table(tables.order_lines(spark, data_dir), name)
    facts.append_to_table(enrich_order_lines(spark, data_dir), name)
    return spark.table(name)


def restate_facts(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the stored facts in line with current headers and catalog, as a new version of the table."""
    _prepared(spark)
    dim = enrich.product_dimension(*tables.catalog(spark, data_dir))
    store = VersionedTable(spark, table_dir or session.run_folder(spark, "restated-facts"))
    store.write(enrich.restate_facts(tables.order_lines(spark, data_dir), tables.order_headers(spark, data_dir), dim))
    return store.read()


def reject_unmatched_events(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Write the events that no header version covers to a replayable table and return them."""
    _prepared(spark)
    events = messages.decode_order_messages(tables.order_messages(spark, data_dir))
    rejects = enrich.unmatched_events(events, tables.order_headers(spark, data_dir))
    store = VersionedTable(spark, rejects_dir or session.run_folder(spark, "rejects"))
    store.write(rejects)
    return store.read().select(*enrich.REJECT_COLUMNS)


def replay_rejected_events(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Reject, then replay against all header versions; return the recovered fact rows.

    Recovered rows are appended to the fact table and removed from the
    rejects table, so replaying the same rejects again adds nothing.
    """
    _prepared(spark)
    work = work_dir or session.run_folder(spark, "replay")
    events = messages.decode_order_messages(tables.order_messages(spark, data_dir))
    headers = tables.order_headers(spark, data_dir)
    store = VersionedTable(spark, f"{work}/rejects")
    store.write(enrich.unmatched_events(events, headers))
    recovered_dir = f"{work}/facts"
    replay_into(spark, store, headers, enrich.product_dimension(*tables.catalog(spark, data_dir)), recovered_dir)
    return facts.read_facts(spark, recovered_dir).select(*FACT_COLUMNS)


def replay_into(spark: SparkSession, rejects: VersionedTable, headers: DataFrame, dim: DataFrame, facts_dir: str) -> int:
    """Replay the current rejects: append recovered facts, keep the rest as the new rejects version."""
    current = rejects.read()
    if current is None:
        return 0
    keys = ["topic", "partition", "offset"]
    known = headers.select("order_id").distinct()
    recoverable = current.join(known, "order_id", "left_semi")
    rows = enrich.replay_rejects(recoverable, headers, dim)
    batch = rejects.latest_version()
    facts.append_facts(rows, facts_dir, batch_id=batch)
    remaining = current.join(recoverable.select(*keys), keys, "left_anti")
    rejects.write(remaining)
    return facts.read_facts(spark, facts_dir).where(F.col("batch_id") == batch).count()
