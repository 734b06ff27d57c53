"""Turning order-line events into wide fact rows.

Each event is joined to the current version of its order header (a shuffled
equi-join on ``order_id``; adaptive execution splits a hot order) and to the
product dimension (a small, size-checked broadcast). Events whose order has
no header yet are rejected to a table from which they can be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.schemas import FACT_COLUMNS, UNKNOWN_LABEL


HEADER_VALUE_COLUMNS = [
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]


def product_dimension(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per product id with its aisle and department names.

    Inner joins drop rows whose aisle or department id is NULL or unknown.
    Among the remaining rows of one product id, the one whose
    (product_name, aisle_id, department_id) sorts first wins, NULL names last.
    """
    joined = products.join(aisles, "aisle_id").join(departments, "department_id")
    best = F.min(
        F.struct(
            F.col("product_name").isNull().alias("_name_null"),
            "product_name",
            "aisle_id",
            "department_id",
            "aisle",
            "department",
        )
    ).alias("_best")
    return joined.groupBy("product_id").agg(best).select(
        "product_id",
        "_best.product_name",
        "_best.aisle_id",
        "_best.aisle",
        "_best.department_id",
        "_best.department",
    )


def catalog_orphans(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Catalog rows the product dimension drops, with ``missing_aisle`` or ``missing_department``."""
    a = aisles.select("aisle_id", F.lit(True).alias("_aisle_ok"))
    d = departments.select("department_id", F.lit(True).alias("_dept_ok"))
    flagged = products.join(a, "aisle_id", "left").join(d, "department_id", "left")
    reason = F.when(F.col("_aisle_ok").isNull(), "missing_aisle").when(
        F.col("_dept_ok").isNull(), "missing_department"
    )
    return flagged.select(
        "product_id", "product_name", "aisle_id", "department_id", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def _version_order(prefix_cols: list) -> F.Column:
    """Sort key of a header version: given prefix, then the values in table order, NULLs last."""
    parts = list(prefix_cols)
    for i, c in enumerate(HEADER_VALUE_COLUMNS):
        parts.append(F.col(c).isNull().alias(f"_n{i}"))
        parts.append(F.col(c).alias(f"_v{i}"))
    parts.append(F.col("loaded_at").alias("_loaded_at"))
    return F.struct(*parts)


def _unpack_version(col: str) -> list:
    return [F.col(f"{col}._v{i}").alias(c) for i, c in enumerate(HEADER_VALUE_COLUMNS)] + [
        F.col(f"{col}._loaded_at").alias("loaded_at")
    ]


def latest_order_headers(headers: DataFrame) -> DataFrame:
    """One current version per order: the latest ``loaded_at``, ties by the other columns.

    ``versions`` counts all rows of the order, exact copies included. The
    reduction is a partial-then-final aggregate, so copies of a hot order are
    combined before the shuffle.
    """
    key = _version_order([(-F.unix_micros("loaded_at")).alias("_k")])
    return headers.groupBy("order_id").agg(
        F.min(key).alias("_best"), F.count(F.lit(1)).alias("versions")
    ).select("order_id", *_unpack_version("_best"), "versions")


def header_as_of(events: DataFrame, headers: DataFrame) -> DataFrame:
    """For each event, the latest header version loaded at or before the event's timestamp.

    Events without such a version are dropped (they are rejects). The join is
    an equi-join on ``order_id`` with a range condition; the versions of one
    order are few, so the per-event candidate set stays small.
    """
    h = headers.select("order_id", *HEADER_VALUE_COLUMNS, "loaded_at")
    e = events.withColumn("_event_key", F.struct(*[F.col(c) for c in ["topic", "partition", "offset"]]))
    cand = e.alias("e").join(
        h.alias("h"),
        (F.col("e.order_id") == F.col("h.order_id")) & (F.col("h.loaded_at") <= F.col("e.timestamp")),
        "inner",
    )
    key = _version_order([(-F.unix_micros(F.col("h.loaded_at"))).alias("_k")])
    event_cols = [c for c in events.columns]
    best = cand.groupBy(*[F.col(f"e.{c}").alias(c) for c in event_cols]).agg(F.min(key).alias("_best"))
    return best.select(*event_cols, *_unpack_version("_best"))


def _order_values() -> list:
    """The fact columns that come from an order's header, with their defaults."""
    eval_set = F.col("eval_set")
    return [
        F.coalesce(F.col("user_id"), F.lit(0)).cast("long").alias("user_id"),
        F.when(eval_set.isNull() | (eval_set == ""), "unknown").otherwise(eval_set).alias("order_type"),
        F.coalesce(F.col("order_number"), F.lit(0)).cast("int").alias("order_number"),
        F.coalesce(F.col("order_dow"), F.lit(0)).cast("int").alias("dow"),
        F.coalesce(F.col("order_hour_of_day"), F.lit(0)).cast("int").alias("hour"),
        F.coalesce(F.col("days_since_prior_order"), F.lit(0.0)).cast("float").alias("days_since_prior"),
    ]


def to_fact_rows(enriched: DataFrame, dim: DataFrame, unknown_label: str = UNKNOWN_LABEL, keep: list[str] = ()) -> DataFrame:
    """Fact rows from events that already carry their header columns, after the event columns ``keep``.

    The product labels come from a left join to the product dimension; a
    product that is missing there, or has a NULL name, gets ``unknown_label``
    three times.
    """
    d = dim.select(
        "product_id",
        F.col("product_name").alias("_pname"),
        F.col("aisle").alias("_aisle"),
        F.col("department").alias("_dept"),
    )
    j = enriched.join(d, "product_id", "left")
    known = F.col("_pname").isNotNull()
    return j.select(
        *keep,
        F.col("timestamp").alias("event_time"),
        F.col("order_id").cast("long"),
        *_order_values(),
        F.col("product_id").cast("long"),
        F.coalesce(F.col("add_to_cart_order"), F.lit(0)).cast("int").alias("add_to_cart_order"),
        F.coalesce(F.col("reordered"), F.lit(0)).cast("int").alias("reordered"),
        F.when(known, F.col("_pname")).otherwise(F.lit(unknown_label)).alias("product_name"),
        F.when(known, F.col("_aisle")).otherwise(F.lit(unknown_label)).alias("aisle"),
        F.when(known, F.col("_dept")).otherwise(F.lit(unknown_label)).alias("department"),
    )


def enrich_events(events: DataFrame, headers: DataFrame, dim: DataFrame, unknown_label: str = UNKNOWN_LABEL,
                  keep: list[str] = ()) -> DataFrame:
    """Batch enrichment: each event with its order's current header, whatever its ``loaded_at``."""
    latest = latest_order_headers(headers).drop("versions", "loaded_at")
    return to_fact_rows(events.join(latest, "order_id", "inner"), dim, unknown_label, keep)


def restate_facts(lines: DataFrame, headers: DataFrame, dim: DataFrame) -> DataFrame:
    """Stored facts as today's headers and catalog state them, each line once.

    Rows that agree in order, product and cart position are deliveries of one
    line. The one with the earliest ``event_time`` stays; ties go to the row
    whose columns sort first in table order, NULLs last. Lines whose order has
    no header keep their order values, and products that the catalog does not
    name keep their labels. Restating the result changes nothing.

    The lines are dealt out by order once, for both the deliveries and the
    headers, and a second time for the labels.
    """
    keys = ["order_id", "product_id", "add_to_cart_order"]
    others = [c for c in FACT_COLUMNS if c not in keys]
    order = F.struct(*[x for c in others for x in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))])
    once = lines.select(*FACT_COLUMNS).repartition("order_id").groupBy(*keys).agg(F.min(order).alias("_first")).select(*keys, *[F.col(f"_first.{c}") for c in others])
    orders = latest_order_headers(headers).select("order_id", F.struct(*_order_values()).alias("_order"))
    labels = dim.where(F.col("product_name").isNotNull()).select(
        "product_id", F.struct("product_name", "aisle", "department").alias("_labels")
    )
    current = {f: "_order" for f in ("user_id", "order_type", "order_number", "dow", "hour", "days_since_prior")}
    current |= {f: "_labels" for f in ("product_name", "aisle", "department")}
    return once.join(orders, "order_id", "left").join(labels, "product_id", "left").select(*[
        F.when(F.col(current[c]).isNotNull(), F.col(f"{current[c]}.{c}")).otherwise(F.col(c)).alias(c) if c in current else F.col(c)
        for c in FACT_COLUMNS
    ])


def enrich_events_as_of(events: DataFrame, headers: DataFrame, dim: DataFrame, unknown_label: str = UNKNOWN_LABEL,
                        keep: list[str] = ()) -> DataFrame:
    """Live enrichment: each event sees only header versions loaded by its timestamp."""
    return to_fact_rows(header_as_of(events, headers), dim, unknown_label, keep)


def unmatched_events(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Events with no header version loaded at or before their timestamp.

    Keeps every event column, so the rejects can be replayed, and adds
    ``first_loaded_at`` (the order's earliest version, NULL when it has none)
    and ``has_header``.
    """
    first = headers.groupBy("order_id").agg(F.min("loaded_at").alias("first_loaded_at"))
    j = events.join(first, "order_id", "left")
    return j.where(
        F.col("first_loaded_at").isNull() | (F.col("first_loaded_at") > F.col("timestamp"))
    ).withColumn("has_header", F.col("first_loaded_at").isNotNull())


REJECT_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "timestamp",
    "order_id",
    "product_id",
    "first_loaded_at",
    "has_header",
]


def replay_rejects(rejects: DataFrame, headers: DataFrame, dim: DataFrame, unknown_label: str = UNKNOWN_LABEL) -> DataFrame:
    """Fact rows for the rejects whose order now has a header; the rest stay rejected."""
    events = rejects.drop("first_loaded_at", "has_header")
    return enrich_events(events, headers, dim, unknown_label)


def fact_columns(df: DataFrame) -> DataFrame:
    return df.select(*FACT_COLUMNS)


LATEST_ORDER_HEADERS_SQL = """
SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order, loaded_at,
       versions::BIGINT AS versions
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS versions,
             row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, user_id NULLS LAST,
                                eval_set NULLS LAST, order_number NULLS LAST, order_dow NULLS LAST,
                                order_hour_of_day NULLS LAST, days_since_prior_order NULLS LAST) AS rn
      FROM order_headers)
WHERE rn = 1
"""

PRODUCT_DIMENSION_SQL = """
SELECT product_id, product_name, aisle_id, aisle, department_id, department FROM (
  SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department,
         row_number() OVER (PARTITION BY p.product_id
                            ORDER BY p.product_name NULLS LAST, p.aisle_id, p.department_id) AS rn
  FROM products p JOIN aisles a ON p.aisle_id = a.aisle_id JOIN departments d ON p.department_id = d.department_id)
WHERE rn = 1
"""

CATALOG_ORPHANS_SQL = """
SELECT p.product_id, p.product_name, p.aisle_id, p.department_id,
       CASE WHEN a.aisle_id IS NULL THEN 'missing_aisle' ELSE 'missing_department' END AS reason
FROM products p LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
LEFT JOIN departments d ON p.department_id = d.department_id
WHERE a.aisle_id IS NULL OR d.department_id IS NULL
"""
