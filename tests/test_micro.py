"""A hand-checked micro catalog: defaults, dropped events, both basket averages, commas in names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketflow.operators import enrich, marts, quality, sales

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def facts(spark):
    departments = spark.createDataFrame([(1, "produce"), (2, "dairy")], "department_id int, department string")
    aisles = spark.createDataFrame([(10, "fruit"), (20, "milk")], "aisle_id int, aisle string")
    products = spark.createDataFrame(
        [(100, "Banana", 10, 1), (101, "Apple, Red", 10, 1), (102, "Milk", 20, 2), (103, "Orphan", 99, 2)],
        "product_id long, product_name string, aisle_id int, department_id int",
    )
    headers = spark.createDataFrame(
        [
            (1, 7, "prior", 1, 0, 9, None, ts("2023-12-31 00:00:00")),
            (2, 7, "", 2, 0, 9, 6.0, ts("2023-12-31 00:00:00")),
            (3, 8, None, None, 3, 18, None, ts("2023-12-31 00:00:00")),
        ],
        "order_id long, user_id long, eval_set string, order_number int, order_dow int, order_hour_of_day int, "
        "days_since_prior_order float, loaded_at timestamp",
    )
    events = spark.createDataFrame(
        [
            (1, 100, 1, 0, ts("2024-01-01 09:00:00")),
            (1, 101, 2, 0, ts("2024-01-01 09:00:01")),
            (1, 102, 3, 0, ts("2024-01-01 09:00:02")),
            (2, 100, 1, 1, ts("2024-01-07 09:30:00")),
            (3, 103, 1, 0, ts("2024-01-10 18:00:00")),
            (3, 999, None, None, ts("2024-01-10 18:00:59")),
            (4, 100, 1, 0, ts("2024-01-10 18:01:00")),
        ],
        "order_id long, product_id long, add_to_cart_order int, reordered int, timestamp timestamp",
    )
    dim = enrich.product_dimension(products, aisles, departments)
    return enrich.enrich_events(events, headers, dim).cache()


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_enrichment_defaults(facts):
    got = sorted((r.order_id, r.product_id, r.order_type, r.days_since_prior, r.product_name, r.add_to_cart_order,
                  r.reordered) for r in facts.collect())
    assert got == [
        (1, 100, "prior", 0.0, "Banana", 1, 0),
        (1, 101, "prior", 0.0, "Apple, Red", 2, 0),
        (1, 102, "prior", 0.0, "Milk", 3, 0),
        (2, 100, "unknown", 6.0, "Banana", 1, 1),
        (3, 103, "unknown", 0.0, "Inconnu", 1, 0),
        (3, 999, "unknown", 0.0, "Inconnu", 0, 0),
    ]


def test_customer_mart(facts):
    p = rows(marts.customer_profiles(facts), "user_id")
    u7, u8 = p[7], p[8]
    assert (u7["order_count"], u7["item_count"], u7["avg_basket"], u7["last_order_number"], u7["reorder_rate"]) == (2, 4, 2.5, 2, 25.0)
    assert (u8["order_count"], u8["item_count"], u8["avg_basket"], u8["last_order_number"], u8["reorder_rate"]) == (1, 2, 2.0, 0, 0.0)
    assert u7["departments"] == ["produce", "dairy"]
    assert u7["top_products"] == ["Banana", "Apple, Red", "Milk"]


def test_product_department_and_time_marts(facts):
    ps = rows(marts.product_stats(facts), "product_id")
    b = ps[100]
    assert len(ps) == 5
    assert (b["sales"], b["customer_count"], b["order_count"], b["reorder_rate"], b["avg_cart_position"]) == (2, 1, 2, 50.0, 1.0)
    dp = rows(marts.department_performance(facts), "department")
    assert [dp["produce"][c] for c in ("sales", "product_count", "customer_count", "order_count", "reorder_rate", "avg_basket")] == [3, 2, 1, 2, 33.33, 2.33]
    assert [dp["Inconnu"][c] for c in ("sales", "product_count", "reorder_rate", "avg_basket")] == [2, 2, 0.0, 2.0]
    assert dp["dairy"]["avg_basket"] == 3.0
    tp = rows(marts.temporal_patterns(facts), "pattern_id")
    assert (tp["0_9"]["order_count"], tp["0_9"]["item_count"], tp["0_9"]["avg_basket"]) == (2, 4, 2.5)
    assert (tp["3_18"]["order_count"], tp["3_18"]["item_count"], tp["3_18"]["avg_basket"]) == (1, 2, 2.0)


def test_freshness_counts_minute_boundaries(facts):
    f = quality.freshness(facts.where(F.col("order_id") == 3), as_of=ts("2024-01-10 18:05:00")).first()
    assert (f.minutes, f.status) == (5, "warning")


def test_freshness_on_empty_table(facts):
    f = quality.freshness(facts.limit(0), as_of=ts("2024-01-10 18:05:00")).first()
    assert (f.last_event, f.minutes, f.status) == (None, None, "no_data")


def test_empty_kpis(facts):
    k = sales.kpi_summary(facts.limit(0)).first()
    assert (k.total_orders, k.total_lines, k.total_customers, k.avg_basket) == (0, 0, 0, None)


def test_half_even_rounding(spark):
    from basketflow.functions import rounded_ratio

    df = spark.createDataFrame([(5, 8), (1, 8), (3, 8), (107, 40), (2, 3), (0, 0)], "n long, d long")
    got = [r.r for r in df.select(rounded_ratio("n", "d").alias("r")).collect()]
    assert got == [0.62, 0.12, 0.38, 2.68, 0.67, None]
