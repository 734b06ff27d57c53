"""Hits of recommendations and of best sellers, counted by hand."""

import datetime as dt

from basketflow.operators import hits

HEADERS = "order_id long, user_id long, eval_set string, order_number int, order_dow int, order_hour_of_day int, days_since_prior_order float, loaded_at timestamp"


def test_hits_of_both_lists(spark):
    stats = spark.createDataFrame(
        [(1, "milk", 90), (2, "milk", 80), (3, "milk", 70), (4, "tea", 60), (5, None, 50), (6, "rye", 50), (7, "fig", 1)],
        "product_id long, product_name string, sales long",
    )
    profiles = spark.createDataFrame([(10, ["milk"]), (11, []), (12, ["tea"])], "user_id long, top_products array<string>")
    recommended = spark.createDataFrame([(10, 7), (10, 6), (11, 1), (11, 4), (12, 1)], "user_id long, product_id long")
    bought = spark.createDataFrame([(10, 4), (10, 5), (10, 7), (11, 1), (11, 2), (13, 1)], "user_id long, product_id long")
    got = hits.recommendation_hits(recommended, bought, profiles, stats).collect()
    # Without milk, customer 10's best sellers are tea and the nameless product; customer 11's are two kinds of milk.
    assert {tuple(r) for r in got} == {(10, 3, 2, 1, 2), (11, 2, 2, 1, 2)}


def test_purchases_belong_to_the_current_owner_of_an_order(spark):
    day = lambda n: dt.datetime(2026, 6, n)
    headers = spark.createDataFrame(
        [(1, 10, None, 1, 1, 1, None, day(1)), (1, 11, None, 1, 1, 1, None, day(2)), (2, None, None, 1, 1, 1, None, day(1))], HEADERS
    )
    events = spark.createDataFrame([(1, 5), (1, 5), (2, 6), (3, 7)], "order_id long, product_id long")
    assert [tuple(r) for r in hits.bought_products(events, headers).collect()] == [(11, 5)]
