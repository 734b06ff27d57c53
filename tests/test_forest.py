"""Scores of whole blocks of pairs against MLlib's; all customers and products here are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from basketflow.operators import features, forest, model, recommend
from basketflow.schemas import BASE_FEATURES

STATS = "product_id long, product_name string, department string, sales long, avg_cart_position double"
PROFILES = "user_id long, order_count long, avg_basket double, reorder_rate double, departments array<string>, top_products array<string>"


def test_block_scores_equal_the_model_and_best_are_the_first(spark):
    rng = random.Random(5)
    train = [(rng.randint(1, 40), rng.uniform(1, 20), rng.random(), rng.randint(1, 500), rng.uniform(1, 9)) for _ in range(400)]
    rows = spark.createDataFrame([(*map(float, r), int(r[0] * r[3] > 3000 or r[4] < 3)) for r in train], [*BASE_FEATURES, "label"])
    params = features.FeatureParams(dict.fromkeys(BASE_FEATURES, 2.0), 500.0, [1.0] * 9, [2.0] * 9)
    fitted, _ = model.fit(rows, params)
    stats = spark.createDataFrame([(i, f"p{i % 30}" if i else None, "ab"[i % 2], rng.randint(1, 9), float(i % 4 + 1)) for i in range(40)], STATS)
    profiles = spark.createDataFrame(
        [(i, rng.randint(1, 40), rng.uniform(1, 20), rng.random(), ["a"] if i % 2 else [], ["p3", "p4", None]) for i in range(12)]
        + [(12, None, None, None, None, None)], PROFILES,
    )
    got = {(r.user_id, r.product_id): r.probability for r in recommend.score_pairs(fitted, profiles, stats, minimum=5).collect()}

    pairs = recommend.recommendation_candidates(profiles, stats, minimum=5).join(profiles, "user_id").join(stats, "product_id")
    pairs = pairs.where(~F.coalesce(F.array_contains("top_products", F.col("product_name")), F.lit(False))).select(
        "user_id", "product_id", *[F.col(c).cast("double").alias(n) for c, n in zip(
            ["order_count", "avg_basket", "reorder_rate", "sales", "avg_cart_position"],
            ["order_count", "avg_basket", "customer_reorder_rate", "product_sales", "avg_cart_position"])],
    )
    assert got == {(r.user_id, r.product_id): r.probability for r in model.score(fitted, pairs).collect()}

    best = recommend.score_pairs(fitted, profiles, stats, minimum=5, best=6).collect()
    first = {u: sorted((-p, i) for (v, i), p in got.items() if v == u)[:6] for u in range(13)}
    assert {u: sorted((-r.probability, r.product_id) for r in best if r.user_id == u) for u in range(13)} == first


def test_customers_between_the_same_cuts_are_scored_once():
    trees = [forest.Tree([(0, 5.0, 1, 2), None, None], np.array([0j, 1 + 0j, 1j]))]
    customers = np.array([[value] + [0.0] * 8 for value in (1.0, 5.0, 6.0, 9.0, float("nan"))])
    kinds, kind = forest._kinds(trees, customers, of_customer=True)
    assert len(kinds) == 2 and kind.tolist() == [0, 0, 1, 1, 1]
    assert forest.probabilities(trees, customers, np.zeros((3, 9))).tolist() == [[0.0] * 3] * 2 + [[1.0] * 3] * 3
