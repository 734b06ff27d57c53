"""Training samples, the split, the model bundle and the recommendations."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from basketflow.operators import marts, model, products, recommend, samples
from basketflow.plans import recommendation, training
from basketflow.schemas import FEATURE_NAMES
from basketflow.sources import tables
from tests import oracle


def md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module")
def small(spark):
    lines = tables.order_lines(spark, oracle.data_dir("sf0.01"))
    profiles = marts.customer_profiles(lines).cache()
    stats = marts.product_stats(lines).cache()
    return lines, profiles, stats


def test_sample_customers_is_the_md5_order(spark, small):
    _, profiles, _ = small
    users = [r.user_id for r in profiles.select("user_id").collect()]
    expected = sorted(users, key=lambda u: md5(f"42:customers:{u}"))[:100]
    got = samples.sample_customers(profiles, 100).orderBy("draw_rank").collect()
    assert [r.user_id for r in got] == expected
    assert [r.draw_rank for r in got] == list(range(1, 101))


@pytest.mark.parametrize("drawn", [samples.DRAWN, 1])
def test_negatives_match_brute_force(spark, small, drawn, monkeypatch):
    # With a cut-off that lets one key through, many customers need the full pass.
    monkeypatch.setattr(samples, "DRAWN", drawn)
    _, profiles, stats = small
    sampled = samples.sample_customers(profiles, 40)
    favs = {r.user_id: set(r.top_products or []) for r in profiles.collect()}
    catalog = [(r.product_id, r.product_name) for r in stats.collect()]
    pool = [(r.product_id, r.product_name) for r in products.popular_products(stats).collect()]
    users = [r.user_id for r in sampled.collect()]
    exp_pop, exp_rand = set(), set()
    for u in users:
        cands = [p for p in pool if p[1] not in favs[u]]
        for pid, _ in sorted(cands, key=lambda p: md5(f"42:popular:{u}:{p[0]}"))[:2]:
            exp_pop.add((u, pid))
        for pid, name in sorted(catalog, key=lambda p: md5(f"42:random:{u}:{p[0]}"))[:2]:
            if name not in favs[u]:
                exp_rand.add((u, pid))
    got_pop = {(r.user_id, r.product_id) for r in samples.popular_negatives(sampled, profiles, products.popular_products(stats)).collect()}
    got_rand = {(r.user_id, r.product_id) for r in samples.random_negatives(sampled, profiles, stats).collect()}
    assert got_pop == exp_pop
    assert got_rand == exp_rand


def test_shared_random_negatives_are_the_same_for_everyone(spark, small):
    _, profiles, stats = small
    sampled = samples.sample_customers(profiles, 30)
    catalog = [(r.product_id, r.product_name) for r in stats.collect()]
    shared = {pid for pid, _ in sorted(catalog, key=lambda p: md5(f"42:random:{p[0]}"))[:2]}
    got = samples.random_negatives(sampled, profiles, stats, shared=True)
    assert {r.product_id for r in got.collect()} <= shared


def test_split_keeps_class_proportions(spark):
    rows = training.split_rows(spark, oracle.data_dir("sf0.01"))
    counts = {(r.label, r.split): r.n for r in rows.groupBy("label", "split").agg(F.count("*").alias("n")).collect()}
    for label in (0, 1):
        total = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert counts.get((label, "test"), 0) == math.ceil(0.2 * total)


def test_training_bundle_metrics_and_reload(spark):
    folder = oracle.data_dir("sf0.01")
    bundle = training.train_bundle(spark, folder)
    m = bundle["metrics"]
    for k in ("train_accuracy", "test_accuracy", "precision", "recall", "f1", "auc"):
        assert 0.0 <= m[k] <= 1.0
    assert m["auc"] > 0.5
    meta = bundle["meta"].first()
    assert meta.feature_names == FEATURE_NAMES and meta.n_features == 9
    fitted, _ = model.load_model(spark, bundle["folder"])
    test_rows = bundle["scored"].where(F.col("split") == "test")
    again = model.score(fitted, test_rows.drop("probability", "prediction"))
    a = {(r.user_id, r.product_id, r.source): r.probability for r in test_rows.collect()}
    b = {(r.user_id, r.product_id, r.source): r.probability for r in again.collect()}
    assert a == b


def test_recommendations_exclude_favourites(spark):
    folder = oracle.data_dir("sf0.01")
    recs = recommendation.recommend_products(spark, folder)
    lines = tables.order_lines(spark, folder)
    favs = {r.user_id: set(r.top_products or []) for r in marts.customer_profiles(lines).collect()}
    by_user = {}
    for r in recs.collect():
        assert r.product_name not in favs[r.user_id]
        by_user.setdefault(r.user_id, []).append((r.rank, r.probability, r.product_id))
    for lst in by_user.values():
        lst.sort()
        assert [x[0] for x in lst] == list(range(1, len(lst) + 1))
        assert all((a[1], -a[2]) >= (b[1], -b[2]) for a, b in zip(lst, lst[1:]))


def test_fallback_fires_when_minimum_is_raised(spark, small):
    _, profiles, stats = small
    fb = recommend.candidate_fallback(profiles, stats, minimum=10_000)
    assert fb.where(~F.col("used_fallback")).count() == 0
    cands = recommend.recommendation_candidates(profiles, stats, minimum=10_000)
    assert cands.where(~F.col("used_fallback")).count() == 0
    per_user = cands.groupBy("user_id").count().agg(F.max("count")).first()[0]
    assert per_user == min(1000, stats.count())


def test_candidates_do_not_depend_on_copies_of_a_list(spark, small, monkeypatch):
    _, profiles, stats = small
    rows = lambda: sorted(map(tuple, recommend.recommendation_candidates(profiles, stats, minimum=50, max_candidates=80).collect()))
    whole = rows()
    monkeypatch.setattr(recommend, "SET_CUSTOMERS", 2)
    assert rows() == whole
    sales = {r.product_id: (r.department, -r.sales) for r in stats.collect()}
    wanted = {r.user_id: set((r.departments or [])[:3]) for r in profiles.collect()}
    got = {}
    for user, rank, product, fallback in whole:
        got.setdefault((user, fallback), []).append(product)
    assert {user for user, _ in got} == set(wanted)
    for (user, fallback), products in got.items():
        own = [p for p in sales if not wanted[user] or sales[p][0] in wanted[user]]
        assert fallback == (min(len(own), 80) < 50)
        expected = sorted(sales if fallback else own, key=lambda p: (sales[p][1], p))[:80]
        assert products == expected
