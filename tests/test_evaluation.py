"""Features, evaluation and forecasts on small tables with values worked out by hand."""

import datetime as dt
import json
import math
import statistics

import pytest
from pyspark.sql import functions as F

from basketflow.operators import features, forecast, model, recommend
from basketflow.plans import catalog, quality, recommendation, sql, training
from basketflow.schemas import FEATURE_NAMES
from basketflow.session import run_folder
from basketflow.sources import tables
from tests import oracle

SCORED = "split string, label int, prediction double, probability double"


@pytest.fixture(scope="module")
def scored(spark):
    test = [(1, 1.0, 0.9), (1, 0.0, 0.4), (0, 1.0, 0.6), (0, 0.0, 0.4), (0, 0.0, 0.1), (1, 1.0, 0.7)]
    train = [(1, 1.0, 0.9), (0, 0.0, 0.2), (0, 1.0, 0.8), (1, 1.0, 0.9)]
    return spark.createDataFrame([("test", *r) for r in test] + [("train", *r) for r in train], SCORED)


def test_confusion_metrics_and_diagnosis(scored):
    test = scored.where("split = 'test'")
    assert model.confusion(test).first().asDict() == {"tn": 2, "fp": 1, "fn": 1, "tp": 2}
    m = model.classification_metrics(scored, 1.5).first()
    assert (m.train_accuracy, m.fit_seconds) == (0.75, 1.5)
    assert all(math.isclose(m[k], 2 / 3) for k in ("test_accuracy", "precision", "recall", "f1"))
    judged = model.fit_diagnosis(model.classification_metrics(scored, None)).first()
    assert judged.diagnosis == "overfitting" and math.isclose(judged.gap, 0.75 - 2 / 3)


def test_auc_counts_ties_as_half(spark, scored):
    # Of nine pairs, seven are in order, one is tied and one is the wrong way round.
    found = model.roc_auc(scored.where("split = 'test'")).first()
    assert (found.n_pos, found.n_neg) == (3, 3) and math.isclose(found.auc, 7.5 / 9)
    assert model.roc_auc(scored.where("label = 1")).first().auc is None


PAIRS = (
    "user_id long, product_id long, order_count double, avg_basket double, customer_reorder_rate double, "
    "product_sales double, avg_cart_position double, label int, split string"
)


def test_features_are_filled_derived_and_scaled_from_training_rows(spark):
    rows = [
        (1, 1, 2.0, 5.0, 50.0, 10.0, 1.0, 1, "train"),
        (2, 2, 4.0, None, 0.0, 30.0, 3.0, 0, "train"),
        (3, 3, 9.0, 7.0, 10.0, None, 2.0, 0, "train"),
        (4, 4, None, 100.0, 10.0, 60.0, 0.0, 1, "test"),
    ]
    pairs = spark.createDataFrame(rows, PAIRS)
    imputed = {r.feature: (r.null_count, r.fill_value) for r in features.impute_table(spark, pairs).collect()}
    assert imputed["order_count"] == (0, 4.0) and imputed["avg_basket"] == (1, 6.0) and imputed["product_sales"] == (1, 20.0)
    params = features.fit_feature_params(spark, pairs)
    got = {r.user_id: dict(zip(FEATURE_NAMES, r.features)) for r in features.derive_features(pairs, params).collect()}
    assert got[4]["order_count"] == 4.0 and got[4]["popularity_ratio"] == 2.0
    assert got[1]["client_loyalty"] == 100.0 and got[2]["client_engagement"] == 24.0
    assert math.isclose(got[1]["product_popularity_score"], math.log1p(10) / 2)
    scale = {r.feature: (r.mean, r.std) for r in features.scaling_table(spark, params).collect()}
    for name in FEATURE_NAMES:
        values = [got[u][name] for u in (1, 2, 3)]
        assert math.isclose(scale[name][0], statistics.mean(values)) and math.isclose(scale[name][1], statistics.pstdev(values), abs_tol=1e-9)


def test_recommendations_are_graded_by_their_mean_score(spark):
    rows = [(1, 0.9), (1, 0.3), (2, 0.4), (2, 0.4), (3, 0.3)]
    graded = recommend.recommendation_quality(spark.createDataFrame(rows, "user_id long, probability double"))
    assert {r.user_id: (r["count"], r.grade) for r in graded.collect()} == {1: (2, "good"), 2: (2, "medium"), 3: (1, "poor")}


def test_serving_loads_the_newest_model_and_never_fits(spark, monkeypatch):
    folder, store = oracle.data_dir("sf0.01"), run_folder(spark, "models")
    with pytest.raises(FileNotFoundError):
        recommendation.recommend_for_customers(spark, folder, store)
    first = training.train_bundle(spark, folder, store)["folder"]
    second = training.train_bundle(spark, folder, store)["folder"]
    assert first != second and model.newest_model(spark, store) == second
    monkeypatch.setattr(model, "fit", None)
    users = [r.user_id for r in tables.stored_profiles(spark, folder).orderBy("user_id").limit(20).collect()]
    among = recommendation.recommend_for_customers(spark, folder, store, users).where(F.col("user_id") == users[3]).collect()
    alone = recommendation.recommend_for_customers(spark, folder, store, [users[3], users[3], -5]).collect()
    assert sorted(alone) == sorted(among) and len(alone) == 10
    top = training.feature_importance(spark, folder, store).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5] and all(a.importance >= b.importance for a, b in zip(top, top[1:]))
    assert 0 < sum(r.importance for r in top) <= 1 + 1e-9


def test_forecast_covers_the_last_days_and_is_scored(spark):
    start = dt.date(2026, 1, 5)
    days = [(d, start + dt.timedelta(i), (i + 1) % 7, 100 * (1 + (d == "dairy")) + 10 * (i % 7)) for i in range(60) for d in ("dairy", "produce")]
    found, _ = forecast.forecast_demand(spark.createDataFrame(days, "department string, event_date date, dow int, lines long"))
    rows = found.collect()
    assert {r.event_date for r in rows} == {start + dt.timedelta(i) for i in range(46, 60)} and len(rows) == 28
    assert forecast.forecast_vs_actual(found).first().r2 > 0.9
    exact = spark.createDataFrame([(1.0, 2), (3.0, 2), (8.0, 8)], "predicted_lines double, actual_lines long")
    assert tuple(forecast.forecast_vs_actual(exact).first()) == (3, 1 - 2 / 24, 2 / 3)


def test_raw_fields_and_the_quality_page_agree_with_the_tables(spark):
    folder = oracle.data_dir("sf0.001")
    lines = tables.order_lines(spark, folder)
    page = {(r.section, r["item"], r.metric): r.value for r in quality.quality_page(spark, folder).collect()}
    days = {r[0]: r[1] for r in lines.groupBy(F.to_date("event_time")).agg(F.count_distinct("order_id")).collect()}
    shown = {item: int(v) for (section, item, metric), v in page.items() if section == "daily_orders" and v.isdigit()}
    assert shown == {str(d): n for d, n in days.items()}
    large = lines.groupBy("order_id").count().where("count > 50").count()
    assert len({item for section, item, _ in page if section == "oversized_baskets"}) == large
    objects = []
    for r in tables.order_messages(spark, folder).select("value").collect():
        try:
            objects.append(json.loads(bytes(r.value).decode()))
        except ValueError:
            objects.append(None)
    given = lambda name: sum(isinstance(o, dict) and o.get(name) is not None for o in objects)
    raw = {r.field: (r.total, r.non_null) for r in quality.raw_event_completeness(spark, folder).collect()}
    assert raw == {name: (len(objects), given(name)) for name in raw} and {"order_id", "product_id"} <= raw.keys()


def test_sql_and_lookups_read_the_facts(spark):
    folder = oracle.data_dir("sf0.001")
    lines = tables.order_lines(spark, folder)
    assert sql.sql_over_facts(spark, folder, "SELECT count(*) AS n FROM order_lines").first()["n"] == lines.count()
    wanted = [r.user_id for r in lines.select("user_id").distinct().limit(3).collect()]
    assert {r.user_id for r in catalog.customer_lookup(spark, folder, wanted + [-1]).collect()} == set(wanted)
