"""The recommendation job: candidates, scoring with the saved model, top n per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow import session
from basketflow.operators import hits, marts, model, next_basket, recommend, segments
from basketflow.plans import training
from basketflow.sources import messages, tables


def recommendation_candidates(spark: SparkSession, data_dir: str, minimum: int = recommend.MIN_CANDIDATES) -> DataFrame:
    profiles, stats = training.checkpointed_marts(spark, data_dir)
    return recommend.recommendation_candidates(profiles, stats, minimum)


def candidate_fallback(spark: SparkSession, data_dir: str, minimum: int = recommend.MIN_CANDIDATES) -> DataFrame:
    profiles, stats = training.checkpointed_marts(spark, data_dir)
    return recommend.candidate_fallback(profiles, stats, minimum)


def _scores(spark: SparkSession, data_dir: str, computed: training.Marts, model_dir: str | None = None,
            user_ids: list[int] | None = None, best: int | None = None) -> DataFrame:
    """Scores of the candidates of all customers, or of ``user_ids``, by the marts that are ``computed``.

    With ``best``, only that many of each customer's highest scores.
    """
    folder = model.newest_model(spark, model_dir) if model_dir else training.train_bundle(spark, data_dir, computed=computed)["folder"]
    fitted, _ = model.load_model(spark, folder)
    profiles, stats = computed
    if user_ids is not None:
        chosen = spark.createDataFrame([(int(u),) for u in set(user_ids)], "user_id long")
        profiles = profiles.join(chosen, "user_id", "left_semi")
    return recommend.score_pairs(fitted, profiles, stats, best=best)


def score_pairs(spark: SparkSession, data_dir: str, model_dir: str | None = None, user_ids: list[int] | None = None) -> DataFrame:
    return _scores(spark, data_dir, training.checkpointed_marts(spark, data_dir), model_dir, user_ids)


def recommend_products(spark: SparkSession, data_dir: str, n: int = 10, out_dir: str | None = None,
                       model_dir: str | None = None, user_ids: list[int] | None = None,
                       computed: training.Marts | None = None) -> DataFrame:
    """Top ``n`` recommendations per customer, written as a table keyed by (user_id, rank).

    ``model_dir`` names a store of models; without it one is trained first.
    ``user_ids`` limits the work to these customers. The marts are taken from
    ``computed`` if given; training and scoring share them.
    """
    computed = computed or training.checkpointed_marts(spark, data_dir)
    scores = _scores(spark, data_dir, computed, model_dir, user_ids, best=n)
    out = out_dir or session.run_folder(spark, "recommendations")
    recommend.recommend(scores, computed[1], n).write.parquet(out)
    return spark.read.parquet(out)


def recommend_for_customers(spark: SparkSession, data_dir: str, model_dir: str, user_ids: list[int] | None = None,
                            n: int = 10) -> DataFrame:
    """Serve recommendations from the stored profiles and the newest model of the store ``model_dir``.

    Nothing is trained; without a published model this fails. Profiles are
    taken as they stand in ``stored_profiles``; ids without one give no rows,
    and no ``user_ids`` means every stored profile.
    """
    session.prepare(spark)
    session.ensure_checkpoint_dir(spark)
    fitted, _ = model.load_model(spark, model.newest_model(spark, model_dir))
    profiles = tables.stored_profiles(spark, data_dir)
    if user_ids is not None:
        chosen = spark.createDataFrame([(int(u),) for u in set(user_ids)], "user_id long")
        profiles = profiles.join(chosen, "user_id", "left_semi")
    stats = marts.product_stats(tables.order_lines(spark, data_dir)).checkpoint()
    return recommend.recommend(recommend.score_pairs(fitted, profiles, stats, best=n), stats, n)


def recommendation_quality(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    return recommend.recommendation_quality(recommend_products(spark, data_dir, model_dir=model_dir))


def recommendation_hits(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Recommended products that customers bought in the orders since, beside the hits of best sellers."""
    profiles, stats = training.checkpointed_marts(spark, data_dir)
    recommended = recommend_products(spark, data_dir, model_dir=model_dir, computed=(profiles, stats)).select("user_id", "product_id")
    events = messages.decode_order_messages(tables.order_messages(spark, data_dir))
    bought = hits.bought_products(events, tables.order_headers(spark, data_dir)).checkpoint()
    return hits.recommendation_hits(recommended, bought, profiles, stats)


def predict_next_basket(spark: SparkSession, data_dir: str, n: int = 10, model_dir: str | None = None) -> DataFrame:
    """The ``n`` products each customer is likeliest to buy again next; the model is fitted and published in ``model_dir``."""
    session.prepare(spark)
    session.ensure_checkpoint_dir(spark)
    held = next_basket.held_products(tables.order_lines(spark, data_dir)).checkpoint()
    fitted = next_basket.fit(held)
    if fitted is not None:
        folder = session.run_folder(spark, "next-basket-model")
        fitted.write().save(folder)
        model.publish_model(spark, model_dir or f"{folder}-store", folder)
    return next_basket.predict(held, fitted, n)


def segment_customers(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    session.prepare(spark)
    session.ensure_checkpoint_dir(spark)
    return segments.segment_customers(marts.customer_profile_core(tables.order_lines(spark, data_dir)), k)
