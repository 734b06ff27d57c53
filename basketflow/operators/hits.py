"""How many recommended products customers bought afterwards, against recommending best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.ranking import rank_within
from basketflow.operators.enrich import latest_order_headers


def bought_products(events: DataFrame, headers: DataFrame) -> DataFrame:
    """The distinct products of each customer's events; events of orders without a known customer are left out."""
    owners = latest_order_headers(headers).where("user_id IS NOT NULL").select("order_id", "user_id")
    return events.select("order_id", "product_id").distinct().join(owners, "order_id").select("user_id", "product_id").distinct()


def best_seller_lists(lengths: DataFrame, profiles: DataFrame, stats: DataFrame, longest: int) -> DataFrame:
    """For each customer, as many best sellers as ``recommended`` says, without the names they buy most."""
    by_sales = [F.col("sales").desc(), F.col("product_id").asc()]
    # A list holds at most its length of one name, so each name that a customer
    # buys most takes no more than that from the pool.
    pool = rank_within(stats.select("product_id", "product_name", "sales"), ["product_name"], by_sales, longest)
    names = profiles.agg(F.max(F.size("top_products"))).first()[0] or 0
    best = pool.orderBy(*by_sales).limit(longest * (max(names, 0) + 1)).collect()
    products = F.array(*[F.struct(F.lit(r.product_id).alias("product_id"), F.lit(r.product_name).alias("name")) for r in best])
    favourite = lambda p: F.coalesce(F.array_contains("top_products", p["name"]), F.lit(False))
    listed = F.slice(F.filter(products, lambda p: ~favourite(p)), F.lit(1), F.col("recommended").cast("int"))
    return lengths.join(profiles.select("user_id", "top_products"), "user_id").select("user_id", F.inline(listed)).drop("name")


def recommendation_hits(recommended: DataFrame, bought: DataFrame, profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Per customer with a list and purchases: how many products of either list they bought.

    ``profiles`` and ``stats`` are the marts that the recommendations came from.
    """
    lengths = recommended.groupBy("user_id").agg(F.count(F.lit(1)).alias("recommended"))
    longest = lengths.agg(F.max("recommended")).first()[0] or 1
    own = recommended.select("user_id", "product_id", F.lit(1).alias("own"), F.lit(0).alias("best"))
    best = best_seller_lists(lengths, profiles, stats, longest).select("user_id", "product_id", F.lit(0).alias("own"), F.lit(1).alias("best"))
    hits = own.unionByName(best).join(bought, ["user_id", "product_id"]).groupBy("user_id").agg(
        F.sum("own").alias("hits"), F.sum("best").alias("best_seller_hits")
    )
    buyers = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("bought"))
    return buyers.join(lengths, "user_id").join(hits, "user_id", "left").fillna(0, ["hits", "best_seller_hits"]).select(
        "user_id", "bought", "recommended", "hits", "best_seller_hits"
    )
