"""Labelled customer-product pairs for the reorder model.

Positives are a customer's favourite product names ranked 2 to 4 (rank 1 is
skipped on purpose), resolved to products. Negatives are drawn from the 200
best sellers and from the whole catalog. Every draw orders candidates by the
MD5 of a text built from the seed, the purpose and the ids, so draws are
repeatable and independent of partitioning. Customers meet the candidates as
arrays (the 200 best sellers, or a chunk of the catalog) and pick their draws
with array functions, so no customer-product pair rows are materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions import draw_key, rank_top
from basketflow.functions.ranking import rank_within
from basketflow.operators import products as product_ops

# Products that meet a slice of customers at once, and pairs that one task keys.
CHUNK_PRODUCTS = 1000
PAIRS_PER_TASK = 2_000_000
# Keys of a customer that the cut-off lets through on average.
DRAWN = 24


def sample_customers(profiles: DataFrame, n: int | None = 3000, seed: int = 42) -> DataFrame:
    """The first ``min(n, users)`` users by MD5 of ``'<seed>:customers:<user_id>'``."""
    keyed = profiles.select("user_id", draw_key(seed, "customers", "user_id").alias("_key"))
    ranked = rank_top(keyed, [F.col("_key").asc(), F.col("user_id").asc()], n, "draw_rank")
    return ranked.select("user_id", F.col("draw_rank").cast("int"))


def _favourites(profiles: DataFrame) -> DataFrame:
    return profiles.select("user_id", F.coalesce(F.col("top_products"), F.array().cast("array<string>")).alias("_fav"))


def positive_samples(sampled: DataFrame, profiles: DataFrame, names: DataFrame) -> DataFrame:
    """Favourites ranked 2, 3 and 4 of each sampled user, resolved to one product per name."""
    favs = sampled.join(profiles.select("user_id", "top_products"), "user_id").select(
        "user_id", F.posexplode(F.slice(F.coalesce("top_products", F.array().cast("array<string>")), 2, 3))
    )
    picks = favs.select("user_id", (F.col("pos") + 2).cast("int").alias("favourite_rank"), F.col("col").alias("product_name"))
    resolved = names.select("product_name", "product_id")
    return picks.join(resolved, "product_name").select(
        "user_id", "favourite_rank", "product_id", "product_name", F.lit(1).alias("label")
    )


def _pool_row(pool: DataFrame) -> DataFrame:
    """The pool as a single row holding an array of (product_id, product_name)."""
    return pool.agg(
        F.collect_list(F.struct("product_id", "product_name")).alias("_pool")
    ).withColumn("_one", F.lit(1))


def _attach_pool(users: DataFrame, pool: DataFrame) -> DataFrame:
    """Give each user row the (bounded) pool array: an equi-join to one broadcast row."""
    return users.withColumn("_one", F.lit(1)).join(F.broadcast(_pool_row(pool)), "_one").drop("_one")


def _pair_key(seed: int, purpose: str, product_id: F.Column, shared: bool = False) -> F.Column:
    """The draw key of a customer and a product; ``shared`` leaves the customer out."""
    user = [] if shared else [F.col("user_id").cast("string")]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *user, product_id.cast("string")))


def popular_negatives(sampled: DataFrame, profiles: DataFrame, popular: DataFrame, seed: int = 42, k: int = 2) -> DataFrame:
    """Up to ``k`` of the 200 best sellers per user, excluding favourite names, smallest draw key first."""
    users = sampled.select("user_id").join(_favourites(profiles), "user_id")
    with_pool = _attach_pool(users, popular.select("product_id", "product_name"))
    kept = F.filter("_pool", lambda p: ~F.array_contains(F.col("_fav"), p["product_name"]))
    keyed = F.transform(kept, lambda p: F.struct(_pair_key(seed, "popular", p["product_id"]).alias("k"), p["product_id"].alias("product_id"), p["product_name"].alias("product_name")))
    picks = with_pool.select("user_id", F.explode(F.slice(F.array_sort(keyed), 1, k)).alias("p"))
    return picks.select("user_id", "p.product_id", "p.product_name", F.lit(0).alias("label"))


def _smallest_keys(users: DataFrame, stats: DataFrame, products: int, seed: int, below: str | None) -> DataFrame:
    """Each user's catalog products whose draw key is under ``below`` (all if None).

    Users and catalog meet in blocks: a chunk of products, once for each slice
    of users, in a number of tasks that follows the number of pairs. The pairs
    are keyed and filtered as they arise and never stored.
    """
    spark = users.sparkSession
    pairs = users.count() * products
    tasks = max(1, min(pairs // PAIRS_PER_TASK + 1, 100_000))
    chunks = 1 + products // CHUNK_PRODUCTS
    slices = 1 + tasks // chunks
    if pairs < PAIRS_PER_TASK * spark.sparkContext.defaultParallelism:
        tasks = min(chunks * slices, spark.sparkContext.defaultParallelism)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # The parts of the keyed text are made once for each user and product, not for each pair.
    start = F.concat_ws(":", F.lit(str(seed)), F.lit("random"), F.col("user_id").cast("string")).alias("_start")
    catalog = stats.groupBy(F.pmod(F.xxhash64("product_id"), F.lit(chunks)).cast("int").alias("_chunk")).agg(
        F.collect_list(F.struct("product_id", "product_name", F.col("product_id").cast("string").alias("_end"))).alias("_items")
    )
    blocks = ["_chunk", "_slice"]
    left = users.select("user_id", start, F.pmod(F.xxhash64("user_id"), F.lit(slices)).cast("int").alias("_slice"), each(chunks).alias("_chunk"))
    met = left.repartition(tasks, *blocks).join(catalog.withColumn("_slice", each(slices)).repartition(tasks, *blocks), blocks)
    keyed = met.select("user_id", "_start", F.inline("_items")).select(
        "user_id", "product_id", "product_name", F.md5(F.concat_ws(":", "_start", "_end")).alias("_key")
    )
    return keyed if below is None else keyed.where(F.col("_key") < below)


def random_negatives(sampled: DataFrame, profiles: DataFrame, stats: DataFrame, seed: int = 42, k: int = 2,
                     shared: bool = False) -> DataFrame:
    """The ``k`` catalog products with the smallest draw key per user, then favourites dropped.

    Dropped draws are not replaced. With ``shared`` the key omits the user,
    so everyone draws the same products. Otherwise each user's keys are spread
    evenly, so the smallest lie under a cut-off that some ``DRAWN`` of them
    pass; only these are ranked. A user with fewer than ``k`` under it, one in
    many millions, is keyed against the whole catalog again.
    """
    users = sampled.select("user_id")
    if shared:
        drawn = stats.select("product_id", "product_name").orderBy(_pair_key(seed, "random", F.col("product_id"), shared=True)).limit(k)
        best = _attach_pool(users, drawn).select("user_id", F.inline("_pool"))
    else:
        products = stats.count()
        below = None if products <= 2 * DRAWN else f"{DRAWN * (1 << 32) // products:08x}"
        keyed = _smallest_keys(users, stats, products, seed, below)
        if below is not None:
            keyed = keyed.checkpoint()
            served = keyed.groupBy("user_id").count().where(F.col("count") >= k)
            short = users.join(served, "user_id", "left_anti").checkpoint()
            if not short.isEmpty():
                keyed = keyed.join(short, "user_id", "left_anti").unionByName(_smallest_keys(short, stats, products, seed, None))
        best = rank_within(keyed, ["user_id"], [F.col("_key").asc()], k)
    drawn = best.join(_favourites(profiles), "user_id")
    return drawn.where(~F.coalesce(F.array_contains("_fav", F.col("product_name")), F.lit(False))).select(
        "user_id", "product_id", "product_name", F.lit(0).alias("label")
    )


def training_set(positives: DataFrame, popular_neg: DataFrame, random_neg: DataFrame,
                 core: DataFrame, stats: DataFrame) -> DataFrame:
    """Bag union of the three samples with the five base features from the marts."""
    pairs = (
        positives.select("user_id", "product_id", "product_name", F.lit("positive").alias("source"), "label")
        .unionByName(popular_neg.select("user_id", "product_id", "product_name", F.lit("popular").alias("source"), "label"))
        .unionByName(random_neg.select("user_id", "product_id", "product_name", F.lit("random").alias("source"), "label"))
    )
    u = core.select(
        "user_id",
        F.col("order_count").cast("double").alias("order_count"),
        F.col("avg_basket").cast("double").alias("avg_basket"),
        F.col("reorder_rate").cast("double").alias("customer_reorder_rate"),
    )
    p = stats.select(
        "product_id",
        F.col("sales").cast("double").alias("product_sales"),
        F.col("avg_cart_position").cast("double").alias("avg_cart_position"),
    )
    return pairs.join(u, "user_id", "left").join(p, "product_id", "left").select(
        "user_id", "product_id", "product_name", "source", "order_count", "avg_basket",
        "customer_reorder_rate", "product_sales", "avg_cart_position", F.col("label").cast("int"),
    )


def label_balance(train: DataFrame) -> DataFrame:
    """Positives, negatives, percent positive and positives / max(negatives, 1)."""
    pos = F.count_if(F.col("label") == 1)
    neg = F.count_if(F.col("label") == 0)
    total = F.count(F.lit(1))
    return train.agg(
        pos.alias("positives"),
        neg.alias("negatives"),
        F.when(total > 0, pos * 100.0 / total).alias("positive_pct"),
        (pos / F.greatest(neg, F.lit(1))).cast("double").alias("ratio"),
    )


def names_for_training(stats: DataFrame) -> DataFrame:
    return product_ops.resolve_product_names(stats)


SAMPLE_CUSTOMERS_SQL = """
WITH users AS (SELECT DISTINCT user_id FROM order_lines)
SELECT user_id, (row_number() OVER (ORDER BY md5('42:customers:' || CAST(user_id AS VARCHAR)), user_id))::INT AS draw_rank
FROM users ORDER BY draw_rank LIMIT 3000
"""


def _training_ctes() -> str:
    from basketflow.operators import marts

    return (
        "WITH ps AS (" + marts.PRODUCT_STATS_SQL + "),\n"
        "prof AS (" + marts.CUSTOMER_PROFILES_SQL + "),\n"
        "sampled AS (" + SAMPLE_CUSTOMERS_SQL + "),\n"
        "names AS (SELECT product_name, arg_max(product_id, (sales, -product_id)) AS product_id FROM ps GROUP BY product_name)\n"
    )


POSITIVE_SAMPLES_SQL = _training_ctes() + """,
fav AS (SELECT user_id, favourite_rank, name FROM (
          SELECT user_id, unnest(top_products) AS name, generate_subscripts(top_products, 1) AS favourite_rank
          FROM prof WHERE user_id IN (SELECT user_id FROM sampled))
        WHERE favourite_rank BETWEEN 2 AND 4)
SELECT fav.user_id, fav.favourite_rank::INT AS favourite_rank, names.product_id, names.product_name, 1::INT AS label
FROM fav JOIN names ON names.product_name = fav.name
"""

POPULAR_NEGATIVES_SQL = _training_ctes() + """,
pool AS (SELECT product_id, product_name FROM ps ORDER BY sales DESC, product_id LIMIT 200),
cand AS (SELECT s.user_id, pool.product_id, pool.product_name,
                row_number() OVER (PARTITION BY s.user_id
                  ORDER BY md5('42:popular:' || CAST(s.user_id AS VARCHAR) || ':' || CAST(pool.product_id AS VARCHAR))) AS r
         FROM sampled s JOIN prof p ON p.user_id = s.user_id CROSS JOIN pool
         WHERE NOT list_contains(coalesce(p.top_products, []), pool.product_name))
SELECT user_id, product_id, product_name, 0::INT AS label FROM cand WHERE r <= 2
"""

RANDOM_NEGATIVES_SQL = _training_ctes() + """,
cand AS (SELECT s.user_id, ps.product_id, ps.product_name,
                row_number() OVER (PARTITION BY s.user_id
                  ORDER BY md5('42:random:' || CAST(s.user_id AS VARCHAR) || ':' || CAST(ps.product_id AS VARCHAR))) AS r
         FROM sampled s CROSS JOIN ps)
SELECT c.user_id, c.product_id, c.product_name, 0::INT AS label
FROM cand c JOIN prof p ON p.user_id = c.user_id
WHERE c.r <= 2 AND NOT list_contains(coalesce(p.top_products, []), c.product_name)
"""


def _training_set_sql() -> str:
    from basketflow.operators import marts

    def body(sql: str) -> str:
        return "(" + sql + ")"

    return (
        "WITH ps AS (" + marts.PRODUCT_STATS_SQL + "),\n"
        "prof AS (" + marts.CUSTOMER_PROFILES_SQL + "),\n"
        "pairs AS (\n"
        "  SELECT user_id, product_id, product_name, 'positive' AS source, label FROM " + body(POSITIVE_SAMPLES_SQL) + "\n"
        "  UNION ALL SELECT user_id, product_id, product_name, 'popular', label FROM " + body(POPULAR_NEGATIVES_SQL) + "\n"
        "  UNION ALL SELECT user_id, product_id, product_name, 'random', label FROM " + body(RANDOM_NEGATIVES_SQL) + ")\n"
        """SELECT p.user_id, p.product_id, p.product_name, p.source,
       CAST(prof.order_count AS DOUBLE) AS order_count, CAST(prof.avg_basket AS DOUBLE) AS avg_basket,
       CAST(prof.reorder_rate AS DOUBLE) AS customer_reorder_rate, CAST(ps.sales AS DOUBLE) AS product_sales,
       CAST(ps.avg_cart_position AS DOUBLE) AS avg_cart_position, CAST(p.label AS INTEGER) AS label
FROM pairs p LEFT JOIN prof ON prof.user_id = p.user_id LEFT JOIN ps ON ps.product_id = p.product_id
"""
    )


TRAINING_SET_SQL = _training_set_sql()

LABEL_BALANCE_SQL = "WITH t AS (" + TRAINING_SET_SQL + """)
SELECT CAST(count_if(label = 1) AS BIGINT) AS positives, CAST(count_if(label = 0) AS BIGINT) AS negatives,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(label = 1) / count(*) END AS positive_pct,
       CAST(count_if(label = 1) AS DOUBLE) / greatest(count_if(label = 0), 1) AS ratio
FROM t
"""

STRATIFIED_SPLIT_SQL = "WITH t AS (" + TRAINING_SET_SQL + """),
k AS (SELECT *, md5('42:split:' || CAST(user_id AS VARCHAR) || ':' || CAST(product_id AS VARCHAR) || ':' || source) AS key FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY key) AS rn, count(*) OVER (PARTITION BY label) AS n FROM k)
SELECT user_id, product_id, source, label, CASE WHEN rn <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""
