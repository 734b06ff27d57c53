"""Serving the reorder model: candidates, fallback, scoring and top-n per customer.

Customers share department sets, so candidates are ranked once per distinct
set of (up to) three departments, never per customer, and all customers of a
list are scored together. The global best sellers are the list of the empty
set: it serves customers without departments and those whose set yields too
few candidates.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import rank_top
from basketflow.functions.ranking import rank_within
from basketflow.operators import forest
from basketflow.operators.products import by_sales
from basketflow.schemas import BASE_FEATURES, FEATURE_NAMES

MAX_CANDIDATES = 1000
MIN_CANDIDATES = 100
SET_DEPARTMENTS = 3
# Customers that one copy of a set's list serves; common sets get several copies.
SET_CUSTOMERS = 1000


def _routed(profiles: DataFrame, stats: DataFrame, minimum: int, max_candidates: int) -> DataFrame:
    """Profiles with ``department_candidates``, ``used_fallback`` and the list that serves them.

    The list is named by ``_list`` (a sorted department set) and ``_copy``;
    ``_copies`` says how many copies of it there are.
    """
    nothing = F.array().cast("array<string>")
    first = F.slice(F.coalesce("departments", nothing), 1, SET_DEPARTMENTS)
    keyed = profiles.withColumn("_set", F.array_sort(F.array_distinct(first)))
    sets = keyed.groupBy("_set").agg(F.count(F.lit(1)).alias("_customers"))
    per_department = stats.groupBy("department").agg(F.count(F.lit(1)).alias("_products"))
    sizes = (
        sets.select("_set", F.explode("_set").alias("department"))
        .join(per_department, "department").groupBy("_set").agg(F.sum("_products").alias("_available"))
    )
    available = F.when(F.size("_set") == 0, F.lit(stats.count())).otherwise(F.coalesce("_available", F.lit(0)))
    routes = (
        sets.join(sizes, "_set", "left")
        .withColumn("department_candidates", F.least(available, F.lit(max_candidates)).cast("long"))
        .withColumn("used_fallback", F.col("department_candidates") < minimum)
        .withColumn("_list", F.when(F.col("used_fallback"), nothing).otherwise(F.col("_set")))
        .withColumn("_copies", F.ceil(F.sum("_customers").over(Window.partitionBy("_list")) / SET_CUSTOMERS).cast("int"))
        .drop("_customers", "_available")
    )
    return keyed.join(routes, "_set").withColumn("_copy", F.pmod(F.xxhash64("user_id"), "_copies").cast("int")).drop("_set")


def _candidate_lists(routed: DataFrame, stats: DataFrame, max_candidates: int) -> DataFrame:
    """The best sellers of every list in use, as one array of ``_candidates`` for each copy."""
    lists = routed.select("_list", "_copies").distinct()
    # No list reaches beyond the best sellers of each of its departments.
    best = rank_within(stats.where("department is not null"), ["department"], by_sales(), max_candidates).drop("rank")
    own = lists.select("_list", F.explode("_list").alias("department")).join(best, "department")
    ranked = rank_within(own, ["_list"], by_sales(), max_candidates, "candidate_rank")
    everything = rank_top(stats, by_sales(), max_candidates, "candidate_rank").withColumn("_list", F.array().cast("array<string>"))
    columns = ["candidate_rank", "product_id", "product_name", "sales", "avg_cart_position"]
    gathered = (
        ranked.select("_list", *columns).unionByName(everything.select("_list", *columns))
        .groupBy("_list").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("_candidates"))
    )
    return gathered.join(lists, "_list").select(
        "_list", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_copy"), "_candidates"
    )


def candidate_fallback(profiles: DataFrame, stats: DataFrame, minimum: int = MIN_CANDIDATES,
                       max_candidates: int = MAX_CANDIDATES) -> DataFrame:
    """Per profile: candidates from its departments (capped) and whether it falls back."""
    return _routed(profiles, stats, minimum, max_candidates).select("user_id", "department_candidates", "used_fallback")


def _with_candidates(profiles: DataFrame, stats: DataFrame, minimum: int, max_candidates: int) -> DataFrame:
    routed = _routed(profiles, stats, minimum, max_candidates)
    return routed.join(_candidate_lists(routed, stats, max_candidates), ["_list", "_copy"])


def recommendation_candidates(profiles: DataFrame, stats: DataFrame, minimum: int = MIN_CANDIDATES,
                              max_candidates: int = MAX_CANDIDATES) -> DataFrame:
    """(user_id, candidate_rank, product_id, used_fallback) for every profile."""
    pairs = _with_candidates(profiles, stats, minimum, max_candidates).select("user_id", "used_fallback", F.inline("_candidates"))
    return pairs.select("user_id", F.col("candidate_rank").cast("int"), "product_id", "used_fallback")


def _scorer(trees: list[forest.Tree], best: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that scores the customers of one list against its products."""

    def score(customers: pa.Table, products: pa.Table) -> pa.Table:
        if not len(customers) or not len(products):
            return pa.table({"user_id": pa.array([], "int64"), "product_id": pa.array([], "int64"), "probability": pa.array([], "float64")})
        products = products.sort_by("product_id")
        matrix = lambda t: t["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(t), -1)
        found = forest.probabilities(trees, matrix(customers), matrix(products))
        places: dict[str, list[int]] = {}
        for place, name in enumerate(products["product_name"].to_pylist()):
            if name is not None:
                places.setdefault(name, []).append(place)
        wanted = np.ones(found.shape, bool)
        for row, names in enumerate(customers["top_products"].to_pylist()):
            for name in names or ():
                wanted[row, places.get(name, [])] = False
        if best is None:
            rows, columns = np.nonzero(wanted)
        else:
            # All scores above the last one kept, and of those equal to it the first: products are in order of their ids.
            scores = np.where(wanted, found, -1.0)
            last = np.partition(scores, max(len(products) - best, 0), axis=1)[:, max(len(products) - best, 0), None]
            above, equal = scores > last, scores == last
            room = best - above.sum(axis=1, keepdims=True)
            rows, columns = np.nonzero(wanted & (above | (equal & (equal.cumsum(axis=1, dtype=np.int32) <= room))))
        return pa.table({
            "user_id": customers["user_id"].take(pa.array(rows)),
            "product_id": products["product_id"].take(pa.array(columns)),
            "probability": found[rows, columns],
        })

    return score


def score_pairs(model: PipelineModel, profiles: DataFrame, stats: DataFrame, minimum: int = MIN_CANDIDATES,
                max_candidates: int = MAX_CANDIDATES, best: int | None = None) -> DataFrame:
    """P(class 1) for every candidate whose name is not among the customer's top products.

    With ``best``, only that many of each customer's pairs are returned: those
    with the highest probability, ties by product id.
    """
    spark = profiles.sparkSession
    routed = _routed(profiles, stats, minimum, max_candidates)
    lists = _candidate_lists(routed, stats, max_candidates).select("_list", "_copy", F.inline("_candidates"))
    known = lambda df, **columns: df.withColumns({
        name: columns.get(name, F.lit(None)).cast("double") for name in BASE_FEATURES
    })
    features = F.array(*[f"s_{name}" for name in FEATURE_NAMES]).alias("features")
    customers = known(
        routed.select("_list", "_copy", "user_id", "top_products", *[F.col(c).alias(f"_{c}") for c in ("order_count", "avg_basket", "reorder_rate")]),
        order_count=F.col("_order_count"), avg_basket=F.col("_avg_basket"), customer_reorder_rate=F.col("_reorder_rate"),
    )
    products = known(
        lists.withColumnRenamed("avg_cart_position", "_position"), product_sales=F.col("sales"), avg_cart_position=F.col("_position"),
    )
    derive = model.stages[0].transform
    # The tables are small and the scores many: a fixed number of tasks keeps them from being merged into a few.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    customers = derive(customers).select("_list", "_copy", "user_id", "top_products", features)
    products = derive(products).select(F.col("_list").alias("_of_list"), F.col("_copy").alias("_of_copy"), "product_id", "product_name", features)
    own, offered = ["_list", "_copy"], ["_of_list", "_of_copy"]
    score = _scorer(forest.read_trees(spark, model.stages[-1]), best)
    return customers.repartition(tasks, *own).groupBy(*own).cogroup(products.repartition(tasks, *offered).groupBy(*offered)).applyInArrow(
        score, "user_id long, product_id long, probability double"
    )


def recommend(scores: DataFrame, stats: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-scored products per user, ties by product id, with their catalog labels."""
    if not 5 <= n <= 20:
        raise ValueError("n must be between 5 and 20")
    top = rank_within(scores, ["user_id"], [F.col("probability").desc(), F.col("product_id").asc()], n)
    labels = stats.select("product_id", "product_name", "department", "aisle", "sales", "reorder_rate")
    return top.join(labels, "product_id").select(
        "user_id", F.col("rank").cast("int"), "product_id", "product_name", "department", "aisle",
        "probability", "sales", "reorder_rate",
    )


def recommendation_quality(recs: DataFrame, good: float = 0.5, medium: float = 0.3) -> DataFrame:
    agg = recs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("probability").alias("mean_score"),
        F.max("probability").alias("max_score"),
        F.min("probability").alias("min_score"),
    )
    grade = F.when(F.col("mean_score") > good, "good").when(F.col("mean_score") > medium, "medium").otherwise("poor")
    return agg.withColumn("grade", grade)


def _candidate_fallback_sql() -> str:
    from basketflow.operators import marts

    return """
WITH ps AS (""" + marts.PRODUCT_STATS_SQL + """),
prof AS (""" + marts.CUSTOMER_PROFILES_SQL + """),
sets AS (SELECT user_id, departments[1:3] AS deps FROM prof),
n_all AS (SELECT count(*) AS n FROM ps)
SELECT s.user_id,
       least(1000, CASE WHEN len(s.deps) = 0 THEN (SELECT n FROM n_all)
                        ELSE (SELECT count(*) FROM ps WHERE list_contains(s.deps, ps.department)) END)::BIGINT
         AS department_candidates,
       least(1000, CASE WHEN len(s.deps) = 0 THEN (SELECT n FROM n_all)
                        ELSE (SELECT count(*) FROM ps WHERE list_contains(s.deps, ps.department)) END) < 100
         AS used_fallback
FROM sets s
"""


CANDIDATE_FALLBACK_SQL = _candidate_fallback_sql()


def _candidates_sql() -> str:
    from basketflow.operators import marts

    return """
WITH ps AS (""" + marts.PRODUCT_STATS_SQL + """),
prof AS (""" + marts.CUSTOMER_PROFILES_SQL + """),
sets AS (SELECT user_id, departments[1:3] AS deps FROM prof),
top_all AS (SELECT product_id, row_number() OVER (ORDER BY sales DESC, product_id) AS r FROM ps QUALIFY r <= 1000),
own AS (SELECT s.user_id, ps.product_id,
               row_number() OVER (PARTITION BY s.user_id ORDER BY ps.sales DESC, ps.product_id) AS r,
               count(*) OVER (PARTITION BY s.user_id) AS n
        FROM sets s JOIN ps ON list_contains(s.deps, ps.department) WHERE len(s.deps) > 0)
SELECT user_id, CAST(r AS INTEGER) AS candidate_rank, product_id, false AS used_fallback
FROM own WHERE n >= 100 AND r <= 1000
UNION ALL
SELECT s.user_id, CAST(g.r AS INTEGER), g.product_id, true
FROM sets s CROSS JOIN top_all g
WHERE len(s.deps) > 0 AND (SELECT count(*) FROM ps WHERE list_contains(s.deps, ps.department)) < 100
UNION ALL
SELECT s.user_id, CAST(g.r AS INTEGER), g.product_id, (SELECT least(count(*), 1000) FROM ps) < 100
FROM sets s CROSS JOIN top_all g WHERE len(s.deps) = 0
"""


RECOMMENDATION_CANDIDATES_SQL = _candidates_sql()
