"""K-means over whole numbers, written as column expressions.

Vectors become integers once per scan (``floor(scale * x)``), so distances,
sums and means are exact and the clusters do not depend on the order or the
partitioning of the rows. Each round is one scan: ``zip_with`` and
``aggregate`` compute the squared distances to the centroids, which stand in
the plan as literals, ``array_min`` picks the nearest one, and grouped column
sums, combined before the shuffle, give the next centroids. Only the sums of a
few clusters reach Spark's driver.

Defined results: vectors of another length, vectors that are null or hold null
or non-finite components, and those with a component of ``LARGEST`` or more,
whose distances would not fit a long, take no part; repeated rows count each
time; with fewer vectors than clusters there are fewer clusters; an empty table
gives an empty result; a total beyond a long is null.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.sources.tables import read_table

SCALE = 1024
LARGEST = float(1 << 17)


def whole_vectors(vectors: DataFrame, dimensions: int, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Ids and integer components (``x``) of the usable vectors."""
    usable = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST)
    return vectors.where((F.size(vector) == dimensions) & F.forall(vector, lambda v: F.coalesce(usable(v), F.lit(False)))).select(
        "vec_id", F.transform(vector, lambda v: F.floor(v.cast("double") * scale)).alias("x")
    )


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids come first in the order of a seeded SHA-256."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [list(row["x"]) for row in whole.orderBy(draw, "x").limit(clusters).collect()]


def nearest(centroids: list[list[int]], x: str = "x") -> Column:
    """``distance`` (squared) and ``cluster`` of the nearest centroid; ties go to the smaller number."""
    def distance(centroid: list[int]) -> Column:
        # Folded into one array literal when the query is planned.
        literal = F.split(F.lit(",".join(map(str, centroid))), ",").cast("array<long>")
        steps = F.zip_with(x, literal, lambda a, b: (a - b) * (a - b))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return F.array_min(
        F.array(*[F.struct(distance(c).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centroids)])
    )


def fit_centroids(whole: DataFrame, clusters: int, rounds: int, seed: int = 0) -> list[list[int]]:
    """Centroids after ``rounds`` rounds; one that no vector is nearest to stays where it is."""
    centroids = first_centroids(whole, clusters, seed)
    if not centroids:
        return []
    sums = [F.sum(F.get("x", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    for _ in range(rounds):
        placed = whole.select("x", nearest(centroids)["cluster"].alias("cluster"))
        for cluster, count, *totals in placed.groupBy("cluster").agg(F.count("x"), *sums).collect():
            centroids[cluster] = [total // count for total in totals]
    return centroids


def assign_clusters(whole: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, with totals.

    ``cluster_inertia`` and ``inertia`` are the distances summed over the
    cluster and over all vectors; ``centroid_sha256`` identifies the centroid.
    """
    if not centroids:
        placed = whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    else:
        best = whole.select("vec_id", nearest(centroids).alias("best"))
        placed = best.select("vec_id", "best.cluster", "best.distance")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids] or [""]
    # One row for each cluster.
    totals = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    totals = totals.withColumn("inertia", F.try_sum("cluster_inertia").over(Window.partitionBy()))
    return placed.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.get(F.array(*map(F.lit, digests)), F.col("cluster")).alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the 64-dimensional embeddings after ten rounds."""
    whole = whole_vectors(read_table(spark, folder, "embeddings"), dimensions=64)
    return assign_clusters(whole, fit_centroids(whole, clusters=8, rounds=10, seed=3))
