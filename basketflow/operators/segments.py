"""Groups of customers with similar buying habits, by k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HABITS = ["order_count", "avg_basket", "reorder_rate", "days_away"]
# k-means can end in a poor division; the best of this many starts is kept.
STARTS = 8
MAX_ROUNDS = 300


def buying_habits(profiles: DataFrame) -> DataFrame:
    """Each customer's four habits in standard deviations from the mean of all.

    ``days_away`` is the time since the last purchase, counted from the newest
    one of anybody. A habit that all customers share is 0.
    """
    newest = profiles.agg(F.max(F.unix_micros("last_seen"))).first()[0]
    days = (F.lit(newest) - F.unix_micros("last_seen")) / (86400 * 1e6)
    raw = profiles.where("user_id <> 0").withColumn("days_away", days).select("user_id", *[F.col(h).cast("double").alias(h) for h in HABITS])
    scale = raw.agg(*[F.avg(h).alias(f"mean_{h}") for h in HABITS], *[F.stddev_pop(h).alias(f"spread_{h}") for h in HABITS]).first()
    standard = [
        ((F.col(h) - scale[f"mean_{h}"]) / scale[f"spread_{h}"] if scale[f"spread_{h}"] else F.lit(0.0)).alias(h) for h in HABITS
    ]
    return raw.select("user_id", *standard)


def segment_customers(profiles: DataFrame, k: int = 4, starts: int = STARTS) -> DataFrame:
    """Divide customers into at most ``k`` segments: user_id, segment (from 1) and distance to its centre.

    The centre is the mean of the segment's customers. Customers alike in all
    habits share a segment, so fewer than ``k`` kinds give fewer segments.
    """
    habits = buying_habits(profiles.select("user_id", "order_count", "avg_basket", "reorder_rate", "last_seen").checkpoint())
    points = VectorAssembler(inputCols=HABITS, outputCol="habits").transform(habits).checkpoint()
    if points.isEmpty():
        return points.select("user_id", F.lit(1).alias("segment"), F.lit(0.0).alias("distance"))
    fits = [
        KMeans(k=k, seed=seed, maxIter=MAX_ROUNDS, tol=1e-6, featuresCol="habits", predictionCol="segment").fit(points)
        for seed in range(starts)
    ]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    placed = best.transform(points)
    centres = placed.groupBy("segment").agg(*[F.avg(h).alias(f"_{h}") for h in HABITS])
    squares = sum(((F.col(h) - F.col(f"_{h}")) ** 2 for h in HABITS), F.lit(0.0))
    # At most k rows.
    return placed.join(F.broadcast(centres), "segment").select(
        "user_id", (F.col("segment") + 1).cast("int").alias("segment"), F.sqrt(squares).alias("distance")
    )
