"""Approximate nearest neighbours by cross-polytope hashing.

A unit vector is turned by fast Hadamard pseudo-rotations and assigned to the
signed axis nearest to it. Close vectors tend to share an axis. Several tables
use different rotations; a query looks into the axes nearest to it in every
table (multiprobe) and ranks what it finds there by exact distance on the
original vectors. How many axes a query has to probe depends on the vectors: it
is measured on a bounded sample of them, against exact neighbours, separately
for each vector length. Neighbours are nearer in the whole table than in a
sample, so the measured number errs towards too many.

Defined results: null and zero vectors and vectors with null or non-finite
components take no part; vectors are compared only with vectors of the same
length; every row is a candidate of its own, so a repeated row can be found by
its twin; equal distances go to the smaller id, a row without an id comes last. A query that finds fewer than
``k`` rows in its axes looks through all axes of one table, that is all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.storage import saved
from basketflow.sources.tables import read_table

TABLES = 4
# Rotated coordinates that serve as axes; longer vectors use the first ones.
AXES = 64
# The share of a sample's nearest neighbours that the probed axes must hold.
RECALL = 0.97
SAMPLE_ROWS, SAMPLE_QUERIES = 4000, 200
# Rows of one bucket that are compared in one task; fuller buckets are split.
BUCKET_ROWS = 20_000
NO_ID = (1 << 63) - 1


@lru_cache(maxsize=64)
def _signs(table: int, size: int) -> np.ndarray:
    return np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the length is a power of two."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), -1)
        half *= 2
    return rows


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each rotated vector, nearest first.

    Axis ``i`` is number ``i``; its opposite is ``i`` plus the number of axes.
    """
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    for signs in _signs(table, size):
        turned = _hadamard(turned * signs) / np.sqrt(size)
    turned = turned[:, :AXES]
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def _exact(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.sqrt(((matrix - vector) ** 2).sum(axis=1))


def probes_needed(vectors: np.ndarray, k: int, tables: int, recall: float = RECALL) -> int:
    """Axes that each query must probe for ``recall`` of its ``k`` nearest among ``vectors``."""
    queries = vectors[:SAMPLE_QUERIES]
    near = np.array([np.argsort(_exact(vectors, q), kind="stable")[1 : k + 1] for q in queries])
    if not near.size:
        return 1
    ranks = np.full(near.shape, 2 * AXES)
    for table in range(tables):
        own = nearest_axes(vectors, table, 1)[:, 0]
        probed = nearest_axes(queries, table, 2 * AXES)
        # The place of each neighbour's axis in the order in which the query probes.
        ranks = np.minimum(ranks, np.argsort(probed, axis=1)[np.arange(len(queries))[:, None], own[near]])
    return 1 + int(np.quantile(ranks, recall, method="higher"))


def measured_probes(rows: DataFrame, k: int, tables: int) -> dict[int, int]:
    """Probes for each vector length, from a sample in the order of a hash."""
    drawn = Window.partitionBy("size").orderBy(F.xxhash64("vector", "id"), "row")
    sample = rows.withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= SAMPLE_ROWS).select("size", "vector").toPandas()
    return {
        int(size): probes_needed(np.frombuffer(b"".join(own["vector"]), "<f8").reshape(len(own), size), k, tables)
        for size, own in sample.groupby("size")
    }


def _hashed(rows: DataFrame, tables: int, probes: dict[int, int] | int | None) -> DataFrame:
    """One row for each table and probed axis, a number that may depend on the length; None: all axes."""

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for size, own in part.groupby("size"):
                vectors = np.frombuffer(b"".join(own["vector"]), "<f8").reshape(len(own), size)
                count = probes.get(size) if isinstance(probes, dict) else probes
                for table in range(tables):
                    axes = nearest_axes(vectors, table, count or 2 * AXES)
                    yield own.iloc[np.repeat(np.arange(len(own)), axes.shape[1])].assign(table=table, axis=axes.ravel())

    return rows.mapInPandas(assign, "row long, id long, size int, vector binary, table int, axis int")


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Numbered rows with a finite, non-zero vector, packed as doubles."""

    @F.pandas_udf("binary")
    def pack(values: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(v, dtype="<f8").tobytes() for v in values])

    value = F.col(vector_column)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    # Rows without an id come last among equals; the largest long stands for them.
    return vectors.where(value.isNotNull() & finite & F.exists(value, lambda x: x != 0)).select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
        F.size(value).alias("size"), pack(value).alias("vector"),
    )


def _search(queries: DataFrame, rows: DataFrame, k: int, tables: int, probes: dict[int, int] | None) -> DataFrame:
    """Up to ``k`` nearest rows for each query among those that share a probed axis."""
    keys = ["size", "table", "axis"]
    stored = _hashed(rows, tables, 1)
    # At most a few hundred rows for each vector length: one for each axis of each table.
    pieces = saved(stored.groupBy(*keys).agg(F.ceil(F.count("row") / BUCKET_ROWS).cast("int").alias("pieces")), "buckets")
    stored = stored.join(pieces, keys).withColumn("piece", F.pmod(F.xxhash64("row"), "pieces").cast("int"))
    asked = _hashed(queries, tables, probes).join(pieces.toDF(*pieces.columns), keys).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )

    def nearest(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(stored):
            matrix = np.frombuffer(b"".join(stored["vector"]), "<f8").reshape(len(stored), -1)
            ids, numbers = stored["id"].to_numpy(), stored["row"].to_numpy()
            for row, vector in zip(asked["row"], asked["vector"]):
                distance = _exact(matrix, np.frombuffer(vector, "<f8"))
                distance[numbers == row] = np.inf
                cut = np.partition(distance, k - 1)[k - 1] if len(distance) > k else np.inf
                near = np.flatnonzero((distance <= cut) & (distance < np.inf))
                near = near[np.lexsort((numbers[near], ids[near], distance[near]))][:k]
                found.append(pd.DataFrame({"query": row, "row": numbers[near], "vec_id": ids[near], "score": distance[near]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "row": [], "vec_id": [], "score": []})

    by = [*keys, "piece"]
    found = asked.groupBy(*by).cogroup(stored.groupBy(*by)).applyInPandas(
        nearest, "query long, row long, vec_id long, score double"
    )
    # The same row can turn up in several tables.
    once = found.groupBy("query", "row").agg(F.first("vec_id").alias("vec_id"), F.min("score").alias("score"))
    order = Window.partitionBy("query").orderBy("score", "vec_id", "row")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("row")


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10, tables: int = TABLES) -> DataFrame:
    """For each row of ``queries`` (a part of ``rows``) its ``k`` nearest other rows found.

    Both have the columns of ``usable_vectors``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance.
    """
    found = saved(_search(queries, rows, k, tables, measured_probes(rows, k, tables)), "neighbours")
    served = found.where(F.col("rank") == k).select(F.col("query").alias("row"))
    short = saved(queries.join(served, "row", "left_anti"), "queries")
    if not short.isEmpty():
        found = found.join(short.select(F.col("row").alias("query")), "query", "left_anti").unionByName(
            _search(short, rows, k, 1, None)
        )
    names = queries.select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return found.join(names, "query").select("query_id", "rank", F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding, searched among all rows."""
    rows = saved(usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding"), "vectors")
    return nearest_neighbours(rows, rows.where(F.col("id") % 100 == 0))
