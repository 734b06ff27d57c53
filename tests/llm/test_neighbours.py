"""Approximate neighbours against a scan of all rows."""

import numpy as np

from basketflow.llm import neighbours


def test_recall_order_and_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 24)).round(6)
    vectors[700:900] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1500, None), (1501, [0.0] * 24), (1502, [None] + [1.0] * 23), (1503, [float("nan")] * 24)]
    usable = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding").checkpoint()
    assert usable.count() == 1500
    got = neighbours.nearest_neighbours(usable, usable.where("id % 100 = 0")).toPandas()
    found = 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        expected = np.lexsort((np.arange(1500), distance))[:10]
        own = got[got.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, distance[own.vec_id])
        found += len(set(expected) & set(own.vec_id))
        if q == 0:
            assert own.vec_id.tolist() == expected.tolist()
    assert found >= 0.9 * 150


def test_few_rows_are_all_found(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (3, [0.0, -1.0]), (None, [0.0, -1.0]), (5, [1.0])]
    usable = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding").checkpoint()
    got = neighbours.nearest_neighbours(usable, usable.where("id = 0")).orderBy("query_id", "rank").collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(1, 0), (1, 0), (2, 3), (2, 3), (3, None), (3, None)]
    assert neighbours.nearest_neighbours(usable.limit(0), usable.limit(0)).count() == 0


def test_recall_holds_for_longer_vectors(spark):
    rng = np.random.default_rng(3)
    for size in (64, 256, 768):
        vectors = rng.normal(size=(3000, size))
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        usable = neighbours.usable_vectors(rows, "vec_id", "embedding").checkpoint()
        got = neighbours.nearest_neighbours(usable, usable.where("id % 100 = 0")).toPandas()
        right = 0
        for q in range(0, 3000, 100):
            distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
            right += len(set(np.argsort(distance)[1:11]) & set(got[got.query_id == q].vec_id))
        assert right >= 0.9 * 300
