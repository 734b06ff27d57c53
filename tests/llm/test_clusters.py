"""Integer k-means against a numpy version, with odd vectors."""

import hashlib
import math

import numpy as np

from basketflow.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster int, x string"


def plain_clusters(rows, k, rounds, seed):
    x = np.floor(1024 * np.array([v for _, v in rows], dtype=np.float32).astype(float)).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"{seed}:{rows[i][0]}".encode()).hexdigest())
    centroids = x[order[:k]].copy()
    for _ in range(rounds):
        own = ((x[:, None] - centroids) ** 2).sum(-1).argmin(1)
        for c in set(own):
            centroids[c] = x[own == c].sum(0) // (own == c).sum()
    squared = ((x[:, None] - centroids) ** 2).sum(-1)
    return {i: (int(d.argmin()), int(d.min())) for (i, _), d in zip(rows, squared)}, centroids


def test_clusters_match_plain_rounds_and_odd_vectors_take_no_part(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(i % 3, 0.4, 5).tolist()) for i in range(90)]
    odd = [(100, None), (101, [1.0] * 4), (102, [1.0, None, 1.0, 1.0, 1.0]), (103, [math.nan] * 5), (104, [math.inf] * 5), (105, [1e30] * 5), (106, [])]
    table = spark.createDataFrame([(i, v, 0, None) for i, v in rows + odd], SCHEMA)
    whole = clusters.whole_vectors(table, dimensions=5)
    centroids = clusters.fit_centroids(whole, clusters=4, rounds=3, seed=1)
    expected, expected_centroids = plain_clusters(rows, 4, 3, 1)
    found = clusters.assign_clusters(whole, centroids).collect()
    assert centroids == expected_centroids.tolist()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected
    assert {r["inertia"] for r in found} == {sum(d for _, d in expected.values())}
    assert all(r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"]) for r in found)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5], 0, ""), (1, [0.5, 0.5], 0, "")], SCHEMA)
    whole = clusters.whole_vectors(table, dimensions=2)
    found = clusters.assign_clusters(whole, clusters.fit_centroids(whole, clusters=8, rounds=2)).collect()
    assert [(r["cluster"], r["distance"], r["inertia"]) for r in found] == [(0, 0, 0)] * 2
    none = whole.limit(0)
    assert clusters.fit_centroids(none, clusters=8, rounds=2) == []
    assert clusters.assign_clusters(none, []).count() == 0
