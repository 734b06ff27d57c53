"""Customer segments against the best division found by trying all of them."""

import datetime as dt
import itertools
import random
import statistics

import pytest

from basketflow.operators.segments import segment_customers

SCHEMA = "user_id long, order_count long, avg_basket double, reorder_rate double, last_seen timestamp"
NEWEST = dt.datetime(2026, 6, 1)


def points_of(rows):
    newest = max(r[4] for r in rows)
    known = [r for r in rows if r[0] != 0]
    columns = list(zip(*[(r[1], r[2], r[3], (newest - r[4]).total_seconds() / 86400) for r in known]))
    scaled = [[(v - statistics.fmean(c)) / statistics.pstdev(c) if statistics.pstdev(c) else 0.0 for v in c] for c in columns]
    return dict(zip([r[0] for r in known], zip(*scaled)))


def centre(members):
    return [statistics.fmean(c) for c in zip(*members)]


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b)) ** 0.5


def test_segments_are_near_the_best_division(spark):
    rng = random.Random(3)
    rows = [(u, rng.randint(1, 60), rng.uniform(1, 30), 50.0, NEWEST - dt.timedelta(hours=rng.randint(1, 3000))) for u in range(1, 11)]
    rows.append((0, 10_000, 1.0, 0.0, NEWEST))  # unknown customers are no customer, but their lines count as the newest
    points = points_of(rows)
    got = {r.user_id: r for r in segment_customers(spark.createDataFrame(rows, SCHEMA), k=3).collect()}
    assert set(got) == set(points)
    centres = {s: centre([points[u] for u in got if got[u].segment == s]) for s in {r.segment for r in got.values()}}
    for user, r in got.items():
        assert r.distance == pytest.approx(distance(points[user], centres[r.segment]), abs=1e-9)
        assert all(distance(points[user], c) >= r.distance - 0.01 for c in centres.values())

    def cost(division):
        groups = [[p for p, s in zip(points.values(), division) if s == g] for g in set(division)]
        return sum(distance(p, centre(g)) ** 2 for g in groups for p in g)

    best = min(cost(d) for d in itertools.product(range(3), repeat=len(points)) if d[0] == 0)
    assert sum(r.distance**2 for r in got.values()) <= 1.1 * best


def test_few_kinds_and_no_customers(spark):
    same = [(u, 3, 2.0, 1.0, NEWEST) for u in range(1, 6)]
    got = segment_customers(spark.createDataFrame(same, SCHEMA)).collect()
    assert len(got) == 5 and len({r.segment for r in got}) == 1 and all(r.distance == 0 for r in got)
    assert segment_customers(spark.createDataFrame([], SCHEMA)).collect() == []
