"""Reports of the same sighting, on made-up reports around the poles, the antimeridian and midnight."""

from datetime import datetime, timedelta
from math import asin, cos, radians, sin, sqrt
from random import Random

import pytest

from skyledger.operators import spatial
from skyledger.operators.spatial import groups_nearby
from skyledger.schemas import SIGHTING_REPORTS

CENTRES = [(89.95, 10.0), (89.98, -170.0), (-89.99, 0.0), (12.0, 179.95), (12.1, -179.9), (40.0, -75.0)]


def _km(a, b):
    x = sin((radians(a[0]) - radians(b[0])) / 2) ** 2 + cos(radians(a[0])) * cos(radians(b[0])) * sin((radians(a[1]) - radians(b[1])) / 2) ** 2
    return 12742 * asin(min(1.0, sqrt(x)))


def _points(random, n):
    """(number, time, latitude, longitude), crowded around a few places near midnight."""
    for i in range(1, n + 1):
        lat, lon = random.choice(CENTRES)
        lat, lon = max(-90.0, min(90.0, lat + random.gauss(0, 0.15))), (lon + random.gauss(0, 0.3) + 180) % 360 - 180
        yield i, datetime(2010, 12, 31, 20) + timedelta(minutes=random.randrange(60 * 30)), round(lat, 4), round(lon, 4)


def _union_find(points, linked):
    parent = {p[0]: p[0] for p in points}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(points):
        for b in points[:i]:
            if linked(a, b):
                low, high = sorted((find(a[0]), find(b[0])))
                parent[high] = low
    return {p[0]: find(p[0]) for p in points}


def test_places_are_grouped_without_times(spark):
    points = [(n, lat, lon) for n, _, lat, lon in _points(Random(4), 150)]
    want = _union_find(points, lambda a, b: _km(a[1:], b[1:]) <= 5)
    rows = spark.createDataFrame(points + [(999, None, 3.0)], "id long, latitude double, longitude double")
    assert dict(map(tuple, groups_nearby(rows, 5.0).collect())) == want
    assert groups_nearby(rows.limit(0), 5.0).count() == 0


def test_rounds_of_grouping_broadcast_nothing(spark, monkeypatch):
    """The driver would hold the broadcasts of every round."""
    plans, write = [], spatial.materialize
    monkeypatch.setattr(spatial, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df))
    links = spark.createDataFrame([(1, 2), (2, 3), (7, 5)], "a long, b long")
    assert {tuple(r) for r in spatial.connected_groups(links).collect()} == {(1, 1), (2, 1), (3, 1), (5, 5), (7, 5)}
    assert any("Join" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
