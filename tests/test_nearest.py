"""Nearest neighbours on the sphere against comparing every pair.  Points are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from brewlake.operators import nearest
from brewlake.operators.nearest import nearest_neighbours
from brewlake.plans.places import nearest_breweries, positioned
from brewlake.sources.tables import latest_snapshot
from tests.conftest import rows_of


def by_brute_force(points, k):
    """Haversine distance of every pair, then sorting."""
    ids = [p[0] for p in points]
    lon, lat = np.radians(np.array([p[1:] for p in points])).T
    rows = []
    for i, own in enumerate(ids):
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        metres = np.floor(2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(h, 1))) + 0.5).astype(int)
        others = sorted((int(m), other) for m, other in zip(metres, ids) if other != own)[:k]
        rows += [(own, rank, other, m) for rank, (m, other) in enumerate(others, 1)]
    return sorted(rows)


def scattered(rng):
    """A dense city, copies of one place, both sides of the 180th meridian, the poles and lonely points."""
    places = [(10 + rng.gauss(0, 0.01), 50 + rng.gauss(0, 0.01)) for _ in range(150)] + [(10.0, 50.0)] * 12
    places += [(rng.choice([-180.0, 180.0, -179.999, 179.999]), rng.uniform(-0.01, 0.01)) for _ in range(20)]
    places += [(rng.uniform(-180, 180), rng.choice([90.0, 89.999, -90.0, -89.9])) for _ in range(20)]
    return places + [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(20)]


@pytest.mark.parametrize("seed, size", [(1, None), (2, None), (3, 1), (4, 4), (5, 9)])
def test_equals_brute_force(spark, seed, size):
    rng = random.Random(seed)
    places = scattered(rng)
    points = [(f"{rng.random():.6f}-{i}", *p) for i, p in enumerate(places if size is None else rng.sample(places, size))]
    found = nearest_neighbours(spark.createDataFrame(points, "id string, longitude double, latitude double"), k=5)
    assert rows_of(found) == by_brute_force(points, 5)


def test_each_place_is_laid_into_few_cells(spark, monkeypatch):
    """What is written grows with the points: one row per place, and no search by the cells of every level."""
    rng = random.Random(6)
    points = [(f"{i:04}", rng.gauss(10, 1), rng.gauss(50, 1)) for i in range(2000)]
    kept, store = {}, nearest.stored
    monkeypatch.setattr(nearest, "stored", lambda rows, name: kept.setdefault(name, store(rows, name)))
    assert nearest_neighbours(spark.createDataFrame(points, "id string, longitude double, latitude double"), k=5).count() == 5 * len(points)
    searches = kept["searches"]
    assert searches.count() == len(points)
    # Most searches reach little further than five others: a square degree holds hundreds of these points.
    assert searches.approxQuantile("reach", [0.5], 0.0)[0] < 30_000
    assert searches.select("level").distinct().count() < nearest.LEVELS


def test_breweries_of_a_snapshot(spark, sf01):
    points = [tuple(r) for r in positioned(latest_snapshot(spark, sf01)).select("id", "longitude", "latitude").distinct().collect()]
    assert rows_of(nearest_breweries(spark, sf01)) == by_brute_force(points, 5)
