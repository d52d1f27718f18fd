"""Map views against filtering every row.  Places are made up."""

from __future__ import annotations

import random
import tempfile

import pytest

from brewlake.plans.map_store import MapStore, map_window
from brewlake.plans.places import positioned
from brewlake.sources.tables import latest_snapshot
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def places():
    rng = random.Random(3)
    edges = [(180.0, 5.0), (-180.0, 5.0), (179.0, 5.0), (-179.0, 5.0), (0.0, 90.0), (0.0, -90.0), (10.0, 10.0)]
    return [(str(i), *p) for i, p in enumerate(edges + [(round(rng.uniform(-180, 180), 3), round(rng.uniform(-90, 90), 3)) for _ in range(3000)] + [(7.0, 7.0)] * 900)]


@pytest.mark.parametrize("rows_per_file", [100, 10_000])
def test_views_equal_a_filter(spark, places, rows_per_file):
    store = MapStore(spark, tempfile.mkdtemp(prefix="map-"))
    store.write(spark.createDataFrame(places, "id string, longitude double, latitude double"), rows_per_file)
    for west, south, east, north in [(8, 8, 12, 12), (178, 4, 182, 6), (-181, 4, -179, 6), (176, 0, 180, 10), (-180, 0, -178, 10), (-10, 85, 10, 95),
                                     (-200, -90, 200, 90), (7, 7, 7, 7)]:
        inside = [p for p in places if south <= p[2] <= north and any(west <= p[1] + turn <= east for turn in (-360, 0, 360))]
        view = store.view(west, south, east, north)
        assert rows_of(view.rows) == sorted(inside)
        assert view.share_read <= 1
    assert store.view(8, 8, 12, 12).share_read < (0.2 if rows_per_file == 100 else 1.1)


def test_window_around_the_least_id(spark, sf01):
    rows = [tuple(r) for r in positioned(latest_snapshot(spark, sf01)).select("id", "name", "brewery_type", "longitude", "latitude").collect()]
    _, _, _, x, y = min(rows, key=lambda r: (r[0], r[3], r[4]))
    assert rows_of(map_window(spark, sf01)) == rows_of(spark.createDataFrame(
        [r for r in rows if abs(r[3] - x) <= 2 and abs(r[4] - y) <= 2], "id string, name string, brewery_type string, longitude double, latitude double"))


def test_no_rows(spark):
    store = MapStore(spark, tempfile.mkdtemp(prefix="map-"))
    store.write(spark.createDataFrame([], "id string, longitude double, latitude double"))
    assert store.view(0, 0, 1, 1).rows.count() == 0
