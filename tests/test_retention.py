"""Stored summaries of ids against exact set arithmetic."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from brewlake.plans.retention import RetentionStore, retention_between_dates
from brewlake.sources import tables
from tests.conftest import rows_of

DAY = dt.date(2026, 11, 1)


def test_equals_sets_of_ids(spark, sf01):
    ids = {}
    for day, key in tables.bronze(spark, sf01).select("snapshot_date", "id").collect():
        ids.setdefault(day, set()).add(key)
    ids = {day: keys - {None} for day, keys in ids.items()}
    want = [(a, b, len(ids[a] & ids[b]), len(ids[a] - ids[b]), len(ids[b] - ids[a])) for a in ids for b in ids if a < b]
    assert rows_of(retention_between_dates(spark, sf01)) == sorted(want)


def test_large_dates_stay_within_the_stated_error_in_any_order(spark):
    """Three dates of 600,000 made-up ids, each moved on by 2%."""
    days = [spark.range(k * 12_000, 600_000 + k * 12_000).select(
        F.lit(DAY + dt.timedelta(days=k)).alias("snapshot_date"), F.col("id").cast("string").alias("id")) for k in range(3)]
    found = []
    for order in ([0, 1, 2], [2, 0, 1, 0]):
        store = RetentionStore(spark, tempfile.mkdtemp(prefix="retention-"))
        for k in order:
            store.add(days[k].unionByName(days[k].limit(1000)))
        found.append(rows_of(store.between([(DAY, DAY + dt.timedelta(days=k)) for k in (1, 2)])))
    assert found[0] == found[1]
    for k, (_, _, kept, gone, joined) in enumerate(found[0], 1):
        everything = 600_000 + 12_000 * k
        assert abs(kept - (600_000 - 12_000 * k)) < 0.02 * everything
        assert all(abs(n - 12_000 * k) < 0.1 * 12_000 * k + 0.001 * everything for n in (gone, joined))
