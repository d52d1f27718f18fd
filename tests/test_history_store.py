"""The stored history: any order of runs, repeated and corrected days.  Records are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from brewlake.operators.history import DATE, history_versions
from brewlake.plans.history_store import ATTRIBUTES, CONTENT, HistoryStore
from tests.conftest import rows_of

START = dt.date(2026, 11, 1)
# Per day the (id, phone) of its records; two contents of an id on one day don't count.
DAYS = [[("a", "1"), ("b", "1")], [("a", "1"), ("b", "2")], [("b", "2"), ("b", "3"), (None, "9")],
        [("a", "1"), ("b", "2")], [("a", "4"), ("c", None)]]


def rows(spark, day):
    full = [(i, *(phone if c == "phone" else None for c in ATTRIBUTES)) for i, phone in day]
    return spark.createDataFrame(full, "id string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CONTENT))


def at_once(spark, days):
    """Versions from all days in one pass."""
    parts = [rows(spark, d).selectExpr(f"date'{START + dt.timedelta(days=k)}' AS {DATE}", "*") for k, d in enumerate(days)]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return rows_of(history_versions(every, ATTRIBUTES).select("id", "valid_from", "valid_to", "c.*"))


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [3, 0, 4, 1, 2, 2]], ids=["in order", "mixed and repeated"])
def test_days_merged_one_by_one_equal_all_at_once(spark, order):
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="history-"))
    for k in order:
        store.merge(rows(spark, DAYS[k]), START + dt.timedelta(days=k))
    assert rows_of(store.history().drop("is_current")) == at_once(spark, DAYS)
    corrected = DAYS[:1] + [[("a", "7")]] + DAYS[2:]
    store.merge(rows(spark, corrected[1]), START + dt.timedelta(days=1))
    found = store.history()
    assert rows_of(found.drop("is_current")) == at_once(spark, corrected)
    assert found.where("is_current").count() == found.select("id").distinct().count() == 3


def test_a_new_day_writes_open_versions_only_and_an_emptied_history_stays_empty(spark):
    root = tempfile.mkdtemp(prefix="history-")
    store = HistoryStore(spark, root)
    for k in range(4):
        store.merge(rows(spark, [("a", str(k)), ("b", "1")]), START + dt.timedelta(days=k))
    assert store.history().count() == 5
    written = spark.read.option("basePath", f"{root}/versions").parquet(f"{root}/versions").groupBy("run").count()
    assert {tuple(r) for r in written.collect()} == {(0, 2), (1, 3), (2, 3), (3, 3)}
    for k in range(4):
        store.merge(rows(spark, [(None, "1")]), START + dt.timedelta(days=k))
    assert store.history().count() == 0
