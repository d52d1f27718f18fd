"""The gold ledger against a full recount, in any order of days.  Days of the last test are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from brewlake.plans.history import gold_per_passing_date
from brewlake.plans.ledger import GoldLedger, gold_change_ledger
from brewlake.plans.sql import sql_text
from brewlake.schemas import BRONZE_TEXT_COLUMNS
from tests.conftest import duck_rows, rows_of

SCHEMA = "snapshot_date date, " + ", ".join(f"{c} string" for c in BRONZE_TEXT_COLUMNS)
START = dt.date(2026, 11, 1)


def test_rows_equal_the_reference_sql(spark, sf01):
    assert rows_of(gold_change_ledger(spark, sf01)) == duck_rows(sf01, sql_text("gold_change_ledger"))


def snapshot(spark, number, rng, bad=False):
    ids = rng.sample("abcdefghij", 7)
    rows = [(START + dt.timedelta(days=number), *({"id": i, "brewery_type": rng.choice(["x", None]), "country": rng.choice(["X", "Y", ""]),
                                                  "state": "r", "address_2": rng.choice(["", None, "b"])}.get(c) for c in BRONZE_TEXT_COLUMNS))
            for i in ids + ids[:bad]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("order", [[[0], [1], [2], [3]], [[2], [0, 3], [1], [2]]], ids=["in order", "late and again"])
def test_gold_equals_a_recount_after_any_order_of_days(spark, order):
    rng = random.Random(1)
    store, days = GoldLedger(spark, tempfile.mkdtemp(prefix="ledger-")), {}
    for batch in order:
        fresh = {n: snapshot(spark, n, rng) for n in batch}
        days |= fresh
        batch_rows, *more = fresh.values()
        for rows in more:
            batch_rows = batch_rows.unionByName(rows)
        store.merge(batch_rows)
    store.merge(snapshot(spark, 1, rng, bad=True))  # fails the id gate
    every = days[0].unionByName(days[1]).unionByName(days[2]).unionByName(days[3])
    gold = rows_of(store.gold())
    assert gold == rows_of(gold_per_passing_date(every))
    counts = {r[:4]: r[4] for r in gold}
    moved = {}
    for day, before, *group, _, added, removed in (tuple(r) for r in store.ledger().collect()):
        assert before == day - dt.timedelta(days=1)
        moved[(day, *group)] = moved.get((day, *group), 0) + added - removed
    groups = {k[1:] for k in counts} | {k[1:] for k in moved}
    for n in (1, 2, 3):
        day = START + dt.timedelta(days=n)
        for g in groups:
            assert counts.get((day, *g), 0) == counts.get((day - dt.timedelta(days=1), *g), 0) + moved.get((day, *g), 0)
