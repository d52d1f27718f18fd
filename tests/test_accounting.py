"""Record fates, completed days, published versions and repaired positions.  Small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from brewlake.operators.medians import exact_medians
from brewlake.plans import completion, ingest, versions
from brewlake.plans import reference_sql as ref
from brewlake.plans.completion import complete_days, complete_fetched_days
from brewlake.plans.fates import record_fates
from brewlake.plans.positions import repair_positions, repaired_positions
from brewlake.plans.sql import sql_text
from brewlake.plans.versions import VersionStore, publish_versions
from brewlake.schemas import BRONZE_TEXT_COLUMNS, ENVELOPE
from brewlake.sources.layers import read_dates
from tests.conftest import duck_rows, rows_of

CASES = [(record_fates, ref.RECORD_FATES_SQL), (complete_fetched_days, ref.COMPLETE_FETCHED_DAYS_SQL),
         (publish_versions, sql_text("publish_versions")), (repair_positions, sql_text("repair_positions"))]
DAY = dt.date(2026, 11, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_rows_equal_the_reference_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert rows_of(job(spark, folder)) == duck_rows(folder, sql)


def test_records_in_gold_add_up_to_gold(spark, sf01):
    kept = record_fates(spark, sf01).where("fate = 'in_gold'").groupBy("run_date").agg(F.sum("records"))
    gold = ingest.gold_from_pages_all_dates(spark, sf01).groupBy("run_date").agg(F.sum("brewery_count"))
    assert rows_of(kept) == rows_of(gold)


def envelopes(spark, days):
    """``days``: per run date, feed -> ids of its only data page, or None for a failed request."""
    rows = []
    for run_date, feeds in days.items():
        at = dt.datetime.combine(run_date, dt.time(1), dt.timezone.utc)
        for feed, ids in feeds.items():
            pages = [(503, None)] if ids is None else [(200, json.dumps([{"id": i} for i in ids]))] * bool(ids) + [(200, "[]")]
            rows += [(len(rows) + k, run_date, feed, k, 1, status, at, 5, body) for k, (status, body) in enumerate(pages, 1)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_failed_feeds_are_filled_from_their_last_good_day(spark):
    root = tempfile.mkdtemp(prefix="complete-")
    landed = ingest.ingest_pages(spark, envelopes(spark, {
        day(0): {"a": ["a0"], "b": None}, day(1): {"a": None, "b": ["b1", "b1"]},
        day(2): {"b": []}, day(3): {"a": ["a3"], "b": None}}), f"{root}/bronze")
    complete_days(landed.records, landed.feeds, f"{root}/done", [day(n) for n in range(4)])

    def shown():
        rows = read_dates(spark, f"{root}/done", completion.COMPLETED, "run_date")
        return sorted(((r.run_date - DAY).days, (r.source_date - DAY).days, r.id) for r in rows.collect())

    # On day 2 feed b is empty, which is an answer and not a gap.
    want = [(0, 0, "a0"), (1, 0, "a0"), (1, 1, "b1"), (1, 1, "b1"), (2, 0, "a0"), (3, 3, "a3")]
    assert shown() == want
    states = read_dates(spark, f"{root}/done_sources", completion.SOURCES, "run_date").where("outcome <> 'fetched'")
    assert sorted(((r.run_date - DAY).days, r.feed, r.outcome) for r in states.collect()) == [
        (0, "b", "missing"), (1, "a", "filled"), (2, "a", "filled"), (3, "b", "filled")]
    # A later run for one day alone finds the good days before it and leaves other days.
    complete_days(landed.records, landed.feeds, f"{root}/done", [day(2)])
    assert shown() == want


def snapshot(spark, number, *types, **fields):
    rows = [(day(number), *({"id": f"i{k}", "brewery_type": t, "country": "X", "state": "r", "address_2": "", **fields}.get(c)
                            for c in BRONZE_TEXT_COLUMNS)) for k, t in enumerate(types)]
    return spark.createDataFrame(rows, "snapshot_date date, " + ", ".join(f"{c} string" for c in BRONZE_TEXT_COLUMNS))


def test_readers_see_whole_versions_only(spark, monkeypatch):
    store = VersionStore(spark, tempfile.mkdtemp(prefix="versions-"))

    def shown(number):
        types = [sorted(r.brewery_type for r in store.silver(day(number)).collect()),
                 sorted(r.brewery_type for r in store.gold(day(number)).collect())]
        assert types[0] == types[1]
        return types[0]

    assert shown(9) == []
    store.publish(snapshot(spark, 1, "bar", "nano"))
    assert (shown(0), shown(1), shown(5)) == ([], ["bar", "nano"], ["bar", "nano"])
    with monkeypatch.context() as broken:
        def stop(*_, **__):
            raise OSError("made-up loss of the disk")
        broken.setattr(ingest, "count_by_type_location", stop)  # silver is written by then
        with pytest.raises(OSError):
            store.publish(snapshot(spark, 1, "large").unionByName(snapshot(spark, 2, "large")))
    assert (shown(1), shown(2)) == (["bar", "nano"], ["bar", "nano"])
    assert store.publish(snapshot(spark, 2, "bar", "bar", id="same")) == []  # fails the id gate
    store.publish(snapshot(spark, 3, "bar", address_2=None))  # a version without rows
    store.publish(snapshot(spark, 1, "closed"))  # the same date again
    assert (shown(1), shown(2), shown(3)) == (["closed"], ["closed"], [])
    assert [((r.read_date - DAY).days, r.brewery_type) for r in store.gold_by_day(day(4)).orderBy("read_date").collect()] \
        == [(1, "closed"), (2, "closed")]


def test_medians_equal_sorting_every_group(spark):
    rng = random.Random(3)
    groups = {g: [rng.choice([0.0, -3.5, 0.001, 0.002, rng.uniform(-90, 90)]) for _ in range(n)]
              for g, n in {"a": 1, "b": 2, "c": 7, "d": 400, "e": 401}.items()}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, value double")
    for width in (0.01, 1000.0):
        found = {r.g: r.median for r in exact_medians(rows, ["g"], width).collect()}
        assert found == {g: pytest.approx(statistics.median(vs)) for g, vs in groups.items()}


def test_positions_are_swapped_or_placed_and_landed_text_stays(spark):
    at = {"good": ("10", " 50 "), "also": ("11", "51"), "third": ("12", "52"), "swapped": ("50.5", "10.5"),
          "stray": ("-100", "40"), "none": (None, ""), "text": ("x", "50")}
    rows = spark.createDataFrame([(i, None, None, "r", *p) for i, p in at.items()] + [("alone", "Y", "s", None, None, None)],
                                 "id string, country string, state_province string, state string, longitude string, latitude string")
    found = {r.id: r for r in repaired_positions(rows).collect()}
    assert {i: tuple(r.position) for i, r in found.items()} == {
        "good": (10, 50, "given"), "also": (11, 51, "given"), "third": (12, 52, "given"), "swapped": (10.5, 50.5, "swapped"),
        "stray": (11, 50, "centre"), "none": (11, 50, "centre"), "text": (11, 50, "centre"), "alone": (None, None, "none")}
    assert found["good"].latitude == " 50 " and found["stray"].longitude == "-100"
