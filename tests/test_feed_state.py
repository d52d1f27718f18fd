"""The stateful ingest against the batch rules, in any order of arrival.  All envelopes here are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brewlake.operators.paging import PagePlan
from brewlake.plans import reference_sql as ref
from brewlake.plans.streams import stream_feed_state
from brewlake.schemas import ENVELOPE
from brewlake.streaming.feeds import RESPONSE, FeedEnds, FeedIngest
from tests.conftest import duck_rows, rows_of

DAY = dt.date(2026, 11, 20)


class MapHeld(dict):
    getValue, containsKey, updateValue = dict.__getitem__, dict.__contains__, dict.__setitem__


class ValueHeld(list):
    exists, get = list.__len__, lambda self: self[-1]
    update = list.append


class Handle:
    """State in memory, with the calls that the processor makes."""

    def getMapState(self, *_):
        return MapHeld()

    def getValueState(self, *_):
        return ValueHeld()


def end_of(responses):
    """(stop_page, stop_status, records, verdict) by reading the pages one after another."""
    final = {}
    for page, *response in sorted(responses):
        final[page] = response
    stop, records = 1, 0
    while stop in final and final[stop][4] >= 1:
        records, stop = records + final[stop][4], stop + 1
    if stop not in final:
        return stop, None, records, "no_end"
    return stop, final[stop][3], records, "ok" if final[stop][4] == 0 else "error"


@pytest.mark.parametrize("seed", range(40))
def test_the_end_of_a_feed_follows_every_change(seed):
    rng = random.Random(seed)
    feed, seen, winners = FeedEnds(), [], {}
    feed.init(Handle())
    for batch in range(12):
        rows = [(rng.randint(1, 8), rng.randint(1, 4), rng.randint(0, 2), batch * 10 + k, 200, rng.choice([3, 2, 2, 1, 0, -1]))
                for k in range(rng.randint(1, 6))]
        rows += rng.sample(seen, min(len(seen), 2))  # copies that land again
        seen += rows
        found = list(feed.handleInputRows((DAY, "a"), iter([pd.DataFrame(rows, columns=["page", *RESPONSE.fieldNames()])]), None))
        for changes in found:
            winners |= dict(zip(changes["page"], changes["fetch_id"]))
            last = changes.iloc[0]
        status = None if pd.isna(last["stop_status"]) else last["stop_status"]
        assert (last["stop_page"], status, last["records"], last["verdict"]) == end_of(seen)
        assert winners == {page: max(r[1:4] for r in seen if r[0] == page)[2] for page in {r[0] for r in seen}}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_records_equal_the_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert rows_of(stream_feed_state(spark, folder)) == duck_rows(folder, ref.BRONZE_INGEST_SQL)


def test_restarts_change_nothing_and_bodies_are_read_once(spark):
    at = dt.datetime(2026, 11, 20, 1, tzinfo=dt.timezone.utc)

    def page(fetch_id, feed, number, attempt, ids, status=200):
        body = json.dumps([{"id": i, "longitude": " 1.5 "} for i in ids]) if status == 200 else None
        return (fetch_id, DAY, feed, number, attempt, status, at, 5, body)

    steps = [
        # The end of feed a lands before its first page, and feed b has no end yet.
        ([page(2, "a", 2, 1, []), page(3, "b", 1, 1, ["b1", "b1"])], []),
        ([page(1, "a", 1, 1, ["a1"]), page(3, "b", 1, 1, ["b1", "b1"]), page(4, "b", 2, 1, [])], ["a1", "b1", "b1"]),
        # A later failure withdraws feed a, and one more try brings it back changed.
        ([page(5, "a", 1, 2, [], status=503)], ["b1", "b1"]),
        ([page(6, "a", 1, 3, ["a2"])], ["a2", "b1", "b1"]),
    ]
    source = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="feeds-")
    landed = []
    for n, (rows, ids) in enumerate(steps):
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(os.path.join(source, f"part={n}"))
        landed += rows
        state = FeedIngest(spark, root)
        state.run(f"{source}/part=*")
        assert sorted(r.id for r in state.records().collect()) == ids
    plan = PagePlan(spark.createDataFrame(landed, ENVELOPE))
    assert rows_of(state.records()) == rows_of(plan.records())
    assert rows_of(state.feeds()) == rows_of(plan.stops)
    stored = spark.read.parquet(f"{root}/pages")
    assert stored.count() == len(landed) and stored.where(F.size("parsed") > 0).count() == 4
