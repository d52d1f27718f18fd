"""Paged fetching in waves, with a fake endpoint and by replay of landed pages."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from brewlake.operators.paging import PagePlan
from brewlake.plans import pages as page_reports
from brewlake.sources.api import fetch_waves, replay
from brewlake.schemas import ENVELOPE
from tests.conftest import rows_of

DAY = dt.date(2026, 11, 15)


def _records(n, start=0):
    return json.dumps([{"id": f"r{start + i}", "name": f"Brewery {start + i}"} for i in range(n)])


# Made-up page sequences of the paging cases: (status, body) for pages 1, 2, ...,
# the feed's verdict and the records on the pages before its stop page.
CASES = {
    "normal": ([(200, _records(200)), (200, _records(200, 200)), (200, _records(37, 400)), (200, "[]")],
               "ok", 437),
    "short_middle": ([(200, _records(200)), (200, _records(5, 200)), (200, _records(200, 205)), (200, "[]")],
                     "ok", 405),
    "after_end": ([(200, _records(200)), (200, "[]"), (200, _records(200, 200))], "ok", 200),
    "error_before_end": ([(200, _records(200)), (500, None), (200, "[]")], "error", 200),
    "error_after_end": ([(200, _records(200)), (200, "[]"), (500, None)], "ok", 200),
    "broken_json": ([(200, _records(200)), (200, "[{"), (200, "[]")], "error", 200),
    "nothing": ([(200, "[]")], "ok", 0),
}


def _recorded(spark):
    rows, fid = [], 0
    for feed, (seq, _, _) in CASES.items():
        for page, (status, body) in enumerate(seq, start=1):
            fid += 1
            rows.append((fid, DAY, feed, page, 1, status,
                         dt.datetime(2026, 11, 15, 0, 0, fid, tzinfo=dt.timezone.utc), 10, body))
    return spark.createDataFrame(rows, ENVELOPE)


@pytest.mark.parametrize("wave_pages, growth", [(1, 1), (2, 1), (3, 1), (8, 1), (1, 2), (1, 3)])
def test_any_wave_size_gives_the_same_feeds(spark, wave_pages, growth):
    recorded = _recorded(spark)
    landing = tempfile.mkdtemp(prefix="waves-")
    landed = fetch_waves(spark, recorded.select("run_date", "feed"), replay(recorded), landing,
                         wave_pages=wave_pages, growth=growth)
    plan = PagePlan(landed.drop("wave"))
    got = {r["feed"]: (r["verdict"], r["records"]) for r in plan.stops.collect()}
    assert got == {feed: (verdict, n) for feed, (_, verdict, n) in CASES.items()}
    published = plan.records().groupBy("feed").count().collect()
    assert {r["feed"]: r["count"] for r in published} == {
        f: n for f, (_, v, n) in CASES.items() if v == "ok" and n > 0}
    # Pages past the stop page are never requested more than one wave ahead.
    asked = landed.groupBy("feed").agg(F.max("page").alias("p")).collect()
    stops = {r["feed"]: r["stop_page"] for r in plan.stops.collect()}
    last_wave = wave_pages * growth ** landed.agg(F.max("wave")).first()[0]
    assert all(r["p"] < stops[r["feed"]] + last_wave for r in asked)


def test_a_long_feed_takes_few_waves(spark):
    """A made-up feed of 1,000 one-record pages."""
    pages = spark.range(1, 1002).selectExpr(
        "id AS fetch_id", f"date'{DAY}' AS run_date", "'long' AS feed", "id AS page", "1 AS attempt", "200 AS status",
        "timestamp'2026-11-15' AS fetched_at", "1 AS elapsed_ms", "if(id > 1000, '[]', concat('[', id, ']')) AS body")
    landed = fetch_waves(spark, pages.select("run_date", "feed"), replay(pages), tempfile.mkdtemp(prefix="waves-"), wave_pages=2)
    assert landed.agg(F.max("wave")).first()[0] < 10
    stop = PagePlan(landed.drop("wave")).stops.first()
    assert (stop["stop_page"], stop["records"], stop["verdict"]) == (1001, 1000, "ok")


def test_replay_of_landed_pages_gives_the_feed_report(spark, sf01):
    from brewlake.sources.api import paged_fetch_waves

    got = paged_fetch_waves(spark, sf01).drop("waves", "pages_requested")
    assert rows_of(got) == rows_of(page_reports.page_feed_report(spark, sf01))


def test_http_fetcher_pages_a_mirrored_export(spark):
    """The HTTP fetcher runs inside mapInArrow tasks; a file: URL template over
    page files stands in for the endpoint (no server is started)."""
    import os

    from brewlake.sources.api import HttpPages, http_fetcher

    export = tempfile.mkdtemp(prefix="export-")
    # Made-up export: feed "f" has two full pages, then an empty one.
    pages = {1: _records(3), 2: _records(2, 3), 3: "[]"}
    os.makedirs(os.path.join(export, "f"))
    for page, body in pages.items():
        with open(os.path.join(export, "f", f"{page}.json"), "w", encoding="utf-8") as out:
            out.write(body)
    fetcher = http_fetcher(HttpPages(f"file://{export}/{{feed}}/{{page}}.json", attempts=1, backoff=0))
    feeds = spark.createDataFrame([(DAY, "f")], "run_date date, feed string")
    landed = fetch_waves(spark, feeds, fetcher, tempfile.mkdtemp(prefix="waves-"), wave_pages=2, growth=1)
    plan = PagePlan(landed.drop("wave"))
    stop = plan.stops.collect()[0]
    assert (stop["stop_page"], stop["verdict"], stop["records"]) == (3, "ok", 5)
    assert sorted(r["id"] for r in plan.records().collect()) == [f"r{i}" for i in range(5)]
    # Page 4 was asked for in the second wave and has no file: a failed request.
    statuses = {r["page"]: r["status"] for r in landed.collect()}
    assert statuses == {1: 200, 2: 200, 3: 200, 4: 599}


def test_every_element_gives_one_record_even_when_not_an_object(spark):
    from brewlake.operators.paging import records_from_envelopes

    # Made-up bodies: one with a number, a null and a string among objects.
    picked = spark.createDataFrame(
        [(DAY, "f", 1, '[1, {"id": "a", "longitude": 2.5}, null, "x"]'),
         (DAY, "f", 2, '[{"id": "b", "latitude": " -1.5 "}]')],
        "run_date date, feed string, page bigint, body string")
    rows = sorted(records_from_envelopes(picked).collect(), key=lambda r: (r["page"], str(r["id"])))
    assert [(r["page"], r["id"]) for r in rows] == [(1, None), (1, None), (1, None), (1, "a"), (2, "b")]
    assert [r["longitude"] for r in rows if r["id"] == "a"] == [2.5]
    assert [r["latitude"] for r in rows if r["id"] == "b"] == [-1.5]
