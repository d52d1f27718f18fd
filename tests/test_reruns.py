"""Reruns, replays and odd bodies.  All envelopes and records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from brewlake.__main__ import main
from brewlake.functions.values import json_array_size
from brewlake.operators.graph import components
from brewlake.operators.paging import PagePlan
from brewlake.plans import ingest, pages, repair
from brewlake.plans.layers import LayerStore, read_gold
from brewlake.schemas import BRONZE_TEXT_COLUMNS, ENVELOPE
from brewlake.sources import tables
from brewlake.streaming.health import current_health, run_health
from brewlake.streaming.pages import PageIngest
from tests.conftest import rows_of

DAY = dt.date(2026, 11, 20)
NOON = dt.datetime(2026, 11, 20, 12, tzinfo=dt.timezone.utc)


def envelope(number, page, body, status=200, day=DAY, feed="a", attempt=1, at=NOON):
    return (number, day, feed, page, attempt, status, at, 5, body)


def records(*ids):
    return json.dumps([{"id": i, "brewery_type": "micro", "country": "X", "address_2": "b"} for i in ids])


def table(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)


@pytest.mark.parametrize("body, size", [
    ('[{"id": "a"}]', 1), (" [1, 2] ", 2), ("[]", 0), ('[{"id": "a"}] x', None), ('[{"id":"a"}][', None), ("[1],[2]", None),
    ('[{"id":"a","id":"a"},{"id":"b"}]', 2), ('[{"id":"a","x":{"y":1,"y":2}}]', 1), ('[1]] x', None), ("[1],0]", None), ("[NaN]", None),
    ('[{"id":"a","x":{"y":[1,2}}]', None), ('[{"id":"a"', None), ("[01]", None), ('["\\x"]', None), ("[1,]", None), ("[1] // x", None),
    ("[{'id': 'a'}]", None), ('[{"id": "a\tb"}]', None), ('{"id": "a"}', None), ("", None), (None, None)])
def test_only_one_whole_strict_array_counts(spark, body, size):
    rows = table(spark, [envelope(1, 1, body), envelope(2, 2, "[]")])
    assert rows.where("page = 1").select(json_array_size("body")).first()[0] == size
    plan = PagePlan(rows)
    assert plan.stops.first()["records"] == plan.records().count() == (size or 0)


def test_rerun_replaces_a_day_whose_feed_turned_bad(spark):
    store = LayerStore.under(tempfile.mkdtemp(prefix="lake-"), "run_date")
    other = DAY - dt.timedelta(days=1)
    for day in (other, DAY):
        rows = [envelope(1, 1, records("x", "y"), day=day), envelope(2, 2, "[]", day=day)]
        assert ingest.daily_refresh_for(spark, table(spark, rows), store, day).first()["brewery_count"] == 2
    bad = table(spark, [envelope(1, 1, None, status=503)])
    assert ingest.daily_refresh_for(spark, bad, store, DAY).count() == 0
    assert ingest.ingest_pages(spark, bad.limit(0), store.bronze, [DAY]).records.where(F.col("run_date") == DAY).count() == 0
    assert read_gold(spark, store, other).count() == 1


def test_backfill_replaces_a_date_whose_gold_became_empty(spark):
    store = LayerStore.under(tempfile.mkdtemp(prefix="lake-"))
    row = {c: "v" for c in BRONZE_TEXT_COLUMNS}
    schema = "snapshot_date date, " + ", ".join(f"{c} string" for c in BRONZE_TEXT_COLUMNS)
    for address, groups in (("here", 2), (None, 1)):
        bronze = spark.createDataFrame(
            [(DAY, *(row | {"address_2": address}).values()), (DAY - dt.timedelta(days=1), *row.values())], schema)
        good, _ = ingest.layers_for_dates(spark, bronze, store)
        assert len(good) == 2 and ingest.dated_gold(spark, store, good).count() == groups


def test_processing_a_stream_batch_twice_changes_nothing(spark):
    state = PageIngest(tempfile.mkdtemp(prefix="stream-"), gold=True, directory=True)
    first = table(spark, [envelope(1, 1, records("x", "y")), envelope(2, 2, "[]")])
    second = table(spark, [envelope(3, 1, records("y", "z"), attempt=2)])
    seen = []
    for batch_id, batch in ((0, first), (1, second), (1, second)):
        state.process(batch, batch_id)
        seen.append([rows_of(f(spark)) for f in (state.records, state.gold_counts, state.current_directory)])
    assert seen[1] == seen[2] != seen[0]
    assert [r[0] for r in seen[2][2]] == ["y", "z"]


@pytest.mark.parametrize("newest_first", [False, True])
def test_health_counts_every_request_in_any_file_order(spark, newest_first):
    source = tempfile.mkdtemp(prefix="health-")
    days = range(0, 12, 3)
    for k, day in enumerate(reversed(days) if newest_first else days):
        at = NOON + dt.timedelta(days=day)
        path = f"{source}/part-{k}"
        table(spark, [envelope(day, 1, "[]", at=at), envelope(day, 1, "[]", at=at)]).coalesce(1).write.parquet(path)
    log = run_health(spark, f"{source}/*", tempfile.mkdtemp(prefix="health-state-"), files_per_batch=1)
    assert current_health(spark, log).agg(F.count("*"), F.sum("requests")).first()[:] == (4, 4)


@pytest.mark.parametrize("order", ["rising", "falling", "mixed"])
def test_long_chains_are_one_component(spark, order):
    n = 300
    ids = {"rising": list(range(n)), "falling": list(range(n))[::-1], "mixed": [(k * 97) % n for k in range(n)]}[order]
    edges = [(f"{ids[k]:03}", key) for k in range(n) for key in (k, k + 1)]
    found = components(spark.createDataFrame(edges, "node string, key long"))
    assert found.agg(F.count("*"), F.count_distinct("component"), F.max("component")).first()[:] == (n, 1, "000")


def test_reports_leave_bodies_alone(spark, sf01):
    plan = pages.late_page_arrivals(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "fetched_at" in plan and "body" not in plan


def test_command_goes_from_the_api_to_gold(spark):
    """A file: address of exported pages stands in for the API."""
    export, root = tempfile.mkdtemp(prefix="export-"), tempfile.mkdtemp(prefix="lake-")
    served = {1: records("x", "y"), 2: records("z"), **{page: "[]" for page in range(3, 9)}}
    for page, body in served.items():
        with open(os.path.join(export, f"{page}.json"), "w", encoding="utf-8") as out:
            out.write(body)
    command = ["refresh", "--url", f"file://{export}/{{page}}.json", "--root", root, "--date", str(DAY)]
    assert main(command) == 0
    store = LayerStore.under(root, "run_date")
    assert read_gold(spark, store, DAY).first()["brewery_count"] == 3
    with open(os.path.join(export, "2.json"), "w", encoding="utf-8") as out:
        out.write("an error page")
    assert main(command) == 3
    assert read_gold(spark, store, DAY).first()["brewery_count"] == 3


def test_repair_keeps_the_newest_row_and_accounts_for_the_others(spark, sf01):
    bronze = tables.bronze(spark, sf01)
    kept, removed = repair.split_repaired(bronze)
    assert kept.count() + removed.agg(F.sum("copies")).first()[0] == bronze.count()
    assert kept.groupBy("snapshot_date", "id").count().where("count > 1").count() == 0
    rows = bronze.where("id is not null").toPandas().fillna("").sort_values(["updated_at", "phone"])
    want = rows.groupby(["snapshot_date", "id"]).tail(1).set_index(["snapshot_date", "id"])["updated_at"]
    got = kept.toPandas().fillna("").set_index(["snapshot_date", "id"])["updated_at"]
    assert want.sort_index().equals(got.sort_index())
    repaired = repair.repair_failed_dates(spark, sf01)
    assert {str(r[0]) for r in repaired.select("snapshot_date").distinct().collect()} == \
        {"2026-11-04", "2026-11-08", "2026-11-12"}
