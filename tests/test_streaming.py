"""Streaming jobs: final state equals the batch rules, and restarts lose nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from brewlake.plans import ingest, streams
from brewlake.plans import reference_sql as ref
from brewlake.streaming.pages import run_ingest
from tests.conftest import duck_rows, rows_of

CASES = [
    (streams.stream_ingest_pages, ref.BRONZE_INGEST_SQL),
    (streams.stream_gold_counts, ref.STREAM_GOLD_COUNTS_SQL),
    (streams.stream_page_health, ref.STREAM_PAGE_HEALTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert rows_of(job(spark, folder)) == duck_rows(folder, sql)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_current_directory_keys(spark, request, which):
    folder = request.getfixturevalue(which)
    got = streams.stream_current_directory(spark, folder).select("id", "last_run_date", "records")
    assert rows_of(got) == duck_rows(folder, ref.STREAM_CURRENT_DIRECTORY_KEYS_SQL)


def test_restart_resumes_without_loss_or_repeat(spark, odd):
    """Envelopes land in three files out of fetch order; the stream is stopped
    after each file and restarted on the same checkpoint."""
    envelopes = spark.read.parquet(f"{odd}/brewery_pages.parquet")
    source = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-root-")
    # Later attempts land first, so retries arrive before the responses they supersede.
    parts = [F.col("attempt") >= 2, (F.col("attempt") < 2) & (F.col("page") % 2 == 0),
             (F.col("attempt") < 2) & (F.col("page") % 2 == 1)]
    for i, cond in enumerate(parts):
        envelopes.where(cond).coalesce(1).write.parquet(os.path.join(source, f"part={i}"))
        state = run_ingest(spark, f"{source}/part=*", root, gold=True, directory=True)
    batch = ingest.ingested_records(spark, odd)
    assert rows_of(state.records(spark)) == rows_of(batch)
    assert rows_of(state.gold_counts(spark)) == duck_rows(odd, ref.STREAM_GOLD_COUNTS_SQL)
    keys = state.current_directory(spark).select("id", "last_run_date", "records")
    assert rows_of(keys) == duck_rows(odd, ref.STREAM_CURRENT_DIRECTORY_KEYS_SQL)


def test_a_feed_that_turns_bad_is_withdrawn(spark):
    import datetime as dt
    import json

    from brewlake.schemas import ENVELOPE

    day = dt.date(2026, 11, 20)
    at = dt.datetime(2026, 11, 20, 1, tzinfo=dt.timezone.utc)
    # Made-up envelopes: feed "a" ends well with two records, feed "b" with one.
    body_a = json.dumps([{"id": "x1", "address_2": ""}, {"id": "x2", "address_2": "u"}])
    body_b = json.dumps([{"id": "y1", "address_2": "v"}])
    first = [(1, day, "a", 1, 1, 200, at, 5, body_a), (2, day, "a", 2, 1, 200, at, 5, "[]"),
             (3, day, "b", 1, 1, 200, at, 5, body_b), (4, day, "b", 2, 1, 200, at, 5, "[]")]
    # A later retry of page 1 of feed "a" fails, so feed "a" no longer ends well.
    later = [(5, day, "a", 1, 2, 503, at + dt.timedelta(hours=1), 5, None)]
    source = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-root-")
    spark.createDataFrame(first, ENVELOPE).coalesce(1).write.parquet(os.path.join(source, "part=0"))
    state = run_ingest(spark, f"{source}/part=*", root, gold=True, directory=True)
    assert sorted(r["id"] for r in state.records(spark).collect()) == ["x1", "x2", "y1"]
    spark.createDataFrame(later, ENVELOPE).coalesce(1).write.parquet(os.path.join(source, "part=1"))
    state = run_ingest(spark, f"{source}/part=*", root, gold=True, directory=True)
    assert [r["id"] for r in state.records(spark).collect()] == ["y1"]
    assert [r["brewery_count"] for r in state.gold_counts(spark).collect()] == [1]
    assert [r["id"] for r in state.current_directory(spark).collect()] == ["y1"]


def test_page_health_counts_late_rows_and_drops_copies_across_batches(spark):
    import datetime as dt

    from brewlake.schemas import ENVELOPE
    from brewlake.streaming.health import current_health, run_health

    day = dt.date(2026, 11, 20)
    utc = dt.timezone.utc
    # Made-up requests: the second file arrives later with rows a day older
    # and a copy of a request already seen.
    first = [(1, day, "a", 1, 1, 200, dt.datetime(2026, 11, 21, 10, 5, tzinfo=utc), 10, "[]"),
             (2, day, "a", 2, 1, 503, dt.datetime(2026, 11, 21, 10, 50, tzinfo=utc), 20, None)]
    second = [(3, day, "a", 3, 1, 200, dt.datetime(2026, 11, 20, 5, 1, tzinfo=utc), 30, "[]"),
              (1, day, "a", 1, 1, 200, dt.datetime(2026, 11, 21, 10, 5, tzinfo=utc), 10, "[]")]
    source = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="health-")
    spark.createDataFrame(first, ENVELOPE).coalesce(1).write.parquet(os.path.join(source, "part=0"))
    run_health(spark, f"{source}/part=*", root, files_per_batch=1)
    spark.createDataFrame(second, ENVELOPE).coalesce(1).write.parquet(os.path.join(source, "part=1"))
    log = run_health(spark, f"{source}/part=*", root, files_per_batch=1)
    got = {(r["window_start"].hour, r["requests"], r["failures"], r["elapsed_ms_total"])
           for r in current_health(spark, log).collect()}
    assert got == {(10, 2, 1, 30), (5, 1, 0, 30)}
