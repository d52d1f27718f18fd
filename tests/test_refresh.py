"""The daily refresh and the all-dates refresh from page envelopes."""

from __future__ import annotations

import pytest

from brewlake.plans import ingest
from brewlake.plans import reference_sql as ref
from tests.conftest import duck_rows, rows_of

CASES = [
    (ingest.daily_refresh, ref.DAILY_REFRESH_SQL),
    (ingest.gold_from_pages_all_dates, ref.GOLD_FROM_PAGES_ALL_DATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert rows_of(job(spark, folder)) == duck_rows(folder, sql)


def test_refresh_of_a_day_whose_feeds_all_end_badly_is_empty(spark):
    import datetime as dt
    import tempfile

    from brewlake.plans.layers import LayerStore
    from brewlake.schemas import ENVELOPE

    day = dt.date(2026, 11, 20)
    # Made-up envelopes: one feed whose only page is a server error.
    env = spark.createDataFrame(
        [(1, day, "slice-x", 1, 1, 503, dt.datetime(2026, 11, 20, tzinfo=dt.timezone.utc), 5, None)],
        ENVELOPE)
    store = LayerStore.under(tempfile.mkdtemp(prefix="bad-day-"), "run_date")
    assert ingest.daily_refresh_for(spark, env, store, day).count() == 0


def test_refresh_keeps_a_task_log_the_run_reports_read(spark, sf01):
    import datetime as dt
    import json
    import os
    import tempfile

    from brewlake.operators.quality import IdGateError
    from brewlake.plans import runs
    from brewlake.plans.layers import LayerStore
    from brewlake.schemas import ENVELOPE

    root = tempfile.mkdtemp(prefix="lake-")
    store = LayerStore.under(root, "run_date")
    envelopes = spark.read.parquet(os.path.join(sf01, "brewery_pages.parquet"))
    good_day = dt.date(2026, 11, 15)
    ingest.daily_refresh_for(spark, envelopes, store, good_day)
    summary = {r["layer"]: (r["tries"], r["final_state"]) for r in runs.layer_run_summary(spark, root).collect()}
    assert summary == {"bronze": (1, "success"), "silver": (1, "success"), "gold": (1, "success")}
    assert runs.restart_plan(spark, root).count() == 0

    # Made-up envelopes of a day whose two feeds both hold id "x": the gate fails.
    bad_day = dt.date(2026, 11, 21)
    at = dt.datetime(2026, 11, 21, tzinfo=dt.timezone.utc)
    body = json.dumps([{"id": "x", "address_2": ""}])
    bad = spark.createDataFrame(
        [(1, bad_day, "a", 1, 1, 200, at, 1, body), (2, bad_day, "a", 2, 1, 200, at, 1, "[]"),
         (3, bad_day, "b", 1, 1, 200, at, 1, body), (4, bad_day, "b", 2, 1, 200, at, 1, "[]")], ENVELOPE)
    for _ in range(2):
        with pytest.raises(IdGateError):
            ingest.daily_refresh_for(spark, bad, store, bad_day)
    plan = [tuple(r) for r in runs.restart_plan(spark, root).collect()]
    assert plan == [(bad_day, "silver", "failed", 2)]
