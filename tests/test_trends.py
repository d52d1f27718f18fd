"""Trend reports against the reference SQL."""

from __future__ import annotations

import pytest

from brewlake.plans import runs, trends
from brewlake.plans import reference_sql as ref
from tests.conftest import duck_rows, rows_of

CASES = [
    (trends.feed_record_trend, ref.FEED_RECORD_TREND_SQL),
    (trends.silver_location_drift, ref.SILVER_LOCATION_DRIFT_SQL),
    (runs.layer_latency_trend, ref.LAYER_LATENCY_TREND_SQL),
    (trends.feed_body_size_trend, ref.FEED_BODY_SIZE_TREND_SQL),
    (runs.run_audit, ref.RUN_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert rows_of(job(spark, folder)) == duck_rows(folder, sql)
