"""Paging rules and page reports against the reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brewlake.plans import ingest, pages
from brewlake.plans import reference_sql as ref
from tests.conftest import duck_rows, rows_of

CASES = [
    (pages.page_feed_report, ref.PAGE_FEED_REPORT_SQL),
    (pages.effective_pages, ref.EFFECTIVE_PAGES_SQL),
    (ingest.bronze_ingest, ref.BRONZE_INGEST_SQL),
    (ingest.ingest_gate_report, ref.INGEST_GATE_REPORT_SQL),
    (pages.page_retry_stats, ref.PAGE_RETRY_STATS_SQL),
    (pages.bad_responses, ref.BAD_RESPONSES_SQL),
    (pages.ignored_pages_report, ref.IGNORED_PAGES_REPORT_SQL),
    (pages.late_page_arrivals, ref.LATE_PAGE_ARRIVALS_SQL),
    (pages.body_key_drift, ref.BODY_KEY_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    got = rows_of(job(spark, folder))
    assert got == duck_rows(folder, sql)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_latency_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    out = {r["run_date"]: r for r in pages.page_latency_quantiles(spark, folder).collect()}
    ok = (spark.read.parquet(f"{folder}/brewery_pages.parquet").where("status = 200")
          .dropDuplicates(["fetch_id"]))
    for day, group in ok.groupBy("run_date").agg(F.sort_array(F.collect_list("elapsed_ms")).alias("v")).collect():
        values = group
        n = len(values)
        assert out[day]["requests"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            lo, hi = max(0, int((q - 0.01) * n) - 1), min(n - 1, int((q + 0.01) * n) + 1)
            assert out[day][col] in values[lo:hi + 1]
