"""Every job runs on tables with no rows and returns no rows (or a neutral report)."""

from __future__ import annotations

import tempfile

import pytest

from brewlake.plans.catalog import jobs

NAMES = sorted(jobs())
# A mirror always ends with an empty page, also when no page comes before it.
ROWS = {"mirror_api_pages": 1}


@pytest.fixture(scope="module")
def empty_folder(spark, sf01):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name in ("bronze_breweries", "brewery_pages", "layer_runs"):
        df = spark.read.parquet(f"{sf01}/{name}.parquet")
        spark.createDataFrame([], df.schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_job_on_empty_tables(spark, empty_folder, name):
    assert jobs()[name](spark, empty_folder).count() == ROWS.get(name, 0)


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_odd_tables(spark, odd, name):
    jobs()[name](spark, odd).write.format("noop").mode("overwrite").save()
