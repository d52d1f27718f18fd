"""Laws of the history jobs: folding snapshots one by one equals the batch build,
and the distinct-id sketch stays inside its error bound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brewlake.operators.history import history_versions, merge_history
from brewlake.plans import history, profiles
from brewlake.schemas import RECORD_FIELDS
from tests.conftest import rows_of

DATE = "snapshot_date"


def _dates(df):
    return [r[0] for r in df.select(DATE).distinct().orderBy(DATE).collect()]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_history_merged_day_by_day_equals_batch(spark, request, which):
    folder = request.getfixturevalue(which)
    bronze = spark.read.parquet(f"{folder}/bronze_breweries.parquet").where(F.col("id").isNotNull())
    days = _dates(bronze)
    stored = history_versions(bronze.where(F.col(DATE) == days[0]), RECORD_FIELDS)
    for day in days[1:]:
        snapshot = bronze.where(F.col(DATE) == day).drop(DATE)
        stored = merge_history(stored, snapshot, day, RECORD_FIELDS).checkpoint()
    assert rows_of(stored) == rows_of(history_versions(bronze, RECORD_FIELDS))


def test_current_directory_merged_day_by_day_equals_batch(spark, odd):
    bronze = spark.read.parquet(f"{odd}/bronze_breweries.parquet").where(F.col("id").isNotNull())
    days = _dates(bronze)
    current = history.current_directory(bronze.where(F.col(DATE) == days[0]), days[0])
    for day in days[1:]:
        current = history.merge_current(current, bronze.where(F.col(DATE) == day), day).checkpoint()
    # Re-merging the last date changes nothing.
    again = history.merge_current(current, bronze.where(F.col(DATE) == days[-1]), days[-1])
    batch = history.current_directory(bronze, days[-1])
    assert rows_of(current) == rows_of(batch) == rows_of(again)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_id_sketch_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["country"]: r for r in profiles.approx_distinct_ids_by_country(spark, folder).collect()}
    bronze = spark.read.parquet(f"{folder}/bronze_breweries.parquet")
    exact = bronze.groupBy("country").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_distinct("id").alias("ids")).collect()
    assert len(exact) == len(got)
    for r in exact:
        row = got[r["country"]]
        assert row["rows"] == r["rows"]
        if r["ids"] <= 100:
            assert row["approx_ids"] == r["ids"]
        else:
            assert abs(row["approx_ids"] - r["ids"]) <= 0.05 * r["ids"]


def test_jobs_run_on_a_table_with_one_snapshot(spark, odd):
    import tempfile

    from brewlake.plans import profiles as prof

    table = spark.read.parquet(f"{odd}/bronze_breweries.parquet")
    day = table.agg(F.max(DATE)).first()[0]
    folder = tempfile.mkdtemp(prefix="one-date-")
    table.where(F.col(DATE) == day).write.parquet(f"{folder}/bronze_breweries.parquet")
    spark.read.parquet(f"{odd}/brewery_pages.parquet").write.parquet(f"{folder}/brewery_pages.parquet")
    ids = table.where((F.col(DATE) == day) & F.col("id").isNotNull()).select("id").distinct().count()
    assert history.current_directory_upsert(spark, folder).count() == ids
    versions = history.brewery_history_versions(spark, folder)
    assert versions.where(~F.col("is_current")).count() == 0
    assert history.snapshot_diff(spark, folder).count() == 0
    assert history.directory_merge_from_pages(spark, folder).count() >= ids
    assert prof.bronze_quarantine_split(spark, folder).count() > 0
