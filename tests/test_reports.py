"""Bronze profiles, history jobs and latest-snapshot reports against the reference SQL."""

from __future__ import annotations

import pytest

from brewlake.plans import history, latest, profiles, runs
from brewlake.plans import reference_sql as ref
from tests.conftest import duck_rows, rows_of

CASES = [
    (profiles.id_gate_report, ref.KEY_REPORT_BY_DATE_SQL),
    (profiles.exact_duplicate_rows, ref.EXACT_DUPLICATE_ROWS_SQL),
    (profiles.duplicate_ids, ref.DUPLICATE_IDS_SQL),
    (profiles.bronze_quarantine_split, ref.BRONZE_QUARANTINE_SQL),
    (profiles.alias_agreement, ref.ALIAS_AGREEMENT_SQL),
    (profiles.column_null_profile, ref.COLUMN_NULL_PROFILE_SQL),
    (profiles.coordinate_quality, ref.COORDINATE_QUALITY_SQL),
    (profiles.brewery_type_values, ref.BREWERY_TYPE_VALUES_SQL),
    (profiles.missing_snapshot_dates, ref.MISSING_SNAPSHOT_DATES_SQL),
    (profiles.postal_code_shapes, ref.POSTAL_CODE_SHAPES_SQL),
    (profiles.chain_name_counts, ref.CHAIN_NAME_COUNTS_SQL),
    (runs.layer_run_summary, ref.LAYER_RUN_SUMMARY_SQL),
    (runs.restart_plan, ref.RESTART_PLAN_SQL),
    (latest.gold_rollup, ref.GOLD_ROLLUP_SQL),
    (latest.location_partition_sizes, ref.LOCATION_PARTITION_SIZES_SQL),
    (latest.breweries_per_country, ref.BREWERIES_PER_COUNTRY_SQL),
    (latest.type_share_by_country, ref.TYPE_SHARE_BY_COUNTRY_SQL),
    (latest.top_regions_per_country, ref.TOP_REGIONS_PER_COUNTRY_SQL),
    (latest.city_counts, ref.CITY_COUNTS_SQL),
    (latest.coordinate_grid_counts, ref.COORDINATE_GRID_COUNTS_SQL),
    (latest.gold_pivot_by_type, ref.GOLD_PIVOT_BY_TYPE_SQL),
    (latest.contact_completeness, ref.CONTACT_COMPLETENESS_SQL),
    (history.silver_all_dates, ref.SILVER_ALL_DATES_SQL),
    (history.backfill_gold_history, ref.BACKFILL_GOLD_HISTORY_SQL),
    (history.gold_day_over_day, ref.GOLD_DAY_OVER_DAY_SQL),
    (history.snapshot_diff, ref.SNAPSHOT_DIFF_SQL),
    (history.brewery_lifetimes, ref.BREWERY_LIFETIMES_SQL),
    (history.churn_by_country, ref.CHURN_BY_COUNTRY_SQL),
    (history.attribute_change_counts, ref.ATTRIBUTE_CHANGE_COUNTS_SQL),
    (history.type_transitions, ref.TYPE_TRANSITIONS_SQL),
    (history.brewery_history_versions, ref.BREWERY_HISTORY_VERSIONS_SQL),
    (history.current_directory_upsert, ref.CURRENT_DIRECTORY_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    got = rows_of(job(spark, folder))
    want = duck_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_directory_merge_keys(spark, request, which):
    folder = request.getfixturevalue(which)
    got = history.directory_merge_from_pages(spark, folder).select("id", "last_seen", "source")
    assert rows_of(got) == duck_rows(folder, ref.DIRECTORY_MERGE_KEYS_SQL)
