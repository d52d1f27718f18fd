"""Silver and gold of the latest snapshot against the reference SQL."""

from __future__ import annotations

import pytest

from brewlake.plans import latest
from brewlake.plans import reference_sql as ref
from tests.conftest import duck_rows, rows_of

CASES = [
    (latest.silver_build, ref.SILVER_SQL),
    (latest.silver_build_all_rows, ref.SILVER_ALL_ROWS_SQL),
    (latest.gold_build, ref.GOLD_SQL),
    (latest.gold_build_all_rows, ref.GOLD_ALL_ROWS_SQL),
    (latest.sql_gold_view, ref.GOLD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert rows_of(job(spark, folder)) == duck_rows(folder, sql)


def test_gold_sums_to_silver(spark, sf01):
    silver = latest.silver_build(spark, sf01)
    gold = latest.gold_build(spark, sf01)
    total = gold.groupBy().sum("brewery_count").first()[0]
    assert total == silver.count() > 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_location_sizes_match_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    assert rows_of(latest.location_partition_sizes(spark, folder)) == duck_rows(folder, ref.LOCATION_PARTITION_SIZES_SQL)


def test_only_distinct_location_sizes_are_ranked_in_one_task(spark, sf01):
    plan = latest.location_partition_sizes(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    steps = [line.lstrip(" :+-") for line in plan.splitlines()]
    last = max(i for i, step in enumerate(steps) if step.startswith("Window"))
    assert next(s for s in steps[last + 1:] if not s.startswith("Project")).startswith("Aggregate [rows#")
