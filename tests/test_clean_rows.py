"""Rows kept and set apart before silver.  Records are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from brewlake.operators.transforms import dedup_rows
from brewlake.plans.profiles import split_by_key_rule
from tests.conftest import rows_of

DAY = dt.date(2026, 11, 1)
ROWS = [(DAY, "a", "x"), (DAY, "b", "x"), (DAY, "b", "x"), (DAY, "c", None), (DAY, "c", "y"), (DAY, None, "z"),
        (DAY + dt.timedelta(days=1), "b", "x")]


def test_dedup_drops_only_identical_rows(spark):
    rows = spark.createDataFrame(ROWS, "snapshot_date date, id string, name string")
    assert rows_of(dedup_rows(rows)) == rows_of(spark.createDataFrame(sorted(set(ROWS), key=str), rows.schema))


def test_clean_and_quarantined_rows_add_up_to_the_input(spark):
    rows = spark.createDataFrame(ROWS, "snapshot_date date, id string, name string")
    clean, apart = split_by_key_rule(rows, tempfile.mkdtemp(prefix="split-") + "/tables")
    assert rows_of(clean) == [ROWS[0], ROWS[6]] == sorted([ROWS[0], ROWS[6]])
    assert rows_of(clean.unionByName(apart.drop("reason"))) == rows_of(rows)
    assert {(r.id, r.reason) for r in apart.collect()} == {("b", "repeated_id"), ("c", "repeated_id"), (None, "null_id")}
