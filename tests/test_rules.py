"""Declared quality rules.  Rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from brewlake.operators.rules import QualityError, Rule, check_rules, filled, unique
from brewlake.plans.layers import LayerStore, read_silver
from brewlake.plans.rules import DIRECTORY_RULES, build_checked_silver, quality_rules
from brewlake.plans.sql import sql_text
from brewlake.schemas import BRONZE_TEXT_COLUMNS
from tests.conftest import duck_rows, rows_of

DAY = dt.date(2026, 11, 1)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_equals_the_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    found = quality_rules(spark, folder)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert rows_of(found) == duck_rows(folder, sql_text("quality_rules"))
    assert len(DIRECTORY_RULES) == 20


def test_own_rules_and_two_unique_columns(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 2), (None, None)], "id string, x int")
    rules = [unique("id"), unique("x", stops=True), filled("x"), Rule("small:x", lambda: F.col("x") > 1)]
    assert {r.rule: (r.checked, r.failures, r.verdict) for r in check_rules(rows, rules).collect()} == {
        "unique:id": (4, 2, "warning"), "unique:x": (4, 2, "failed"), "filled:x": (4, 1, "warning"), "small:x": (4, 2, "warning")}
    assert {tuple(r)[1:] for r in check_rules(rows.limit(0), rules).collect()} == {(0, 0, "ok")}


def test_a_failed_rule_stops_silver_and_a_warning_does_not(spark):
    schema = ", ".join(f"{c} string" for c in BRONZE_TEXT_COLUMNS)

    def rows(*ids):
        return spark.createDataFrame([tuple({"id": i, "address_2": " b", "name": " x "}.get(c) for c in BRONZE_TEXT_COLUMNS) for i in ids], schema)

    store = LayerStore.under(tempfile.mkdtemp(prefix="rules-"))
    assert build_checked_silver(spark, rows("a", "b"), store, DAY).count() == 2
    with pytest.raises(QualityError, match="unique:id: 2 of 3 rows"):
        build_checked_silver(spark, rows("a", "a", "c"), store, DAY)
    assert read_silver(spark, store, DAY).count() == 2
