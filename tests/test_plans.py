"""Physical plans: pushdown, pruning, one scan per gate, no Python in the layers."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from brewlake.operators.quality import key_report
from brewlake.operators.transforms import silver_rows
from brewlake.plans.layers import LayerStore, build_silver
from brewlake.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_and_columns_reach_the_scan(spark, sf01):
    bronze = tables.bronze(spark, sf01)
    rows = tables.on_date(bronze, dt.date(2026, 11, 14))
    plan = _plan(key_report(rows))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date,2026-11-14)]" in plan
    assert "ReadSchema: struct<snapshot_date:date,id:string>" in plan


def test_gate_reads_its_input_once(spark, sf01):
    plan = _plan(key_report(tables.bronze(spark, sf01), by=["snapshot_date"]))
    assert plan.count("FileScan parquet") == 1


def test_address_filter_is_pushed_into_the_scan(spark, sf01):
    plan = _plan(silver_rows(tables.bronze(spark, sf01), dedup=True))
    assert "IsNotNull(address_2)" in plan.split("PushedFilters:")[1].split("]")[0]


def test_silver_and_gold_plans_hold_no_python(spark, sf01):
    rows = silver_rows(tables.bronze(spark, sf01), dedup=False)
    gold = rows.groupBy("brewery_type", "country", "region").agg(F.count("id"))
    for df in (rows, gold):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert "HashAggregate" in _plan(gold) and "partial_count" in _plan(gold)


def test_stored_silver_prunes_location_folders(spark, sf01):
    store = LayerStore.under(tempfile.mkdtemp(prefix="prune-"))
    bronze = tables.bronze(spark, sf01)
    day = tables.latest_date(bronze)
    silver = build_silver(spark, tables.on_date(bronze, day), store, day)
    plan = _plan(silver.where(F.col("country") == "Brenmark"))
    assert "PartitionFilters: [isnotnull(country" in plan
    assert "(country" in plan.split("PartitionFilters:")[1].split("]")[0]
