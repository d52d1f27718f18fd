"""The command-line runner."""

from __future__ import annotations

import tempfile

from brewlake.__main__ import main
from brewlake.plans import profiles
from tests.conftest import rows_of


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "gold_build" in names and "stream_ingest_pages" in names


def test_runs_a_job_into_parquet(spark, sf01):
    out = tempfile.mkdtemp(prefix="cli-") + "/report"
    assert main(["id_gate_report", sf01, "--out", out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(profiles.id_gate_report(spark, sf01))


def test_refresh_writes_every_layer_of_the_date(spark, sf01):
    import datetime as dt
    import os

    from brewlake.plans import ingest
    from brewlake.plans.layers import LayerStore, read_gold

    root = tempfile.mkdtemp(prefix="lake-")
    pages = os.path.join(sf01, "brewery_pages.parquet")
    day = dt.date(2026, 11, 15)
    assert main(["refresh", "--pages", pages, "--root", root, "--date", day.isoformat()]) == 0
    store = LayerStore.under(root, "run_date")
    for layer in ("bronze", "silver", "gold"):
        assert os.path.isdir(os.path.join(root, layer, f"run_date={day}"))
    assert rows_of(read_gold(spark, store, day)) == rows_of(ingest.daily_refresh(spark, sf01))
