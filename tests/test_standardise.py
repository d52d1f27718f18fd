"""One spelling per place.  Rows of the last test are made up."""

from __future__ import annotations

import os
import tempfile

import pytest

from brewlake.plans.sql import sql_text
from brewlake.plans.standardise import StandardTables, standardise, standardise_directory
from brewlake.schemas import BRONZE_TEXT_COLUMNS
from tests.conftest import duck_rows, rows_of


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rows_equal_the_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    assert rows_of(standardise_directory(spark, folder)) == duck_rows(folder, sql_text("standardise_directory"))


def test_votes_ties_and_regions_from_the_city(spark):
    def row(key, kind, country, region, state, city):
        values = {"id": key, "brewery_type": kind, "country": country, "state_province": region, "state": state, "city": city}
        return tuple(values.get(c) for c in BRONZE_TEXT_COLUMNS)

    rows = [row("1", "Micro", "X", "North", None, "A"), row("2", " micro", "x ", "north", None, "a"), row("3", "micro", "x", "", "north", "A"),
            row("4", "", "x", None, None, " a"), row("5", None, "Y", "NORTH", None, "A"), row("6", "bar", "Y", None, " ", "B"),
            row("7", "bar", None, "North", None, "A"), row("8", "bar", None, None, None, "A"), row(None, "BAR", "X", "N", None, "A")]
    out = StandardTables(tempfile.mkdtemp(prefix="standard-"))
    schema = ", ".join(f"{c} string" for c in BRONZE_TEXT_COLUMNS)
    found = standardise(spark.createDataFrame(rows + rows[:1], schema), out)
    assert [tuple(r) for r in found.orderBy("id").collect()] == [
        ("1", "micro", "x", "north", False), ("2", "micro", "x", "north", False), ("3", "micro", "x", "north", False),
        ("4", None, "x", "north", True), ("5", None, "Y", "NORTH", False), ("6", "bar", "Y", None, False),
        ("7", "bar", None, "North", False), ("8", "bar", None, None, False)]
    gold = {tuple(r) for r in spark.read.parquet(out.gold).select("brewery_type", "country", "region", "brewery_count").collect()}
    assert ("micro", "x", "north", 3) in gold and sum(r[3] for r in gold) == 8
    spellings = {tuple(r) for r in spark.read.parquet(out.spellings).select("column_name", "country", "raw", "shown").collect()}
    assert {("brewery_type", None, "Micro", "micro"), ("brewery_type", None, " micro", "micro"), ("country", None, "x ", "x"),
            ("region", "x", "North", "north"), ("region", None, "North", "North")} <= spellings
    assert standardise(spark.createDataFrame([], schema), StandardTables(tempfile.mkdtemp(prefix="standard-"))).count() == 0
