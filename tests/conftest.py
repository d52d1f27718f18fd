"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from brewlake.session import configure, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("brewlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="brewlake-ckpt-"))
    session.conf.set("spark.brewlake.warehouse", tempfile.mkdtemp(prefix="brewlake-wh-"))
    yield session


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    """Spark rows as sorted, normalised tuples."""
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` in DuckDB over the folder's tables, sorted and normalised."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("bronze_breweries", "brewery_pages", "layer_runs"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in out), key=_key)


@pytest.fixture(scope="session")
def sf1(data_dir) -> str:
    return os.path.join(data_dir, "sf0.1")
