"""Input tables of a directory folder, read with declared column types."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.session import fresh_dir

BRONZE_TABLE = "bronze_breweries"
PAGES_TABLE = "brewery_pages"
RUNS_TABLE = "layer_runs"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bronze snapshots: snapshot_date plus the raw text columns."""
    return read_table(spark, folder, BRONZE_TABLE)


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed page envelopes, one row per HTTP request."""
    return read_table(spark, folder, PAGES_TABLE)


def layer_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Task log of the daily refresh."""
    return read_table(spark, folder, RUNS_TABLE)


def latest_date(df: DataFrame, column: str = "snapshot_date") -> dt.date | None:
    """The greatest date of ``column``; only that one value reaches the driver."""
    return df.agg(F.max(column)).first()[0]


def earliest_date(df: DataFrame, column: str = "run_date") -> dt.date | None:
    """The least date of ``column``."""
    return df.agg(F.min(column)).first()[0]


def on_date(df: DataFrame, day, column: str = "snapshot_date") -> DataFrame:
    """Rows of one date, without the date column; the filter reaches the scan."""
    return df.where(F.col(column) == F.lit(day)).drop(column)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the greatest snapshot date, without the date."""
    rows = bronze(spark, folder)
    return on_date(rows, latest_date(rows))


def table_glob(folder: str, name: str) -> str:
    """A glob that matches exactly ``<folder>/<name>.parquet``.

    A file stream reads folders or globs, not single files; the bracket
    keeps the dot literal.
    """
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read back.

    This cuts the lineage, so a lost executor replays nothing before it, and
    it gives the planner the table's true size, so that joins are broadcast
    only when the side is small in bytes.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
