"""Dated layer folders on any Hadoop file system.

A layer root holds one folder per date, named ``<date column>=<YYYY-MM-DD>``,
so the whole root also reads as one table with the date as a partition
column.  Writing a date replaces that date's folder only; other dates are
left alone.  Silver folders are further split by ``country=``/``region=``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def date_folder(root: str, day, date_col: str = "snapshot_date") -> str:
    """The folder of one date under a layer root."""
    text = day.isoformat() if isinstance(day, dt.date) else str(day)
    return f"{root.rstrip('/')}/{date_col}={text}"


def write_date(df: DataFrame, root: str, day, date_col: str = "snapshot_date",
               partition_by: list[str] | None = None) -> str:
    """Replace one date's folder with ``df``.

    The overwrite is static: the whole date folder is replaced, so a location
    that no longer has rows leaves no stale folder behind.
    """
    path = date_folder(root, day, date_col)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_dates(df: DataFrame, root: str, date_col: str = "snapshot_date", without_rows=()) -> str:
    """Write many dates in one job, replacing exactly the dates present in ``df``.

    ``without_rows`` are dates that were processed too but gave no rows; what
    an earlier run stored for them is replaced by an empty folder.
    """
    for day in without_rows:
        write_date(df.drop(date_col).limit(0), root, day, date_col)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(date_col).parquet(root))
    return root


def read_date(spark: SparkSession, root: str, day, schema: T.StructType,
              date_col: str = "snapshot_date",
              partition_cols: list[str] | None = None) -> DataFrame:
    """Read one date folder back with a declared schema and column order.

    Partition values are read as declared text, so '01' stays '01' and an
    all-null location keeps its type; '' was stored as the default partition
    and reads back as null.
    """
    path = date_folder(root, day, date_col)
    reader = spark.read.schema(schema)
    if partition_cols:
        reader = reader.option("basePath", path)
    return reader.parquet(path).select(*schema.fieldNames())


def read_dates(spark: SparkSession, root: str, schema: T.StructType,
               date_col: str = "snapshot_date") -> DataFrame:
    """Read every date folder of a layer root; ``schema`` starts with the date."""
    return spark.read.schema(schema).option("basePath", root).parquet(root) \
        .select(*schema.fieldNames())


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows, with ``schema``."""
    return spark.createDataFrame([], schema)


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


__all__ = [
    "date_folder", "write_date", "write_dates", "read_date", "read_dates",
    "empty", "as_date", "stored",
]


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return it as read back.

    The read uses the written schema, so an empty result reads back as an
    empty table instead of failing schema inference.  Storing an
    intermediate table this way also cuts the lineage of what follows.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
