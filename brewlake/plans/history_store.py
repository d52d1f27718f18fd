"""A brewery history that lasts between runs: each run merges one date.

The store keeps, per date, the content of every id that had exactly one
content that day, and the versions these days add up to.  A newer day only
extends or follows the newest version of an id; earlier versions are stored apart
and not written again.  A day that is merged again, or late, replaces its own
rows, and the versions of the ids it names are derived again from the stored
days; no other id is touched and no raw snapshot is read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.values import to_coordinate
from brewlake.operators.history import (
    DATE, merge_newest_versions, single_content_days, versions_of_days,
)
from brewlake.plans.ingest import ingested_records
from brewlake.schemas import COORDINATES, RECORD_FIELDS
from brewlake.session import fresh_dir
from brewlake.sources import tables
from brewlake.sources.layers import read_dates, write_date

ATTRIBUTES = RECORD_FIELDS[1:]
CONTENT = T.StructType([T.StructField(c, T.DoubleType() if c in COORDINATES else T.StringType()) for c in ATTRIBUTES])
DAYS = T.StructType([T.StructField(DATE, T.DateType()), T.StructField("id", T.StringType()),
                     T.StructField("c", CONTENT)])
VERSIONS = T.StructType([T.StructField("run", T.LongType()), T.StructField("is_newest", T.BooleanType()),
                         T.StructField("id", T.StringType()), T.StructField("valid_from", T.DateType()),
                         T.StructField("valid_to", T.DateType()), T.StructField("c", CONTENT)])
RUNS = T.StructType([T.StructField("run", T.LongType()), T.StructField("first_run", T.LongType())])


class HistoryStore:
    """The days and versions under one root folder.

    Every run adds a folder ``run=<n>`` with the newest version of every id and
    the versions that were followed by another in this run.  The history is the
    newest versions of the last run and the earlier ones since ``first_run``,
    the last run that wrote them all.  A run counts once it is listed in
    ``runs``, so a run that dies leaves the one before it in force.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.days_root, self.versions_root, self.runs_root = (f"{root.rstrip('/')}/{name}" for name in ("days", "versions", "runs"))

    def _read(self, root: str, schema: T.StructType) -> DataFrame:
        try:
            return read_dates(self.spark, root, schema)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], schema)
            raise

    def _last_run(self) -> tuple[int, int]:
        """The last run and the first one whose earlier versions are in force."""
        last = self._read(self.runs_root, RUNS).agg(F.max(F.struct("run", "first_run")).alias("r")).first().r
        return (last.run, last.first_run) if last else (-1, 0)

    def _versions(self, run: int, first: int) -> DataFrame:
        """(is_newest, id, valid_from, valid_to, c) of every version."""
        newest = F.col("is_newest") & (F.col("run") == run)
        return self._read(self.versions_root, VERSIONS).where(newest | (~F.col("is_newest") & F.col("run").between(first, run))).drop("run")

    def merge(self, rows: DataFrame, day) -> None:
        """Merge the records of one date, replacing what the store has of it."""
        run, first = self._last_run()
        versions = self._versions(run, first)
        stored_days = self._read(self.days_root, DAYS)
        newest = stored_days.agg(F.max(DATE)).first()[0]
        single = tables.stored(single_content_days(
            rows.where(F.col("id").isNotNull()).withColumn(DATE, F.lit(day)), ATTRIBUTES), "history-day")
        later = newest is None or newest < day
        # Read before its folder is replaced.
        before = None if later else tables.stored(
            stored_days.where(F.col(DATE) == F.lit(day)).select("id"), "history-ids")
        write_date(single.drop(DATE), self.days_root, day)
        if later:
            merged = merge_newest_versions(versions.where("is_newest").drop("is_newest"), single, day)
        else:
            named = tables.stored(before.union(single.select("id")).distinct(), "history-ids")
            days = self._read(self.days_root, DAYS).join(named, "id", "left_semi")
            last = F.max("valid_from").over(Window.partitionBy("id"))
            again = versions_of_days(days).withColumn("is_newest", F.col("valid_from") == last)
            merged, first = versions.join(named, "id", "left_anti").unionByName(again), run + 1
        merged.write.mode("overwrite").partitionBy("is_newest").parquet(f"{self.versions_root}/run={run + 1}")
        self.spark.createDataFrame([(first,)], "first_run long").coalesce(1).write.mode("overwrite").parquet(f"{self.runs_root}/run={run + 1}")

    def history(self) -> DataFrame:
        """One row per version; the last one of each id is current."""
        return self._versions(*self._last_run()).select("id", "valid_from", "valid_to", F.col("is_newest").alias("is_current"), "c.*")


def history_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history after one run per date, from landed snapshots and fetched pages.

    A date that was fetched again counts as a corrected rerun of its snapshot.
    """
    bronze = tables.bronze(spark, folder).select(
        DATE, "id", *[to_coordinate(c).alias(c) if c in COORDINATES else F.col(c) for c in ATTRIBUTES])
    fetched = tables.stored(ingested_records(spark, folder).select(
        F.col("run_date").alias(DATE), "id", *ATTRIBUTES), "fetched-records")
    store = HistoryStore(spark, fresh_dir(spark, "history_daily_runs"))
    # A fetched day without a single id corrects nothing.
    for source in (rows.where(F.col("id").isNotNull()) for rows in (bronze, fetched)):
        for day in sorted(r[0] for r in source.select(DATE).distinct().collect()):
            store.merge(source.where(F.col(DATE) == F.lit(day)).drop(DATE), day)
    return store.history()
