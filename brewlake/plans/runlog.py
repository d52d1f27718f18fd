"""The refresh's own task log: one row per try of one layer for one run date.

Rows are appended, one small file per try, in the schema of the task log
the run reports read, so ``restart_plan`` and ``layer_run_summary`` work on
a lake root the refresh has written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

RUNS = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("run_date", T.DateType()),
    T.StructField("layer", T.StringType()), T.StructField("try_number", T.IntegerType()),
    T.StructField("state", T.StringType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()), T.StructField("message", T.StringType()),
])


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class RunLog:
    """The task log of one run date under ``path`` (nothing is kept when None).

    Earlier tries of the date are counted once, when the log is opened; each
    recorded try is then appended at once, so a stop leaves every finished
    layer in the log.
    """

    def __init__(self, spark: SparkSession, path: str | None, run_date):
        self.spark = spark
        self.path = path
        self.run_date = run_date
        self.tries: dict[str, int] = {}
        if path is not None:
            self.tries = self._earlier_tries()

    def _earlier_tries(self) -> dict[str, int]:
        try:
            log = self.spark.read.schema(RUNS).parquet(self.path)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        mine = log.where((F.col("run_date") == F.lit(self.run_date)) & (F.col("try_number") >= 1))
        return {r["layer"]: r["n"] for r in mine.groupBy("layer").agg(F.count(F.lit(1)).alias("n")).collect()}

    def record(self, layer: str, state: str, started_at: dt.datetime,
               ended_at: dt.datetime | None, message: str | None = None) -> None:
        """Append one try of ``layer``; 'upstream_failed' rows have try number 0."""
        if self.path is None:
            return
        if state == "upstream_failed":
            number = 0
        else:
            number = self.tries.get(layer, 0) + 1
            self.tries[layer] = number
        run_id = uuid.uuid4().int & 0x7FFFFFFFFFFFFFFF
        row = (run_id, self.run_date, layer, number, state, started_at, ended_at, message)
        self.spark.createDataFrame([row], RUNS).coalesce(1).write.mode("append").parquet(self.path)
