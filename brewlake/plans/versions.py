"""Silver and gold published together, one readable version per snapshot date.

A version is written under a folder of its own batch and becomes readable only
through its entry in the list of versions, which is one small file added last.
So readers see both layers of a date or neither, a broken-off run changes
nothing for them, and earlier versions stay readable by their date.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.plans.ingest import layers_for_dates
from brewlake.plans.layers import LayerStore, read_gold, read_silver
from brewlake.schemas import GOLD, SILVER, with_date
from brewlake.session import fresh_dir
from brewlake.sources import tables
from brewlake.sources.layers import empty

BATCH = T.StructField("batch", T.StringType())
VERSIONS = T.StructType([T.StructField("version_date", T.DateType()), BATCH, T.StructField("published_at", T.TimestampType())])
READ_GOLD = T.StructType([T.StructField("read_date", T.DateType()), T.StructField("version_date", T.DateType()), *GOLD.fields])


class VersionStore:
    """Published versions under one root folder; one run publishes at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _layers(self, batch: str) -> LayerStore:
        return LayerStore(f"{self.root}/bronze", f"{self.root}/silver/batch={batch}", f"{self.root}/gold/batch={batch}")

    def publish(self, bronze: DataFrame) -> list[dt.date]:
        """Publish each snapshot date of ``bronze`` that passes the id gate; return these dates.

        A date published before gets a newer version; one that fails keeps what it has.
        """
        batch = uuid.uuid4().hex
        good, _ = layers_for_dates(self.spark, bronze, self._layers(batch))
        if good:
            now = dt.datetime.now(dt.timezone.utc)
            self.spark.createDataFrame([(day, batch, now) for day in good], VERSIONS).coalesce(1) \
                .write.mode("append").parquet(f"{self.root}/versions")
        return good

    def versions(self) -> dict[dt.date, str]:
        """The batch that holds the newest version of each date: one entry a date."""
        try:
            listed = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        newest = listed.groupBy("version_date").agg(F.max_by("batch", F.struct("published_at", "batch")))
        return dict(sorted(tuple(r) for r in newest.collect()))

    def _as_of(self, day: dt.date, read, schema: T.StructType) -> DataFrame:
        versions = self.versions()
        shown = max((d for d in versions if d <= day), default=None)
        return empty(self.spark, schema) if shown is None else read(self.spark, self._layers(versions[shown]), shown)

    def silver(self, day: dt.date) -> DataFrame:
        """Silver of the last version that isn't after ``day``."""
        return self._as_of(day, read_silver, SILVER)

    def gold(self, day: dt.date) -> DataFrame:
        """Gold of the last version that isn't after ``day``."""
        return self._as_of(day, read_gold, GOLD)

    def gold_by_day(self, last: dt.date) -> DataFrame:
        """The gold that a reader sees on each calendar day from the first version to ``last``."""
        versions = self.versions()
        days = [d for d in versions if d <= last]
        if not days:
            return empty(self.spark, READ_GOLD)
        ends = [d - dt.timedelta(days=1) for d in days[1:]] + [last]
        shown = tables.stored(self.spark.createDataFrame(
            [(versions[d], d, end) for d, end in zip(days, ends)], "batch string, snapshot_date date, until date"), "shown-versions")
        schema = T.StructType([BATCH, *with_date(GOLD).fields])
        gold = self.spark.read.schema(schema).option("basePath", f"{self.root}/gold") \
            .parquet(*[f"{self.root}/gold/batch={b}" for b in sorted({versions[d] for d in days})])
        return gold.join(shown, ["batch", "snapshot_date"]) \
            .withColumn("read_date", F.explode(F.sequence("snapshot_date", "until"))) \
            .withColumnRenamed("snapshot_date", "version_date").select(*READ_GOLD.fieldNames())


def publish_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The gold that readers see at the end of each day of the landed span."""
    bronze = tables.bronze(spark, folder)
    store = VersionStore(spark, fresh_dir(spark, "publish_versions"))
    store.publish(bronze)
    last = tables.latest_date(bronze)
    return empty(spark, READ_GOLD) if last is None else store.gold_by_day(last)
