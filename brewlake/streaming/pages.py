"""Streaming ingest of page envelopes into bronze, gold counts and a directory.

Every micro-batch first lands its envelopes (nothing is parsed before it is
stored), then re-applies the paging rules to the feeds the batch touched,
reading those feeds' landed envelopes from every batch so far.  A feed's
records are published only once its end page is seen, a late page counts
when it arrives, and a feed that turns bad is withdrawn.  Only touched feeds
are re-read, through partition pruning on run_date and feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.operators.paging import FEED, PagePlan
from brewlake.plans.ingest import FEED_REPORT
from brewlake.schemas import ENVELOPE, INGESTED, RECORD_FIELDS
from brewlake.streaming.log import BATCH, BatchLog

GOLD_COUNTS = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("brewery_type", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("brewery_count", T.LongType()),
])
GOLD_DATES = T.StructType([T.StructField("run_date", T.DateType())])

DIRECTORY = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("last_run_date", T.DateType()),
     T.StructField("records", T.LongType())]
    + [f for f in INGESTED.fields if f.name in RECORD_FIELDS[1:]]
)


def envelope_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Envelopes as a stream of Parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(ENVELOPE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


class PageIngest:
    """The state of the streaming ingest under one root folder.

    ``landing`` holds every envelope by batch, run date and feed; ``feeds``
    the paging verdict of each touched feed per batch; ``bronze`` the records
    of feeds that ended well, per batch and run date.  Optional gold counts
    and a current directory are kept up to date from the published records.
    """

    def __init__(self, root: str, gold: bool = False, directory: bool = False):
        self.root = root.rstrip("/")
        self.landing = BatchLog(f"{self.root}/landing", ENVELOPE, ["run_date", "feed"])
        self.feeds = BatchLog(f"{self.root}/feeds", FEED_REPORT, ["run_date"])
        self.bronze = BatchLog(f"{self.root}/bronze", INGESTED, ["run_date"])
        self.gold = BatchLog(f"{self.root}/gold", GOLD_COUNTS, ["run_date"]) if gold else None
        self.gold_dates = BatchLog(f"{self.root}/gold_dates", GOLD_DATES) if gold else None
        self.directory = BatchLog(f"{self.root}/directory", DIRECTORY) if directory else None

    # -- the micro-batch ---------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.landing.write(batch, batch_id)
        landed_now = self.landing.read(spark).where(F.col(BATCH) == batch_id)
        # The touched feeds of one batch are few; only they are re-read.
        touched_rows = landed_now.select(*FEED).distinct().collect()
        if not touched_rows:
            return
        touched = spark.createDataFrame(touched_rows, "run_date date, feed string")
        dates = sorted({r["run_date"] for r in touched_rows})
        feeds = sorted({r["feed"] for r in touched_rows})
        # Only earlier batches: a replay replaces this batch's own files below.
        before = self._bronze_ids(spark, touched, dates, batch_id) if self.directory else None
        envelopes = (self.landing.read(spark)
                     .where(F.col("run_date").isin(*dates) & F.col("feed").isin(*feeds))
                     .join(F.broadcast(touched), FEED, "left_semi").drop(BATCH))
        plan = PagePlan(envelopes)
        self.feeds.write(plan.stops, batch_id)
        self.bronze.write(plan.records(), batch_id)
        if self.gold is not None:
            self._update_gold(spark, dates, batch_id)
        if self.directory is not None:
            self._update_directory(spark, touched, dates, before, batch_id)

    # -- published state ---------------------------------------------------

    def records(self, spark: SparkSession) -> DataFrame:
        """The published bronze records: latest verdict per feed, ended well."""
        status = self.feeds.latest(spark, FEED).where(F.col("verdict") == "ok") \
            .select(*FEED, BATCH)
        rows = self.bronze.read(spark).join(status, FEED + [BATCH], "left_semi")
        return rows.select(*INGESTED.fieldNames())

    def gold_counts(self, spark: SparkSession) -> DataFrame:
        latest_dates = self.gold_dates.latest(spark, ["run_date"]).select("run_date", BATCH)
        rows = self.gold.read(spark).join(latest_dates,
                                          ["run_date", BATCH], "left_semi")
        return rows.select(*GOLD_COUNTS.fieldNames())

    def current_directory(self, spark: SparkSession) -> DataFrame:
        rows = self.directory.latest(spark, ["id"])
        return rows.where(F.col("last_run_date").isNotNull()).select(*DIRECTORY.fieldNames())

    # -- derived tables ----------------------------------------------------

    def _update_gold(self, spark, dates, batch_id):
        """Recount every touched run date from its published records."""
        recs = self.records(spark).where(F.col("run_date").isin(*dates))
        kept = recs.where(F.col("id").isNotNull() & F.col("address_2").isNotNull())
        counts = kept.groupBy(
            "run_date", "brewery_type", "country",
            F.coalesce("state_province", "state").alias("region"),
        ).agg(F.count_distinct("id").alias("brewery_count"))
        self.gold.write(counts, batch_id)
        self.gold_dates.write(spark.createDataFrame([(d,) for d in dates], GOLD_DATES), batch_id)

    def _bronze_ids(self, spark, touched, dates, until):
        """Ids of every record version written for the touched feeds before batch ``until``."""
        rows = self.bronze.read(spark).where(F.col("run_date").isin(*dates) & (F.col(BATCH) < until))
        return rows.join(F.broadcast(touched), FEED, "left_semi").select("id")

    def _update_directory(self, spark, touched, dates, before, batch_id):
        """Re-derive the directory rows of every id the touched feeds mention."""
        now = self._bronze_ids(spark, touched, dates, batch_id + 1)
        affected = before.unionByName(now).where(F.col("id").isNotNull()).distinct()
        recs = self.records(spark).where(F.col("id").isNotNull()) \
            .join(affected, "id", "left_semi")
        cols = RECORD_FIELDS[1:]
        per_day = recs.groupBy("id", "run_date").agg(
            F.count(F.lit(1)).alias("n"), F.max(F.struct(*cols)).alias("r"))
        best = per_day.groupBy("id").agg(F.max(F.struct("run_date", "n", "r")).alias("b"))
        rows = best.select("id", F.col("b.run_date").alias("last_run_date"),
                           F.col("b.n").alias("records"), *[F.col(f"b.r.{c}").alias(c) for c in cols])
        # Ids no longer published get a row with no date, which hides them.
        gone = affected.join(rows.select("id"), "id", "left_anti").select(
            "id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in DIRECTORY.fields[1:]])
        self.directory.write(rows.unionByName(gone), batch_id)


def run_ingest(spark: SparkSession, source: str, root: str, gold: bool = False,
               directory: bool = False, files_per_batch: int | None = None) -> PageIngest:
    """Run the ingest over everything available under ``source``, then stop.

    The checkpoint under ``root`` makes a later call resume where this one
    stopped; call again when more envelopes have landed.
    """
    state = PageIngest(root, gold=gold, directory=directory)
    query = (envelope_stream(spark, source, files_per_batch).writeStream
             .foreachBatch(state.process)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return state
