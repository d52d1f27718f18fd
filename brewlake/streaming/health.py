"""Hourly request health from the envelope stream.

Each micro-batch lands its requests without their bodies and counts the hours
it touches again from everything landed for them.  A request counts in its own
hour however late it arrives and in whatever order files are read, and a
replayed batch gives the same counts; no window is ever closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.sources.tables import stored
from brewlake.streaming.log import BatchLog
from brewlake.streaming.pages import envelope_stream

KEYS = ["run_date", "feed", "window_start"]
HEALTH = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("feed", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("requests", T.LongType()),
    T.StructField("failures", T.LongType()), T.StructField("elapsed_ms_total", T.LongType()),
])
REQUESTS = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("feed", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("status", T.IntegerType()), T.StructField("elapsed_ms", T.IntegerType()),
])


def landed_requests(envelopes: DataFrame) -> DataFrame:
    """Light request rows with the UTC hour they belong to."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    return envelopes.withColumn("window_start", hour).select(*REQUESTS.fieldNames())


def health_counts(requests: DataFrame) -> DataFrame:
    """Requests, failures and request time per run date, feed and hour; copies count once."""
    return requests.dropDuplicates(["fetch_id"]).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != 200).alias("failures"),
        F.sum("elapsed_ms").cast("long").alias("elapsed_ms_total"),
    )


def run_health(spark: SparkSession, source: str, root: str,
               files_per_batch: int | None = None) -> BatchLog:
    """Keep the hourly health table up to date from everything under ``source``."""
    landing = BatchLog(f"{root}/requests", REQUESTS, ["run_date"])
    log = BatchLog(f"{root}/health", HEALTH)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        landing.write(landed_requests(batch), batch_id)
        landed = landing.read(session)
        touched = stored(landed.where(F.col("batch_id") == batch_id).select(*KEYS).distinct(), "touched-hours")
        dates = [r[0] for r in touched.select("run_date").distinct().collect()]
        again = landed.where(F.col("run_date").isin(*dates)).join(touched, KEYS, "left_semi")
        log.write(health_counts(again), batch_id)

    query = (envelope_stream(spark, source, files_per_batch).writeStream
             .foreachBatch(process)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return log


def current_health(spark: SparkSession, log: BatchLog) -> DataFrame:
    """The newest row of every window."""
    return log.latest(spark, KEYS).select(*HEALTH.fieldNames())
