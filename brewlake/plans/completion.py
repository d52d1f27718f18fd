"""Fetched days kept complete: a feed that failed is filled from its last good day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.operators.paging import FEED
from brewlake.plans.ingest import ingest_pages
from brewlake.schemas import RECORD
from brewlake.session import fresh_dir
from brewlake.sources import tables
from brewlake.sources.layers import read_dates, write_dates

SOURCES = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("feed", T.StringType()),
    T.StructField("source_date", T.DateType()), T.StructField("outcome", T.StringType())])
COMPLETED = T.StructType([*SOURCES.fields[:3], *RECORD.fields])


def feed_sources(feeds: DataFrame, days: list) -> DataFrame:
    """Which day each feed's records come from, for every one of ``days`` since the feed is known.

    ``feeds`` has the paging verdict of each feed and run date.  The outcome is
    fetched, filled (from the last earlier day on which the feed ended well) or
    missing (there is none, and source_date is null).
    """
    wanted = F.array(*map(F.lit, days)).cast("array<date>")
    known = feeds.groupBy("feed").agg(F.min("run_date").alias("first"))
    asked = known.select("feed", F.explode(F.filter(wanted, lambda d: d >= F.col("first"))).alias("run_date"))
    good = feeds.where(F.col("verdict") == "ok").select(*FEED, F.col("run_date").alias("good"))
    # One light row per day of a feed, however many records it has.
    so_far = Window.partitionBy("feed").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    source = asked.withColumn("asked", F.lit(True)).join(good, FEED, "full") \
        .withColumn("source_date", F.last("good", ignorenulls=True).over(so_far)).where("asked")
    outcome = (F.when(F.col("source_date") == F.col("run_date"), "fetched")
               .when(F.col("source_date").isNotNull(), "filled").otherwise("missing"))
    return source.select(*FEED, "source_date", outcome.alias("outcome"))


def complete_days(records: DataFrame, feeds: DataFrame, root: str, days: list) -> None:
    """Write the completed snapshot of each of ``days`` under ``root``, replacing only those.

    ``records`` and ``feeds`` are what the ingest stored of these and all earlier
    days.  Beside the snapshots, ``<root>_sources`` tells which feeds were
    filled, from which day, and which are missing.
    """
    sources = tables.stored(feed_sources(feeds, days), "feed-sources")
    found = {r[0]: r[1] for r in sources.groupBy("run_date").agg(F.count("source_date")).collect()}
    write_dates(sources, f"{root}_sources", "run_date", [d for d in days if d not in found])
    dated = records.withColumnRenamed("run_date", "source_date")
    completed = tables.stored(
        dated.join(sources.where(F.col("source_date").isNotNull()), ["source_date", "feed"]).select(*COMPLETED.fieldNames()),
        "completed-days")
    filled = {r[0] for r in completed.select("run_date").distinct().collect()}
    write_dates(completed, root, "run_date", [d for d in days if d not in filled])


def complete_fetched_days(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze records of every run date, failed feeds filled from their last good day."""
    root = fresh_dir(spark, "complete_fetched_days")
    ingest = ingest_pages(spark, tables.pages(spark, folder), f"{root}/bronze")
    days = sorted(r[0] for r in ingest.feeds.select("run_date").distinct().collect())
    complete_days(ingest.records, ingest.feeds, f"{root}/completed", days)
    return read_dates(spark, f"{root}/completed", COMPLETED, "run_date")
