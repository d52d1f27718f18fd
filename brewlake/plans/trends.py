"""Trend reports across run dates and snapshot dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions.values import json_array_size
from brewlake.operators.history import DATE, date_pairs, with_next
from brewlake.operators.paging import FEED, FINAL_ORDER, PAGE, PagePlan
from brewlake.plans.history import gold_per_passing_date
from brewlake.sources import tables

# A feed whose records fall below this share of its usual count is flagged.
SHRINK_RATIO = 0.5


def feed_record_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Records per feed and run date against the feed's median over dates that ended well.

    A feed that suddenly returns far fewer records may still pass the id
    gate; this flags it (``shrunk``) before silver is built from it.
    """
    stops = PagePlan(tables.pages(spark, folder)).stops
    usual = (stops.where(F.col("verdict") == "ok").groupBy("feed")
             .agg(F.median("records").alias("median_records")))
    out = stops.join(usual, "feed", "left")
    ratio = F.when(F.col("median_records") > 0, F.col("records") / F.col("median_records"))
    return out.select(*FEED, "records", "verdict", "median_records", ratio.alias("ratio"),
                      F.coalesce(ratio < SHRINK_RATIO, F.lit(False)).alias("shrunk"))


def silver_location_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Locations that appear or vanish between consecutive publishable dates.

    Dates are those whose id gate passes; a location is a (country, region)
    of that date's silver rows (address_2 filter on, '' read back as null).
    """
    gold = gold_per_passing_date(tables.bronze(spark, folder))
    locations = gold.groupBy(DATE, "country", "region").agg(F.sum("brewery_count").alias("n"))
    pairs = date_pairs(locations)
    now = locations.withColumn("side", F.lit(1))
    before = with_next(locations, pairs).withColumn("side", F.lit(2))
    sides = now.unionByName(before).groupBy(DATE, "country", "region").agg(
        F.bit_or("side").alias("sides"), F.sum("n").cast("long").alias("breweries"))
    named = pairs.where(F.col("previous_date").isNotNull())
    moved = sides.where(F.col("sides") != 3).join(named, DATE)
    change = F.when(F.col("sides") == 1, "appeared").otherwise("vanished")
    return moved.select(DATE, "previous_date", "country", "region", change.alias("change"),
                        "breweries")


def feed_body_size_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Body bytes and records per page of each feed, next to its previous run date.

    An API that starts to truncate pages shows as fewer bytes or records per
    page.  Only the final response of a page counts, and pages after a feed's
    end count too; broken pages have a body that is no whole JSON array.
    """
    sized = tables.pages(spark, folder).select(
        *PAGE, *FINAL_ORDER, "status", F.octet_length("body").alias("bytes"), json_array_size("body").alias("elements"))
    finals = sized.groupBy(*PAGE).agg(F.max(F.struct(*FINAL_ORDER, "status", "bytes", "elements")).alias("w")) \
        .select(*FEED, "w.*")
    data = (F.col("status") == 200) & F.col("bytes").isNotNull() & (F.coalesce("elements", F.lit(1)) > 0)
    per_feed = finals.groupBy(*FEED).agg(
        F.count_if(data).alias("pages"), F.count_if(data & F.col("elements").isNull()).alias("broken_pages"),
        F.coalesce(F.sum(F.when(data, F.col("bytes"))), F.lit(0)).cast("long").alias("body_bytes"),
        F.coalesce(F.sum(F.when(data, F.col("elements"))), F.lit(0)).cast("long").alias("records"))
    pages = F.nullif("pages", F.lit(0))
    rates = per_feed.withColumns({"bytes_per_page": F.col("body_bytes") / pages,
                                  "records_per_page": F.col("records") / pages})
    order = Window.partitionBy("feed").orderBy("run_date")
    return rates.withColumns({f"previous_{c}": F.lag(c).over(order) for c in ("bytes_per_page", "records_per_page")})
