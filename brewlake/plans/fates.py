"""Where every record that the API gave ended up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.operators.paging import FEED, PagePlan, is_data
from brewlake.operators.quality import key_report
from brewlake.sources import tables


def fates(envelopes: DataFrame) -> DataFrame:
    """(run_date, feed, fate, records): each landed record has exactly one fate.

    The first that holds: feed_failed, after_end (beyond the feed's end page),
    gate_failed (the day's ids), no_address_2, in_gold.  Only records that reach
    bronze are parsed; the element counts of their pages tell the rest.
    """
    plan = PagePlan(envelopes)
    landed = plan.finals.where(is_data()).join(plan.stops.select(*FEED, "stop_page", "verdict"), FEED)
    unread = F.when(F.col("verdict") != "ok", "feed_failed").when(F.col("page") > F.col("stop_page"), "after_end")
    lost = landed.select(*FEED, unread.alias("fate"), F.col("elements").alias("n")).where(F.col("fate").isNotNull())

    bronze = tables.stored(plan.records().select(*FEED, "id", F.col("address_2").isNotNull().alias("addressed")), "record-keys")
    gate = key_report(bronze, by=["run_date"]).select("run_date", "verdict")
    fate = (F.when(F.col("verdict") != "ok", "gate_failed")
            .when(F.col("addressed"), "in_gold").otherwise("no_address_2"))
    read = bronze.groupBy(*FEED, "addressed").agg(F.count(F.lit(1)).alias("n")) \
        .join(gate, "run_date").select(*FEED, fate.alias("fate"), "n")
    return lost.unionByName(read).groupBy(*FEED, "fate").agg(F.sum("n").cast("long").alias("records"))


def record_fates(spark: SparkSession, folder: str) -> DataFrame:
    """Records per run date, feed and fate, so that each one missing from gold has a reason."""
    return fates(tables.pages(spark, folder))
