"""Publish the snapshot dates that fail the id gate, after repairing their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.operators.quality import key_report
from brewlake.plans.ingest import layers_for_dates, passing_dates
from brewlake.plans.layers import LayerStore
from brewlake.schemas import SILVER, with_date
from brewlake.session import fresh_dir
from brewlake.sources import tables
from brewlake.sources.layers import empty, read_dates, write_dates

DATE = "snapshot_date"
NEWEST = ["updated_at", "phone"]


def split_repaired(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, removed) rows: one row per date and non-null id is kept.

    Of several rows the greatest ``updated_at`` wins, then the greatest phone,
    then the greatest other columns in table order, null lowest.  Removed rows
    come once per content, with their ``reason`` and number of ``copies``.
    """
    rest = [c for c in bronze.columns if c not in {DATE, "id", *NEWEST}]
    order = F.struct(*NEWEST, *rest)
    contents = tables.stored(bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("copies")), "contents")
    best = contents.where(F.col("id").isNotNull()).groupBy(DATE, "id").agg(F.max(order).alias("best"))
    kept = best.select(DATE, "id", "best.*").select(*bronze.columns)
    judged = contents.join(best, [DATE, "id"], "left")
    wins = F.coalesce(order == F.col("best"), F.lit(False))
    removed = judged.withColumn("copies", F.col("copies") - wins.cast("long")).where(F.col("copies") > 0) \
        .withColumn("reason", F.when(F.col("id").isNull(), "null_id").otherwise("repeated_id"))
    return kept, removed.select(*bronze.columns, "reason", "copies")


def repair_failed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of every landed date that fails the id gate, after its repair.

    Raw bronze stays as it landed.  The removed rows and their number per date
    are stored beside the layers; dates that pass the gate are left alone.
    """
    bronze = tables.bronze(spark, folder)
    _, bad = passing_dates(key_report(bronze, by=[DATE]), DATE)
    days = [r[DATE] for r in bad]
    if not days:
        return empty(spark, with_date(SILVER))
    store = LayerStore.under(fresh_dir(spark, "repair_failed_dates"))
    kept, removed = split_repaired(bronze.where(F.col(DATE).isin(*days)))
    write_dates(removed, f"{store.bronze}_removed", DATE)
    spark.read.parquet(f"{store.bronze}_removed").groupBy(DATE, "reason").agg(F.sum("copies").alias("rows")) \
        .write.parquet(f"{store.bronze}_removed_report")
    good, _ = layers_for_dates(spark, tables.stored(kept, "repaired"), store)
    return read_dates(spark, store.silver, with_date(SILVER)).where(F.col(DATE).isin(*good))
