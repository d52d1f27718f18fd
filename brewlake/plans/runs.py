"""Reports over the task log of the daily refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.operators.paging import PagePlan
from brewlake.operators.quality import key_report
from brewlake.sources import tables

LAYERS = ["bronze", "silver", "gold"]


def _latest_try():
    """Ordering of a layer's tries: highest try_number, then latest start."""
    return F.struct("try_number", "started_at", "state")


def layer_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Tries, final state and time spent per run date and layer."""
    runs = tables.layer_runs(spark, folder)
    # Whole seconds per finished try, rounded down; running tries add nothing.
    per_row = F.floor((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1_000_000)
    return runs.groupBy("run_date", "layer").agg(
        F.count_if(F.col("try_number") >= 1).alias("tries"),
        F.max(_latest_try())["state"].alias("final_state"),
        F.coalesce(F.sum(per_row), F.lit(0)).cast("long").alias("seconds"),
        F.min("started_at").alias("first_started_at"),
        F.max("ended_at").alias("last_ended_at"),
    )


def restart_plan(spark: SparkSession, folder: str) -> DataFrame:
    """For each run date, the first layer still to run and its last state.

    One aggregate per run date computes the latest state and try count of
    each layer; the first layer in order that is not done is then picked
    per row.
    """
    runs = tables.layer_runs(spark, folder)
    aggs = []
    for layer in LAYERS:
        mine = F.col("layer") == layer
        aggs += [
            F.max(F.when(mine, _latest_try()))["state"].alias(f"{layer}_state"),
            F.count_if(mine & (F.col("try_number") >= 1)).alias(f"{layer}_tries"),
        ]
    per_date = runs.groupBy("run_date").agg(*aggs)

    def not_done(layer):
        return F.col(f"{layer}_state").isNull() | (F.col(f"{layer}_state") != "success")

    first = F.when(not_done("bronze"), "bronze").when(not_done("silver"), "silver") \
        .when(not_done("gold"), "gold")
    picked = per_date.withColumn("layer", first).where(F.col("layer").isNotNull())
    state = F.coalesce(*[F.when(F.col("layer") == x, F.col(f"{x}_state")) for x in LAYERS])
    tries = F.coalesce(*[F.when(F.col("layer") == x, F.col(f"{x}_tries")) for x in LAYERS])
    return picked.select("run_date", "layer", state.alias("last_state"),
                         tries.cast("long").alias("tries"))


def layer_latency_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from run-date midnight (UTC) to each layer's success, and the
    change from the layer's previous run date, to watch the refresh slip.

    A layer with no successful try on a date has null minutes.  The window
    runs per layer over one row per run date.
    """
    from pyspark.sql import Window

    runs = tables.layer_runs(spark, folder)
    success = F.when(F.col("state") == "success", F.struct("try_number", "started_at", "ended_at"))
    per_day = runs.groupBy("run_date", "layer").agg(
        F.max(success)["ended_at"].alias("succeeded_at"),
        F.count_if(F.col("try_number") >= 1).alias("tries"))
    seconds = F.unix_seconds("succeeded_at") - F.unix_date("run_date").cast("long") * 86400
    minutes = F.floor(seconds / 60).cast("long")
    order = Window.partitionBy("layer").orderBy("run_date")
    with_minutes = per_day.withColumn("minutes_to_success", minutes)
    previous = F.lag("minutes_to_success").over(order)
    return with_minutes.select(
        "run_date", "layer", "tries", "succeeded_at", "minutes_to_success",
        previous.alias("previous_minutes"),
        (F.col("minutes_to_success") - previous).alias("change_minutes"))


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the task log agrees with the data, for every date in either.

    A date's data are the records its pages publish, else its landed snapshot.
    ``finding`` names the first problem: data missing after a successful load,
    data no load confirms, layers published despite a failed id gate, or a
    passing date without gold.
    """
    runs, bronze = tables.layer_runs(spark, folder), tables.bronze(spark, folder)
    envelopes = tables.pages(spark, folder)
    fetched = key_report(PagePlan(envelopes).records(), by=["run_date"]).withColumn("fetched", F.lit(1))
    landed = key_report(bronze.withColumnRenamed("snapshot_date", "run_date"), by=["run_date"]) \
        .withColumn("fetched", F.lit(0))
    data = fetched.unionByName(landed).groupBy("run_date").agg(
        F.max(F.struct("fetched", "total_rows", "verdict")).alias("d"))
    last = F.struct("try_number", "started_at", "run_id", "state")
    states = runs.groupBy("run_date").agg(*[
        F.max(F.when(F.col("layer") == layer, last))["state"].alias(f"{layer}_state") for layer in LAYERS])
    days = runs.select("run_date").union(envelopes.select("run_date")).union(bronze.select("snapshot_date")).distinct()
    found = days.join(data, "run_date", "left").join(states, "run_date", "left").select(
        "run_date", F.coalesce("d.total_rows", F.lit(0)).cast("long").alias("bronze_rows"),
        F.when(F.col("d.verdict") == "ok", "passed").when(F.col("d.verdict").isNotNull(), "failed").alias("gate"),
        *[f"{layer}_state" for layer in LAYERS])

    def done(layer: str) -> Column:
        return F.coalesce(F.col(f"{layer}_state") == "success", F.lit(False))

    return found.withColumn("finding", F.when(done("bronze") & (F.col("bronze_rows") == 0), "missing_data")
                            .when((F.col("bronze_rows") > 0) & ~done("bronze"), "unconfirmed_data")
                            .when((F.col("gate") == "failed") & (done("silver") | done("gold")), "published_despite_gate")
                            .when((F.col("gate") == "passed") & ~done("gold"), "unpublished")
                            .otherwise("consistent"))
