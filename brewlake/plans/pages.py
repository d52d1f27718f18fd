"""Monitoring reports over the landed page envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.operators.paging import (
    FEED, PAGE, PagePlan, body_elements, chosen_envelopes, distinct_requests, final_outcomes,
    request_outcomes, with_copies,
)
from brewlake.schemas import RECORD_FIELDS
from brewlake.sources import tables


def page_feed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where paging stopped for every run date and feed, and whether it ended well."""
    return PagePlan(tables.pages(spark, folder)).stops


def effective_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The final response of every requested page, all columns, body unchanged.

    The winner is chosen on light columns; the envelopes are then joined
    once on the winning fetch_id, so bodies are not carried through the
    aggregate.
    """
    envelopes = tables.pages(spark, folder)
    outcomes = request_outcomes(envelopes, bodies=False)
    finals = with_copies(final_outcomes(outcomes), outcomes)
    plan_cols = ["run_date", "feed", "page", "fetch_id", "attempt", "status",
                 "fetched_at", "elapsed_ms", "body"]
    return chosen_envelopes(envelopes, finals).select(*plan_cols)


def page_retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, failures, retried pages and request time per run date and feed."""
    requests = distinct_requests(request_outcomes(tables.pages(spark, folder), bodies=False))
    per_page = requests.groupBy(*PAGE).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") != 200).alias("failed"),
        F.sum("elapsed_ms").alias("elapsed"),
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
    )
    return per_page.groupBy(*FEED).agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum("failed").cast("long").alias("failed_requests"),
        F.count_if(F.col("n") > 1).alias("retried_pages"),
        F.sum("elapsed").cast("long").alias("total_elapsed_ms"),
        F.min("first").alias("first_fetched_at"),
        F.max("last").alias("last_fetched_at"),
    )


# Rank error of the quantile sketch is 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def page_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95 and p99 request time per run date, successful requests."""
    ok = distinct_requests(request_outcomes(tables.pages(spark, folder), bodies=False)) \
        .where(F.col("status") == 200)
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    out = ok.groupBy("run_date").agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
    return out.select("run_date", "requests",
                      F.col("q")[0].cast("int").alias("p50_ms"),
                      F.col("q")[1].cast("int").alias("p95_ms"),
                      F.col("q")[2].cast("int").alias("p99_ms"))


def bad_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed or malformed request, whether a later attempt fixed it and
    whether it lies past its feed's end."""
    plan = PagePlan(tables.pages(spark, folder))
    requests = distinct_requests(plan.outcomes)
    reason = (F.when(F.col("status") != 200, "http_status")
              .when(F.col("elements").isNull(), "bad_json"))
    bad = requests.withColumn("reason", reason).where(F.col("reason").isNotNull())
    fixed = (requests.where((F.col("status") == 200) & F.col("elements").isNotNull())
             .groupBy(*PAGE).agg(F.max("attempt").alias("best_ok_attempt")))
    stops = plan.stops.select(*FEED, "stop_page")
    out = bad.join(fixed, PAGE, "left").join(stops, FEED, "left")
    return out.select(
        "fetch_id", *PAGE, "attempt", "status", "reason",
        F.coalesce(F.col("best_ok_attempt") > F.col("attempt"), F.lit(False)).alias("superseded"),
        F.coalesce(F.col("page") > F.col("stop_page"), F.lit(False)).alias("past_end"),
    )


def ignored_pages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and records that arrived after each feed's stop page."""
    plan = PagePlan(tables.pages(spark, folder))
    after = plan.finals.join(plan.stops.select(*FEED, "stop_page"), FEED) \
        .where(F.col("page") > F.col("stop_page"))
    array_ok = (F.col("status") == 200) & F.col("elements").isNotNull()
    return after.groupBy(*FEED).agg(
        F.count_distinct("page").alias("ignored_pages"),
        F.coalesce(F.sum(F.when(array_ok, F.col("elements"))), F.lit(0)).cast("long")
        .alias("ignored_records"),
        F.count_if(F.col("status") != 200).alias("ignored_errors"),
    )


def late_page_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose final response arrived after the day of their run date.

    Dates and hours are taken from epoch seconds, so the result is in UTC
    whatever the session time zone.
    """
    finals = final_outcomes(request_outcomes(tables.pages(spark, folder), bodies=False))
    seconds = F.unix_seconds("fetched_at") - F.unix_date("run_date").cast("long") * 86400
    late = finals.where(seconds >= 86400)
    return late.select(*PAGE, "fetched_at", "status",
                       F.floor(seconds / 3600).cast("long").alias("delay_hours"))


def body_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date, records missing a declared key or carrying an undeclared one."""
    plan = PagePlan(tables.pages(spark, folder))
    elements = body_elements(plan.picked())
    keys = F.json_object_keys("element")
    declared = F.array(*[F.lit(k) for k in RECORD_FIELDS])
    per_record = elements.select(
        "run_date",
        F.array_except(declared, keys).alias("missing"),
        F.array_except(keys, declared).alias("undeclared"),
    )
    missing = per_record.select("run_date", F.explode("missing").alias("key"),
                                F.lit("missing").alias("kind"))
    extra = per_record.select("run_date", F.explode("undeclared").alias("key"),
                              F.lit("undeclared").alias("kind"))
    return missing.unionByName(extra).groupBy("run_date", "key", "kind") \
        .agg(F.count(F.lit(1)).alias("records"))

