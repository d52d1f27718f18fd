"""Bronze from page envelopes, and the daily refresh built on it."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.operators.paging import PagePlan
from brewlake.operators.quality import IdGateError, key_report
from brewlake.plans.layers import LayerStore, build_gold, build_silver
from brewlake.operators.aggregates import count_by_type_location
from brewlake.schemas import GOLD, INGESTED, KEY_REPORT, SILVER, with_date
from brewlake.session import fresh_dir
from brewlake.sources import tables
from brewlake.sources.api import Fetcher, fetch_waves
from brewlake.sources.layers import empty, read_dates, write_dates
from brewlake.sources.tables import stored

FEED_REPORT = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("feed", T.StringType()),
    T.StructField("stop_page", T.LongType()), T.StructField("stop_status", T.IntegerType()),
    T.StructField("records", T.LongType()), T.StructField("verdict", T.StringType()),
])

@dataclass
class Ingest:
    """What one ingest produced: the bronze records and the feed report."""

    records: DataFrame
    feeds: DataFrame


def ingest_pages(spark: SparkSession, envelopes: DataFrame, bronze_root: str, days=()) -> Ingest:
    """Land the records of every feed that ends well into bronze.

    One folder per run date is written.  The run dates of the envelopes and
    those in ``days`` are replaced, also when they give no records any more;
    other dates stay.  Feeds that end badly publish nothing.  The feed report, with the stop
    page and status of every feed, is stored beside bronze so that bad feeds
    are visible without re-reading the envelopes.
    """
    plan = PagePlan(envelopes)
    # One row per run date: whether any of its feeds publishes records.
    publishes = F.bool_or((F.col("verdict") == "ok") & (F.col("records") > 0))
    found = {r[0]: r[1] for r in plan.stops.groupBy("run_date").agg(publishes).collect()}
    write_dates(plan.records(), bronze_root, "run_date",
                [d for d in {*found, *days} if d is not None and not found.get(d)])
    write_dates(plan.stops, f"{bronze_root}_feed_report", "run_date", set(days) - set(found))
    records = read_dates(spark, bronze_root, INGESTED, "run_date")
    feeds = read_dates(spark, f"{bronze_root}_feed_report", FEED_REPORT, "run_date")
    return Ingest(records, feeds)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze records of every run date from the landed page envelopes."""
    root = fresh_dir(spark, "bronze_ingest")
    return ingest_pages(spark, tables.pages(spark, folder), f"{root}/bronze").records


def ingested_records(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze records the envelopes give, without storing them."""
    return PagePlan(tables.pages(spark, folder)).records()


def ingest_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The id gate's key report for each run date's freshly ingested records."""
    return key_report(ingested_records(spark, folder), by=["run_date"])


def daily_refresh_for(spark: SparkSession, envelopes: DataFrame, store: LayerStore,
                      run_date) -> DataFrame:
    """One day: pages of ``run_date`` to bronze, then silver, then gold.

    The run date is passed to every layer.  A failed gate raises after
    bronze is written and leaves it in place; later layers are not touched.
    Each layer's try is appended to the store's task log, with later layers
    marked 'upstream_failed' when one fails.
    """
    from brewlake.plans import runlog

    layers = ["bronze", "silver", "gold"]
    log = runlog.RunLog(spark, store.runs, run_date)

    def failed(layer, started, err):
        log.record(layer, "failed", started, runlog.now(), str(err))
        for later in layers[layers.index(layer) + 1:]:
            stamp = runlog.now()
            log.record(later, "upstream_failed", stamp, stamp)

    started = runlog.now()
    try:
        day_pages = envelopes.where(F.col("run_date") == F.lit(run_date))
        ingest = ingest_pages(spark, day_pages, store.bronze, [run_date])
    except Exception as err:
        failed("bronze", started, err)
        raise
    log.record("bronze", "success", started, runlog.now())
    # Read through the root: a day whose feeds all ended badly has no folder
    # and gives no rows, which is an empty (and passing) day.
    bronze = ingest.records.where(F.col("run_date") == F.lit(run_date)).drop("run_date")
    started = runlog.now()
    try:
        silver = build_silver(spark, bronze, store, run_date)
    except Exception as err:
        failed("silver", started, err)
        raise
    log.record("silver", "success", started, runlog.now())
    started = runlog.now()
    try:
        gold = build_gold(spark, silver, store, run_date)
    except Exception as err:
        failed("gold", started, err)
        raise
    log.record("gold", "success", started, runlog.now())
    return gold


class FeedError(RuntimeError):
    """A feed did not end with an empty page after data pages only."""


def refresh_from_api(spark: SparkSession, fetch: Fetcher, store: LayerStore, run_date,
                     feeds: tuple[str, ...] = ("directory",), wave_pages: int = 8) -> DataFrame:
    """One day from the API to gold: land every page, then build the layers.

    ``fetch`` answers page requests, see :mod:`brewlake.sources.api`.  The
    responses are landed beside bronze before anything is parsed, each try in
    its own folder.  Raises :class:`FeedError`, and publishes nothing, when a
    page before a feed's end is no JSON array or has a status other than 200.
    """
    wanted = spark.createDataFrame([(run_date, f) for f in feeds], "run_date date, feed string")
    landing = f"{store.bronze}_landing/run_date={run_date}/try={uuid.uuid4().hex[:12]}"
    envelopes = fetch_waves(spark, wanted, fetch, landing, wave_pages).drop("wave")
    bad = PagePlan(envelopes).stops.where(F.col("verdict") != "ok").first()
    if bad:
        raise FeedError(f"feed {bad['feed']} stopped at page {bad['stop_page']} with status {bad['stop_status']}")
    return daily_refresh_for(spark, envelopes, store, run_date)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The refresh of the earliest fetched run date; no rows if its gate fails."""
    envelopes = tables.pages(spark, folder)
    day = tables.earliest_date(envelopes, "run_date")
    if day is None:
        return empty(spark, GOLD)
    store = LayerStore.under(fresh_dir(spark, "daily_refresh"), "run_date")
    try:
        return daily_refresh_for(spark, envelopes, store, day)
    except IdGateError:
        return empty(spark, GOLD)


def passing_dates(report: DataFrame, date_col: str) -> tuple[list, list[dict]]:
    """Split the per-date key report into passing dates and failed reports.

    The report has one row per date, so collecting it is bounded by the
    number of dates, not by the data.
    """
    rows = [r.asDict() for r in report.collect()]
    good = sorted(r[date_col] for r in rows if r["verdict"] == "ok")
    bad = sorted((r for r in rows if r["verdict"] != "ok"), key=lambda r: r[date_col])
    return good, bad


def per_date(days: list, job, parallel: int = 8) -> list:
    """Run ``job(day)`` for each date, several Spark jobs at a time.

    Each date is its own distributed job that replaces only that date's
    folders, so dates fail and succeed independently.
    """
    if not days:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(days)))) as pool:
        return list(pool.map(job, days))


def layers_for_dates(spark: SparkSession, bronze_all: DataFrame, store: LayerStore,
                     require_address_2: bool = True, gold: bool = True) -> tuple[list, list[dict]]:
    """Silver (and gold) for every date of ``bronze_all`` that passes its gate.

    One scan computes the key report of all dates; failed dates are
    reported and skipped.  Each passing date's silver replaces that date's
    folder on its own.  Gold of all passing dates is then counted from the
    stored silver in one job, which replaces exactly those dates.
    """
    date_col = store.date_col
    good, bad = passing_dates(key_report(bronze_all, by=[date_col]), date_col)

    def one(day):
        rows = bronze_all.where(F.col(date_col) == F.lit(day)).drop(date_col)
        build_silver(spark, rows, store, day, require_address_2, gate=False, dedup=False)
        return day

    per_date(good, one)
    if gold and good:
        silver = read_dates(spark, store.silver, with_date(SILVER, date_col), date_col) \
            .where(F.col(date_col).isin(*good))
        counts = stored(count_by_type_location(silver, by=[date_col]), "gold-counts")
        counted = {r[0] for r in counts.select(date_col).distinct().collect()}
        write_dates(counts, store.gold, date_col, set(good) - counted)
    return good, bad


def dated_gold(spark: SparkSession, store: LayerStore, good: list) -> DataFrame:
    """Stored gold of the given dates, each row with its date."""
    schema = with_date(GOLD, store.date_col)
    if not good:
        return empty(spark, schema)
    return read_dates(spark, store.gold, schema, store.date_col) \
        .where(F.col(store.date_col).isin(*good))


def gold_from_pages_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The refresh for every fetched run date; gold of each date whose gate passes.

    Bronze is written for every date, failing ones included; a failed date
    stops only its own silver and gold.
    """
    store = LayerStore.under(fresh_dir(spark, "gold_from_pages_all_dates"), "run_date")
    ingest = ingest_pages(spark, tables.pages(spark, folder), store.bronze)
    bronze_all = ingest.records.drop("feed", "page")
    good, _ = layers_for_dates(spark, bronze_all, store)
    return dated_gold(spark, store, good)


def failed_dates_report(spark: SparkSession, bad: list[dict], date_col: str) -> DataFrame:
    """The key reports of the dates that failed their gate."""
    return spark.createDataFrame(bad, with_date(KEY_REPORT, date_col))

