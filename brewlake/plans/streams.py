"""Jobs that read the envelope table as a stream and return the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.session import fresh_dir
from brewlake.sources.tables import PAGES_TABLE, table_glob
from brewlake.streaming.feeds import FeedIngest
from brewlake.streaming.health import current_health, run_health
from brewlake.streaming.pages import run_ingest


def stream_ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze records from the envelope stream once it has been read through."""
    root = fresh_dir(spark, "stream_ingest_pages")
    state = run_ingest(spark, table_glob(folder, PAGES_TABLE), root)
    return state.records(spark)


def stream_gold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Gold counts per run date kept up to date while envelopes stream in."""
    root = fresh_dir(spark, "stream_gold_counts")
    state = run_ingest(spark, table_glob(folder, PAGES_TABLE), root, gold=True)
    return state.gold_counts(spark)


def stream_current_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The current directory merged from the envelope stream, keyed by id."""
    root = fresh_dir(spark, "stream_current_directory")
    state = run_ingest(spark, table_glob(folder, PAGES_TABLE), root, directory=True)
    return state.current_directory(spark)


def stream_page_health(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly request and failure counts per run date and feed from the stream."""
    root = fresh_dir(spark, "stream_page_health")
    return current_health(spark, run_health(spark, table_glob(folder, PAGES_TABLE), root))


def stream_feed_state(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze records from the envelope stream, each body parsed once and each feed's end kept in state."""
    state = FeedIngest(spark, fresh_dir(spark, "stream_feed_state"))
    state.run(table_glob(folder, PAGES_TABLE))
    return state.records()
