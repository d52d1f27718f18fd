"""Ingest of the envelope stream that parses each page body once.

One query parses every body as it lands and keeps the records in one row per
request.  A second query reads only the light columns of these rows and keeps,
per feed, the final response of each page and the feed's end in streaming state.
It logs what changed, so the published records are a join of stored tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from brewlake.functions.values import json_array_size, to_coordinate
from brewlake.operators.paging import FEED, PAGE, chosen_envelopes, parse_body, with_copies
from brewlake.schemas import BODY_JSON, COORDINATES, INGESTED, RECORD_FIELDS
from brewlake.streaming.log import BATCH, BatchLog
from brewlake.streaming.pages import envelope_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

NO_ARRAY = -1  # elements of a response that is not a JSON array with status 200


def _longs(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.LongType()) for n in names]


RUN_DATE, FEED_NAME = T.StructField("run_date", T.DateType()), T.StructField("feed", T.StringType())
# The first three fields put the responses of a page in order.
RESPONSE = T.StructType(_longs("attempt", "fetched_us", "fetch_id", "status", "elements"))
LANDED = T.StructType([FEED_NAME, *_longs("page"), *RESPONSE.fields, RUN_DATE])
PAGE_KEY, FEED_STATE = T.StructType(_longs("page")), T.StructType(_longs("stop_page", "records"))
FEED_END = ["stop_page", "stop_status", "records", "verdict"]
CHANGES = T.StructType([RUN_DATE, FEED_NAME, *_longs("page", "fetch_id", "stop_page"), T.StructField("stop_status", T.IntegerType()),
                        *_longs("records"), T.StructField("verdict", T.StringType())])


class FeedEnds(StatefulProcessor):
    """Per feed: the final response of every page, the stop page and the records before it.

    The stop page only moves over pages that changed, so a batch costs as much as
    it brings, however long the feed is.  Every changed page gives one row, which
    also carries the feed's end.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pages = handle.getMapState("pages", PAGE_KEY, RESPONSE)
        self.end = handle.getValueState("end", FEED_STATE)

    def _response(self, page: int) -> tuple | None:
        return tuple(self.pages.getValue((page,))) if self.pages.containsKey((page,)) else None

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stop, records = self.end.get() if self.end.exists() else (1, 0)
        changed = {}
        for batch in rows:
            for page, *fields in batch[["page", *RESPONSE.fieldNames()]].itertuples(index=False):
                page, new = int(page), tuple(map(int, fields))
                old = self._response(page)
                if old and old[:3] >= new[:3]:
                    continue
                self.pages.updateValue((page,), new)
                changed[page] = new[2]
                if 1 <= page < stop:
                    records += max(new[4], 0) - old[4]
                    if new[4] < 1:
                        records -= sum(self._response(later)[4] for later in range(page + 1, stop))
                        stop = page
        while (at_stop := self._response(stop)) and at_stop[4] >= 1:
            records += at_stop[4]
            stop += 1
        self.end.update((stop, records))
        verdict = "no_end" if at_stop is None else "ok" if at_stop[4] == 0 else "error"
        if changed:
            yield pd.DataFrame({
                "run_date": key[0], "feed": key[1], "page": list(changed), "fetch_id": list(changed.values()), "stop_page": stop,
                "stop_status": pd.array([at_stop[3] if at_stop else None] * len(changed), "Int32"), "records": records, "verdict": verdict})

    def close(self) -> None:
        pass


class FeedIngest:
    """The streaming ingest under one root folder: parsed pages, and what changed per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.changes = BatchLog(f"{self.root}/changes", CHANGES)

    def run(self, source: str, files_per_batch: int | None = None) -> None:
        """Take in everything new under ``source``, then stop; a later call resumes from there."""
        elements = F.coalesce(F.when(F.col("status") == 200, json_array_size("body")), F.lit(NO_ARRAY))
        parsed = envelope_stream(self.spark, source, files_per_batch).withColumn("elements", elements).select(
            *PAGE, F.col("attempt").cast("long"), F.unix_micros("fetched_at").alias("fetched_us"), F.col("fetch_id").cast("long"),
            F.col("status").cast("long"), F.col("elements").cast("long"),
            F.when(F.col("elements") >= 1, parse_body("body")).alias("parsed"))
        parsed.writeStream.format("parquet").partitionBy("run_date").option("path", f"{self.root}/pages") \
            .option("checkpointLocation", f"{self.root}/_parsing").trigger(availableNow=True).start().awaitTermination()

        before = self.spark.conf.get(STATE_STORE)
        self.spark.conf.set(STATE_STORE, ROCKSDB)  # the only store that holds maps; a query keeps what it started with
        try:
            responses = self.spark.readStream.schema(LANDED).parquet(f"{self.root}/pages")
            query = responses.groupBy(*FEED).transformWithStateInPandas(FeedEnds(), CHANGES, "Update", "None").writeStream \
                .outputMode("update").foreachBatch(self.changes.write).option("checkpointLocation", f"{self.root}/_feeds") \
                .trigger(availableNow=True).start()
        finally:
            self.spark.conf.set(STATE_STORE, before)
        query.awaitTermination()

    def feeds(self) -> DataFrame:
        """Stop page, its status, records and verdict of every feed."""
        newest = F.max_by(F.struct(*FEED_END), BATCH).alias("end")
        return self.changes.read(self.spark).groupBy(*FEED).agg(newest).select(*FEED, "end.*")

    def records(self) -> DataFrame:
        """The records of every feed that ends well."""
        finals = self.changes.read(self.spark).groupBy(*PAGE).agg(F.max_by("fetch_id", BATCH).alias("fetch_id"))
        ended = self.feeds().where(F.col("verdict") == "ok").select(*FEED, "stop_page")
        chosen = finals.join(ended, FEED).where(F.col("page").between(1, F.col("stop_page") - 1))
        pages = self.spark.read.schema(T.StructType([*LANDED.fields, T.StructField("parsed", BODY_JSON)])).parquet(f"{self.root}/pages")
        rows = chosen_envelopes(pages, with_copies(chosen, pages)).select(*PAGE, F.inline("parsed"))
        return rows.select(*PAGE, *[to_coordinate(c).alias(c) if c in COORDINATES else F.col(c) for c in RECORD_FIELDS]) \
            .select(*INGESTED.fieldNames())
