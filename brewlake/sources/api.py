"""The paged directory API as a Spark source, fetched in parallel waves.

Pages of a feed have no known end: an empty page ends the feed, a short one
does not.  The fetch therefore asks for a wave of page numbers for every
open feed at once, lands each response as an envelope row (page, attempt,
status, body, timing) before anything is parsed, and re-applies the paging
rules to the landed rows.  Feeds whose stop page lies inside the fetched
range are closed; the others get the next wave.  Requests are spread over
tasks, so the number of partitions bounds the load on the API.

A fetcher maps a DataFrame of requests (run_date, feed, page) to envelope
rows.  :class:`HttpPages` calls a real endpoint from the executors;
:func:`replay` answers from envelopes landed earlier, which lets a past run
be re-paged (and tested) without a network.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.operators.paging import FEED, PagePlan, final_outcomes, is_data, request_outcomes
from brewlake.schemas import ENVELOPE

Fetcher = Callable[[DataFrame], DataFrame]

# Records asked for per page.
PER_PAGE = 200


class HttpPages:
    """Fetch pages from an HTTP endpoint inside ``mapInArrow`` tasks.

    ``url`` is a template with ``{feed}``, ``{page}``, ``{per_page}`` and
    ``{run_date}``.  A request that fails is retried up to ``attempts``
    times with a growing pause; every try becomes its own envelope, so the
    paging rules see retries exactly as they happened.
    """

    def __init__(self, url: str, per_page: int = PER_PAGE, timeout: float = 30.0,
                 attempts: int = 3, backoff: float = 1.0):
        self.url = url
        self.per_page = per_page
        self.timeout = timeout
        self.attempts = attempts
        self.backoff = backoff

    def _get(self, url: str) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                # A file: URL (a mirrored export of the API) carries no status.
                return resp.status or 200, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body
        except (urllib.error.URLError, TimeoutError, OSError):
            return 599, None

    def body(self, page: int, attempts: int | None = None) -> str:
        """The body of one page, asked for again after a failure; raises when every try fails."""
        url = self.url.format(feed="", page=page, per_page=self.per_page, run_date="")
        for attempt in range(1, (attempts or self.attempts) + 1):
            status, body = self._get(url)
            if status == 200 and body is not None:
                return body
            if attempt < (attempts or self.attempts):
                time.sleep(self.backoff * attempt)
        raise RuntimeError(f"page {page} failed with status {status}: {url}")

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for req in batch.to_pylist():
                # One page at a time, so a task never holds more than its tries.
                out = {name: [] for name in ENVELOPE.fieldNames()}
                url = self.url.format(feed=req["feed"], page=req["page"],
                                      per_page=self.per_page, run_date=req["run_date"])
                for attempt in range(1, self.attempts + 1):
                    started = time.monotonic()
                    status, body = self._get(url)
                    elapsed = int((time.monotonic() - started) * 1000)
                    fetched = dt.datetime.now(dt.timezone.utc)
                    key = f"{req['run_date']}|{req['feed']}|{req['page']}|{attempt}|{fetched.isoformat()}"
                    digest = hashlib.blake2b(key.encode(), digest_size=8).digest()
                    out["fetch_id"].append(int.from_bytes(digest) >> 1)
                    out["run_date"].append(req["run_date"])
                    out["feed"].append(req["feed"])
                    out["page"].append(req["page"])
                    out["attempt"].append(attempt)
                    out["status"].append(status)
                    out["fetched_at"].append(fetched)
                    out["elapsed_ms"].append(elapsed)
                    out["body"].append(body)
                    if status == 200:
                        break
                    time.sleep(self.backoff * attempt)
                yield pa.RecordBatch.from_pydict(out, schema=_ARROW_ENVELOPE)


_ARROW_ENVELOPE = pa.schema([
    ("fetch_id", pa.int64()), ("run_date", pa.date32()), ("feed", pa.string()),
    ("page", pa.int64()), ("attempt", pa.int32()), ("status", pa.int32()),
    ("fetched_at", pa.timestamp("us", tz="UTC")), ("elapsed_ms", pa.int32()),
    ("body", pa.string()),
])


def http_fetcher(pages: HttpPages) -> Fetcher:
    """A fetcher that calls the endpoint from the executors."""
    def fetch(requests: DataFrame) -> DataFrame:
        return requests.mapInArrow(pages, ENVELOPE)
    return fetch


def replay(recorded: DataFrame) -> Fetcher:
    """A fetcher that answers each request with every landed try of that page.

    A page that was never requested before has no answer, which the paging
    rules read as a missing page.
    """
    def fetch(requests: DataFrame) -> DataFrame:
        return recorded.join(requests, ["run_date", "feed", "page"], "left_semi")
    return fetch


def fetch_waves(spark: SparkSession, feeds: DataFrame, fetch: Fetcher, landing: str,
                wave_pages: int = 8, max_pages: int | None = None,
                request_partitions: int | None = None, growth: int = 2, most_wave_pages: int = 1024) -> DataFrame:
    """Page every (run_date, feed) of ``feeds`` until its stop page is found.

    Each wave lands its envelopes under ``<landing>/wave=<n>`` before anything
    is parsed, so no page is ever fetched twice by a rerun of the rules.  A
    feed stays open while every page of its newest wave holds data; earlier
    waves are not read again.  Returns the landed envelopes with their wave
    number.  With ``max_pages``, raises when a feed is longer than that.

    The first wave asks for ``wave_pages`` pages of a feed and each later one for
    ``growth`` times as many, up to ``most_wave_pages``, so a long feed takes few
    waves.  ``request_partitions`` bounds how many requests run at a time.
    """
    pending = feeds.select(*FEED).distinct()
    parts = request_partitions or spark.sparkContext.defaultParallelism
    first, wave = 1, 0
    while True:
        # The open feeds are one small row each; their list drives the next wave.
        pending = spark.createDataFrame(pending.collect(), "run_date date, feed string")
        if pending.isEmpty():
            break
        if max_pages and first > max_pages:
            raise RuntimeError(f"feeds still open after {max_pages} pages")
        last = first + wave_pages - 1
        pages = F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))
        requests = pending.select(*FEED, F.explode(pages).alias("page")).repartition(parts)
        path = f"{landing}/wave={wave}"
        fetch(requests).select(*ENVELOPE.fieldNames()).write.mode("overwrite").parquet(path)
        finals = final_outcomes(request_outcomes(spark.read.schema(ENVELOPE).parquet(path)))
        pending = finals.where(is_data()).groupBy(*FEED).agg(F.count_distinct("page").alias("n")) \
            .where(F.col("n") == wave_pages).select(*FEED)
        first, wave = last + 1, wave + 1
        wave_pages = max(wave_pages, min(wave_pages * growth, most_wave_pages))
    landed_schema = T.StructType(ENVELOPE.fields + [T.StructField("wave", T.IntegerType())])
    if wave == 0:
        return spark.createDataFrame([], landed_schema)
    return spark.read.schema(landed_schema).option("basePath", landing).parquet(landing)


def paged_fetch_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Re-page every recorded feed in waves, from eight pages on, from the landed envelopes.

    Returns the feed report of what the waves landed, with the number of
    waves and of requests each feed needed.
    """
    from brewlake.session import fresh_dir
    from brewlake.sources import tables

    recorded = tables.pages(spark, folder)
    landing = f"{fresh_dir(spark, 'paged_fetch_waves')}/landing"
    landed = fetch_waves(spark, recorded.select(*FEED), replay(recorded), landing, wave_pages=8)
    report = PagePlan(landed.drop("wave")).stops
    effort = landed.groupBy(*FEED).agg(
        (F.max("wave") + 1).cast("long").alias("waves"),
        F.count_distinct("page").alias("pages_requested"))
    return report.join(effort, FEED, "left")
