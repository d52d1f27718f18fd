"""Paging rules over landed page envelopes.

An envelope is one HTTP request for one page of one feed (a paged slice of
the directory).  Requests are landed before anything is parsed, so a rule
can be re-run without calling the API again.  The rules:

* envelopes with the same ``fetch_id`` are copies and count once;
* a page's final response is its highest attempt (then the later
  ``fetched_at``, then the higher ``fetch_id``);
* a feed's stop page is the lowest page, from 1, that has no request or
  whose final response is not status 200 with a non-empty JSON array;
* a feed ends well when its stop page's final response is status 200 with
  an empty array; then every element of the pages below it is a record.

Everything up to the choice of pages runs on a light projection (no body)
plus the element count of each body, which is computed where the body is
read.  Bodies are parsed only for the chosen pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.values import json_array_size, to_coordinate
from brewlake.schemas import BODY_JSON, COORDINATES, RECORD_FIELDS, RECORD_JSON
from brewlake.sources.tables import stored

FEED = ["run_date", "feed"]
PAGE = ["run_date", "feed", "page"]
# Tie-break order of a page's requests, most important first.
FINAL_ORDER = ["attempt", "fetched_at", "fetch_id"]


def request_outcomes(envelopes: DataFrame, bodies: bool = True) -> DataFrame:
    """One light row per landed request: keys, status, timing and the number of
    elements of a status-200 body (null when the body is not a JSON array).

    Without ``bodies`` the elements are not counted and no body is read.
    """
    elements = F.when(F.col("status") == 200, json_array_size("body")) if bodies else F.lit(None)
    return envelopes.select(
        "fetch_id", *PAGE, "attempt", "status", "fetched_at", "elapsed_ms",
        elements.cast("long").alias("elements"),
    )


def distinct_requests(outcomes: DataFrame) -> DataFrame:
    """Request outcomes with copies of the same fetch_id removed."""
    return outcomes.dropDuplicates(["fetch_id"])


def final_outcomes(outcomes: DataFrame) -> DataFrame:
    """The final response of every (run_date, feed, page), light columns only.

    ``max`` over a struct compares its fields in order, which is exactly the
    tie-break rule; copies of one request are identical, so they need no
    separate deduplication here.
    """
    best = F.max(F.struct(*FINAL_ORDER, "status", "elapsed_ms", "elements")).alias("w")
    return outcomes.groupBy(*PAGE).agg(best).select(*PAGE, "w.*")


def is_data(status="status", elements="elements"):
    return (F.col(status) == 200) & (F.col(elements) >= 1)


def is_end(status="status", elements="elements"):
    return (F.col(status) == 200) & (F.col(elements) == 0)


def feed_stops(finals: DataFrame) -> DataFrame:
    """Per (run_date, feed): stop_page, stop_status, records and verdict.

    The stop page is the least candidate page (page 1, or one past a data
    page) that is not itself a data page.  Candidates and data pages are
    matched by an anti-join on the page key and the least survivor is an
    aggregate, so no step holds a whole feed in one group: a feed with a
    third of all pages costs no more per task than any other.  One more
    join and aggregate then give the records below the stop page and the
    stop page's own response.
    """
    data = finals.where(is_data() & (F.col("page") >= 1)).select(*PAGE)
    firsts = finals.select(*FEED, F.lit(1).cast("long").alias("page"))
    after = data.select(*FEED, (F.col("page") + 1).alias("page"))
    stops = (after.unionByName(firsts).join(data, PAGE, "left_anti")
             .groupBy(*FEED).agg(F.min("page").alias("stop_page")))
    # Both sides are light (one row per page, one per feed): a plain join,
    # which adaptive execution turns into a broadcast when it is small.
    below = (F.col("page") >= 1) & (F.col("page") < F.col("stop_page"))
    at = F.col("page") == F.col("stop_page")
    per_feed = finals.join(stops, FEED).groupBy(*FEED, "stop_page").agg(
        F.sum(F.when(below, F.col("elements"))).alias("records"),
        F.max(F.when(at, F.struct("status", "elements"))).alias("at_stop"),
    )
    verdict = (F.when(F.col("at_stop").isNull(), "no_end")
               .when(is_end("at_stop.status", "at_stop.elements"), "ok")
               .otherwise("error"))
    return per_feed.select(*FEED, "stop_page", F.col("at_stop.status").alias("stop_status"),
                           F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
                           verdict.alias("verdict"))


def chosen_pages(finals: DataFrame, stops: DataFrame) -> DataFrame:
    """fetch_id of the final response of every page below the stop page of a
    feed that ends well: the requests whose bodies become records."""
    ok = stops.where(F.col("verdict") == "ok").select(*FEED, "stop_page")
    # One row per feed on one side, one light row per page on the other: a
    # plain join, broadcast at runtime by adaptive execution.
    return (finals.join(ok, FEED)
            .where((F.col("page") >= 1) & (F.col("page") < F.col("stop_page")))
            .select("fetch_id"))


def chosen_envelopes(envelopes: DataFrame, chosen: DataFrame) -> DataFrame:
    """One envelope per chosen request, body included.

    ``chosen`` has (fetch_id, copies).  It is stored first, so the planner
    knows its size and broadcasts it when it is small; then no body is
    shuffled, except those of the few requests that were landed more than once.
    """
    chosen = stored(chosen, "chosen-requests")
    once, repeated = (envelopes.join(chosen.where(c), "fetch_id", "left_semi")
                      for c in (F.col("copies") == 1, F.col("copies") > 1))
    return once.unionByName(repeated.dropDuplicates(["fetch_id"]))


def with_copies(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(fetch_id, copies): how often each of the ``requests`` was landed."""
    return outcomes.join(requests.select("fetch_id"), "fetch_id", "left_semi") \
        .groupBy("fetch_id").agg(F.count(F.lit(1)).alias("copies"))


def parse_body(body="body"):
    """A JSON array body as an array of records, one per element.

    The whole array is parsed at once with the declared schema.  When that
    fails, an element is not an object (a number, a string, null); the
    array is then split into element texts and each is parsed alone, so
    such an element still gives one record, with every field null.  The
    fallback runs only for those bodies.
    """
    whole = F.from_json(F.col(body), BODY_JSON)
    by_element = F.transform(F.from_json(F.col(body), "array<string>"),
                             lambda e: F.from_json(e, RECORD_JSON))
    return F.when(whole.isNotNull(), whole).otherwise(by_element)


def records_from_envelopes(picked: DataFrame) -> DataFrame:
    """One row per element of each body, keys matched by exact name.

    Missing keys and JSON nulls give null, undeclared keys are ignored, and
    coordinates become doubles from JSON numbers or trimmed numeric text.
    """
    parsed = picked.select(*PAGE, F.inline(parse_body("body")))
    cols = [to_coordinate(c).alias(c) if c in COORDINATES else F.col(c) for c in RECORD_FIELDS]
    return parsed.select(*PAGE, *cols)


def body_elements(picked: DataFrame) -> DataFrame:
    """One row per element of each body, as raw JSON text, with its page keys."""
    return picked.select(*PAGE, F.explode(F.from_json("body", "array<string>")).alias("element"))


class PagePlan:
    """The paging rules applied once to a set of envelopes.

    Bodies are read once, to count their elements.  The light rows this gives
    are stored, and stop pages, chosen pages and reports all start from them.
    """

    def __init__(self, envelopes: DataFrame):
        self.envelopes = envelopes
        self.outcomes = stored(request_outcomes(envelopes), "request-outcomes")
        self.finals = final_outcomes(self.outcomes)
        self.stops = stored(feed_stops(self.finals), "feed-stops")

    def chosen(self) -> DataFrame:
        return with_copies(chosen_pages(self.finals, self.stops), self.outcomes)

    def picked(self) -> DataFrame:
        return chosen_envelopes(self.envelopes, self.chosen())

    def records(self) -> DataFrame:
        return records_from_envelopes(self.picked())
