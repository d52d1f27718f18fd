"""The stop-page rule against a direct statement of it, on random page histories."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from brewlake.operators.paging import PagePlan
from brewlake.schemas import ENVELOPE

DAY = dt.date(2026, 11, 15)
# Made-up responses: a data page of n records, an empty page, an error, broken JSON.
RESPONSES = st.one_of(
    st.integers(min_value=1, max_value=3).map(lambda n: (200, json.dumps([{"id": str(i)} for i in range(n)]))),
    st.just((200, "[]")), st.just((500, None)), st.just((200, "[{")),
)
HISTORY = st.dictionaries(st.integers(min_value=1, max_value=6),
                          st.lists(RESPONSES, min_size=1, max_size=2), max_size=6)


def _expected(history):
    """The final response of a page is its last attempt; stop at the first page that
    is missing or not a non-empty array."""
    final = {p: tries[-1] for p, tries in history.items()}

    def size(resp):
        status, body = resp
        if status != 200 or body is None:
            return None
        try:
            value = json.loads(body)
        except ValueError:
            return None
        return len(value) if isinstance(value, list) else None

    page, records = 1, 0
    while page in final and (size(final[page]) or 0) >= 1:
        records += size(final[page])
        page += 1
    if page not in final:
        verdict = "no_end"
    else:
        verdict = "ok" if final[page][0] == 200 and size(final[page]) == 0 else "error"
    return page, records, verdict


@settings(max_examples=20, deadline=None)
@given(st.lists(HISTORY, min_size=1, max_size=3))
def test_feed_stops_match_the_rule(spark, feeds):
    rows, fid = [], 0
    for f, history in enumerate(feeds):
        for page, tries in history.items():
            for attempt, (status, body) in enumerate(tries, start=1):
                fid += 1
                at = dt.datetime(2026, 11, 15, 0, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=fid)
                rows.append((fid, DAY, f"feed-{f}", page, attempt, status, at, 1, body))
    got = {}
    if rows:
        stops = PagePlan(spark.createDataFrame(rows, ENVELOPE)).stops.collect()
        got = {r["feed"]: (r["stop_page"], r["records"], r["verdict"]) for r in stops}
    want = {f"feed-{f}": _expected(h) for f, h in enumerate(feeds) if h}
    assert got == want
