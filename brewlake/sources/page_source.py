"""The paged directory API, or a mirror of it, as a table that Spark reads in place.

    spark.dataSource.register(PagedApi)
    spark.read.format("paged_api").option("url", "https://api.example.com/breweries?page={page}").load()

Nothing is stored: each action reads the pages again.  The daily refresh lands
its pages instead, so that it never asks twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from brewlake.schemas import RECORD_JSON
from brewlake.sources.api import PER_PAGE, HttpPages

PAGES_PER_TASK = 16


class PagedApi(DataSource):
    """Records of a paged JSON API, up to its first empty page.

    Options: ``url``, a template with ``{page}`` and ``{per_page}``; ``perPage``
    (200); ``pagesPerTask`` (16); ``attempts`` (3) and ``timeout`` (30 s) of a
    request.  Columns are text, matched by key name; the default ones are those
    that the directory declares.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> T.StructType:
        return RECORD_JSON

    def reader(self, schema: T.StructType) -> "PageReader":
        return PageReader(schema, self.options)


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))


class PageReader(DataSourceReader):
    """One task per range of pages."""

    def __init__(self, schema: T.StructType, options: dict[str, str]):
        if "url" not in options:
            raise ValueError("the paged_api source needs the option url")
        if any(f.dataType != T.StringType() for f in schema):
            raise ValueError("columns of the paged_api source are strings; cast them afterwards")
        self.names = schema.fieldNames()
        self.pages = HttpPages(options["url"], int(options.get("perpage", PER_PAGE)), float(options.get("timeout", 30)),
                               int(options.get("attempts", 3)))
        self.per_task = int(options.get("pagespertask", PAGES_PER_TASK))

    def records(self, page: int, attempts: int | None = None) -> list:
        # Numbers stay as the source wrote them.
        found = json.loads(self.pages.body(page, attempts), parse_float=str, parse_int=str)
        if not isinstance(found, list):
            raise ValueError(f"page {page} is not a JSON array")
        return found

    def holds_records(self, page: int) -> bool:
        """One quick try; a mirror has no pages beyond its end."""
        try:
            return bool(self.records(page, attempts=1))
        except (RuntimeError, ValueError):
            return False

    def end(self) -> int:
        """An empty page whose forerunner holds records, found in steps that double and then halve."""
        held = 0
        while True:
            step = 1
            while self.holds_records(held + step):
                held, step = held + step, step * 2
            beyond = held + step
            while beyond - held > 1:
                middle = (held + beyond) // 2
                held, beyond = (middle, beyond) if self.holds_records(middle) else (held, middle)
            # Only a page that is there and empty ends the directory; one that failed for a moment doesn't.
            if not self.records(beyond):
                return beyond
            held = beyond

    def partitions(self) -> list[PageRange]:
        end = self.end()
        ranges = [PageRange(first, min(first + self.per_task, end) - 1) for first in range(1, end, self.per_task)]
        return ranges or [PageRange(1, 0)]

    def read(self, partition: PageRange) -> Iterator[pa.RecordBatch]:
        first, last = partition.value
        for page in range(first, last + 1):
            records = self.records(page)
            if not records:
                # Records after an empty page aren't part of the directory; another read finds the new end.
                raise RuntimeError(f"page {page} is empty, but later pages hold records")
            columns = {name: [_text(r.get(name)) if isinstance(r, dict) else None for r in records] for name in self.names}
            yield pa.RecordBatch.from_pydict(columns, schema=pa.schema([(name, pa.string()) for name in self.names]))


def _text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)
