"""The mirrored directory, read back page by page and as a Spark table."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from brewlake.plans.mirror import json_pages, mirror_api_pages, write_page_files
from brewlake.schemas import RECORD_FIELDS
from brewlake.sources.page_source import PagedApi
from brewlake.sources.tables import latest_snapshot
from tests.conftest import rows_of


def page_url(folder: str) -> str:
    return f"file://{folder}/{{page}}.json"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_row_comes_back_once(spark, data_dir, name):
    rows = latest_snapshot(spark, os.path.join(data_dir, name)).select(*RECORD_FIELDS)
    pages = sorted(mirror_api_pages(spark, os.path.join(data_dir, name)).collect())
    assert [p.page for p in pages] == list(range(1, len(pages) + 1))
    assert all(p.records == 200 for p in pages[:-2]) and pages[-1][1:] == (0, None, None, "[]")
    records = [r for p in pages for r in json.loads(p.body)]
    assert [r["id"] for r in records] == sorted((r["id"] for r in records), key=lambda i: (i is not None, i))
    assert rows_of(spark.createDataFrame([tuple(r[c] for c in RECORD_FIELDS) for r in records], rows.schema)) == rows_of(rows)
    assert [(p.first_id, p.last_id) for p in pages[:-1]] == [(r[0]["id"], r[-1]["id"]) for r in (json.loads(p.body) for p in pages[:-1])]


def test_spark_reads_a_mirror_in_place(spark, sf01):
    rows = latest_snapshot(spark, sf01).select(*RECORD_FIELDS)
    url = write_page_files(json_pages(rows, per_page=50), f"file://{tempfile.mkdtemp(prefix='mirror-')}")
    spark.dataSource.register(PagedApi)
    table = spark.read.format("paged_api").option("url", url).option("pagesPerTask", 3)
    assert rows_of(table.load()) == rows_of(rows)
    assert table.load().rdd.getNumPartitions() == -(-rows.count() // (50 * 3))
    assert rows_of(table.schema("name string, id string").load()) == rows_of(rows.select("name", "id"))


def test_odd_pages(spark):
    """Pages are made up: other values than text, an empty directory, a hole, a broken page."""
    spark.dataSource.register(PagedApi)

    def read(*bodies):
        folder = tempfile.mkdtemp(prefix="pages-")
        for page, body in enumerate(bodies, 1):
            with open(os.path.join(folder, f"{page}.json"), "w", encoding="utf-8") as out:
                out.write(body)
        return spark.read.format("paged_api").options(url=page_url(folder), attempts=1).schema("id string, x string").load()

    found = {tuple(r) for r in read('[{"id": "a", "x": 1.50}, 7, {"x": [true]}]', "[]").collect()}
    assert found == {("a", "1.50"), (None, None), (None, "[true]")}
    assert read("[]").collect() == []
    record = '[{"id": "a"}]'
    assert read(record, record, "[]", record).count() == 2
    with pytest.raises(Exception, match="page 4 is empty"):
        read(record, record, record, "[]", record, record, record, "[]").collect()
    with pytest.raises(Exception, match="page 2 failed"):
        read(record).collect()
    none = spark.createDataFrame([], ", ".join(f"{c} string" for c in RECORD_FIELDS))
    assert [tuple(r) for r in json_pages(none).collect()] == [(1, 0, None, None, "[]")]
