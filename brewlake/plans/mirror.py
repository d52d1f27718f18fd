"""A mirror of the directory as JSON pages, one file per page, like the API's own."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.schemas import RECORD_FIELDS
from brewlake.session import fresh_dir
from brewlake.sources.api import PER_PAGE
from brewlake.sources.tables import latest_snapshot, stored

PAGE = "page bigint, records bigint, first_id string, last_id string, body string"


def json_pages(rows: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """(page, records, first_id, last_id, body) of all rows by id, null first, with an empty last page."""
    record = F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
    landed = stored(rows.select("id", record.alias("record")), "mirror-records")
    # Equal ids get an order of their own, so that a range of the sort can end among them.
    ordered = landed.withColumn("row", F.monotonically_increasing_id()).orderBy(F.col("id").asc_nulls_first(), "row") \
        .select("id", "record", F.monotonically_increasing_id().alias("at"))
    ordered = stored(ordered, "mirror-order")
    # ``at`` holds the task in its upper bits and the place within it in the lower 33: only the sizes of tasks are collected.
    task, place = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    before, offsets = 0, []
    for number, size in ordered.groupBy(task.alias("task")).count().orderBy("task").collect():
        offsets.append((number, before))
        before += size
    start = F.broadcast(rows.sparkSession.createDataFrame(offsets, "task bigint, start bigint"))
    numbered = ordered.withColumn("task", task).join(start, "task").select("id", "record", (F.col("start") + place).alias("n"))
    pages = numbered.groupBy((F.floor(F.col("n") / per_page) + 1).alias("page")) \
        .agg(F.array_sort(F.collect_list(F.struct("n", "id", "record"))).alias("r"))
    body = F.concat(F.lit("["), F.array_join(F.col("r.record"), ","), F.lit("]"))
    full = pages.select("page", F.size("r").cast("long").alias("records"), F.element_at("r", 1)["id"].alias("first_id"),
                        F.element_at("r", -1)["id"].alias("last_id"), body.alias("body"))
    end = rows.sparkSession.createDataFrame([(-(-before // per_page) + 1, 0, None, None, "[]")], PAGE)
    return full.unionByName(end)


def write_page_files(pages: DataFrame, root: str) -> str:
    """Write ``<root>/<page>.json`` from the executors and return the URL template of the mirror.

    ``root`` is a URI that pyarrow can write to (file, hdfs, s3, gs).  A task that
    runs again writes the same files again.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            store, path = fs.FileSystem.from_uri(root)
            store.create_dir(path, recursive=True)
            for page, body in zip(b.column("page").to_pylist(), b.column("body").to_pylist()):
                with store.open_output_stream(f"{path}/{page}.json") as out:
                    out.write(body.encode())
            yield b.select(["page"])

    pages.select("page", "body").mapInArrow(write, "page bigint").write.format("noop").mode("overwrite").save()
    return root.rstrip("/") + "/{page}.json"


def mirror_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot as pages of 200 records, each also stored as a file of its number."""
    pages = stored(json_pages(latest_snapshot(spark, folder)), "mirror-pages")
    root = fresh_dir(spark, "mirror_api_pages")
    write_page_files(pages, root if "://" in root else f"file://{root}")
    return pages
