"""The directory stored by position, so that a map view reads a small share of it.

Rows are ordered along a Z-shaped curve through longitude and latitude, which
keeps near places near each other, and cut into files.  A small index has each
file's bounds; a view opens only the files that its own bounds meet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.plans.places import positioned
from brewlake.session import fresh_dir
from brewlake.sources.tables import latest_snapshot, stored

PLACE = ["longitude", "latitude"]
# A cell of the curve is a 65,536th of the longitudes wide, 0.6 km at most.
BITS = 16
ROWS_PER_FILE = 50_000
REACH = 2.0  # degrees from the centre of the window to its edges


@dataclass(frozen=True)
class View:
    """``rows`` inside the view, and the share of all stored rows in the files it read."""

    rows: DataFrame
    share_read: float


def _spread(cell: Column) -> Column:
    """The bits of a 16-bit number with a zero between each two."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        cell = cell.bitwiseOR(F.shiftleft(cell, shift)).bitwiseAND(F.lit(mask))
    return cell


def curve_position(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """The place's number along the curve."""
    def cell(value: Column, span: int) -> Column:
        return F.least(F.floor((value / span + 0.5) * (1 << BITS)), F.lit((1 << BITS) - 1)).cast("long")

    return _spread(cell(F.col(longitude), 360)).bitwiseOR(F.shiftleft(_spread(cell(F.col(latitude), 180)), 1))


def _meets(west: float, east: float, low: str = "longitude", high: str = "longitude") -> Column:
    """Ranges [low, high] that meet the longitudes from ``west`` to ``east``, across the 180th meridian too."""
    if east - west >= 360:
        return F.lit(True)
    # The view once more a turn to either side: 180 and -180 are one longitude.
    turns = [(F.col(high) >= west + turn) & (F.col(low) <= east + turn) for turn in (-360, 0, 360)]
    return turns[0] | turns[1] | turns[2]


class MapStore:
    """One stored directory with its index, under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.rows_path, self.index_path = spark, f"{root}/rows", f"{root}/index"

    def write(self, rows: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Store ``rows``, which have longitude and latitude in degrees, once for any view."""
        landed = stored(rows.withColumn("curve", curve_position()), "map-rows")
        files = max(1, -(-landed.count() // rows_per_file))
        # All columns break ties, so that one crowded place can fill several files.
        order = ["curve", *[c for c in rows.columns if c not in PLACE]]
        landed.repartitionByRange(files, *order).sortWithinPartitions("curve").drop("curve") \
            .write.mode("overwrite").option("maxRecordsPerFile", 2 * rows_per_file).parquet(self.rows_path)
        bounds = [f(c).alias(f"{name}_{c}") for c in PLACE for name, f in (("min", F.min), ("max", F.max))]
        self.spark.read.schema(rows.schema).parquet(self.rows_path).groupBy(F.col("_metadata.file_path").alias("file")) \
            .agg(F.count(F.lit(1)).alias("rows"), *bounds).coalesce(1).write.mode("overwrite").parquet(self.index_path)

    def view(self, west: float, south: float, east: float, north: float) -> View:
        """Rows inside the bounds, edges included.

        A view across the 180th meridian has ``west`` below -180 or ``east`` above
        180.  Only the names of the files that it meets reach the driver.
        """
        index = self.spark.read.parquet(self.index_path)
        meets = _meets(west, east, "min_longitude", "max_longitude") & (F.col("max_latitude") >= south) & (F.col("min_latitude") <= north)
        total = index.agg(F.sum("rows")).first()[0] or 0
        files = index.where(meets).select("file", "rows").collect()
        every = self.spark.read.parquet(self.rows_path)
        rows = self.spark.read.schema(every.schema).parquet(*[f.file for f in files]) if files else every.limit(0)
        inside = _meets(west, east) & F.col("latitude").between(south, north)
        return View(rows.where(inside), sum(f.rows for f in files) / total if total else 0.0)


def map_window(spark: SparkSession, folder: str) -> DataFrame:
    """Breweries up to two degrees around the one with the least id, from the stored map.

    The share of the map that the view read is stored beside it, as ``views``.
    """
    rows = positioned(latest_snapshot(spark, folder)).select("id", "name", "brewery_type", *PLACE)
    root = fresh_dir(spark, "map_window")
    store = MapStore(spark, root)
    store.write(rows)
    first = rows.agg(F.min(F.struct("id", *PLACE)).alias("r")).first().r
    if first is None:
        return rows
    bounds = (first.longitude - REACH, first.latitude - REACH, first.longitude + REACH, first.latitude + REACH)
    view = store.view(*bounds)
    spark.createDataFrame([(*bounds, view.share_read)], "west double, south double, east double, north double, share_read double") \
        .write.parquet(f"{root}/views")
    return view.rows
