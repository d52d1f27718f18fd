"""Jobs on where the breweries of the latest snapshot are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.values import to_coordinate
from brewlake.operators.nearest import nearest_neighbours
from brewlake.sources import tables


def positioned(rows: DataFrame) -> DataFrame:
    """Rows with an id and a usable position, which is turned into doubles."""
    placed = rows.where(F.col("id").isNotNull()).withColumns({c: to_coordinate(c) for c in ("longitude", "latitude")})
    return placed.where(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90))


def nearest_breweries(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every brewery, with their distance in metres.

    An id that the snapshot puts at several positions is left out.
    """
    at = F.struct("longitude", "latitude")
    points = positioned(tables.latest_snapshot(spark, folder)).groupBy("id").agg(F.min(at).alias("at"), F.max(at).alias("last")) \
        .where(F.col("at") == F.col("last")).select("id", "at.*")
    return nearest_neighbours(points, k=5)
