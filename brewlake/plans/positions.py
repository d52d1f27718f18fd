"""A usable map position for every brewery of the latest snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.values import coalesce_first, to_coordinate
from brewlake.operators.medians import exact_medians
from brewlake.operators.nearest import EARTH_RADIUS_M
from brewlake.sources import tables

# A position farther than this from the centre of its region is a stray one.
REACH_M = 1_000_000
# Bins of the centre search, in degrees: about a kilometre.
BIN_DEGREES = 0.01


def _valid(longitude: Column, latitude: Column) -> Column:
    return F.coalesce(longitude.between(-180, 180) & latitude.between(-90, 90), F.lit(False))


def _metres(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Great-circle distance between two (longitude, latitude) in degrees."""
    (lon_a, lat_a), (lon_b, lat_b) = (tuple(map(F.radians, p)) for p in (a, b))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def repaired_positions(rows: DataFrame) -> DataFrame:
    """The rows as landed, with a ``position`` (longitude, latitude, source).

    The source is given, swapped (right once longitude and latitude are
    exchanged), centre (the median position of the row's country and region) or
    none.  A given or swapped position lies within reach of the centre.
    """
    lon, lat = to_coordinate("longitude"), to_coordinate("latitude")
    place = F.struct("country", coalesce_first("state_province", "state").alias("region"))
    axes = F.array(F.struct(F.lit("longitude").alias("axis"), lon.alias("value")),
                   F.struct(F.lit("latitude").alias("axis"), lat.alias("value")))
    values = rows.where(_valid(lon, lat)).select(place.alias("place"), F.inline(axes))
    medians = exact_medians(values, ["place", "axis"], BIN_DEGREES)
    centre = F.struct(*[F.max(F.when(F.col("axis") == a, F.col("median"))).alias(a) for a in ("longitude", "latitude")])
    centres = tables.stored(medians.groupBy("place").agg(centre.alias("centre")), "centres")

    middle = (F.col("centre.longitude"), F.col("centre.latitude"))

    def near(longitude, latitude):
        return _valid(longitude, latitude) & (_metres((longitude, latitude), middle) <= REACH_M)

    def position(longitude, latitude, source):
        return F.struct(longitude.cast("double").alias("longitude"), latitude.cast("double").alias("latitude"), F.lit(source).alias("source"))

    chosen = (F.when(near(lon, lat), position(lon, lat, "given")).when(near(lat, lon), position(lat, lon, "swapped"))
              .when(F.col("centre").isNotNull(), position(*middle, "centre"))
              .otherwise(position(F.lit(None), F.lit(None), "none")))
    return rows.withColumn("place", place).join(centres, "place", "left") \
        .withColumn("position", chosen).select(*rows.columns, "position")


def repair_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Position and its source of every row with an id in the latest snapshot."""
    rows = tables.latest_snapshot(spark, folder).where(F.col("id").isNotNull())
    return repaired_positions(rows).select("id", "position.*")
