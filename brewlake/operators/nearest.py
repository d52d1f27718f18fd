"""The nearest neighbours of every point on a sphere, without comparing all pairs.

Points are laid into a cube of cells whose edges halve from level to level, so
neither the poles nor the 180th meridian need care.  First, all positions are put
in the order of a curve that leaves no cell before it has passed all points in it.
The positions next to one on the curve give a distance within which all its
neighbours lie.  Then it searches the cells that this distance can reach, and no
nearer point is possible.

This distance is no longer than the smallest cell with enough positions.  So few
positions search a cell that is much fuller than what is around them, and the work
grows with the points, also where a city holds a third of them or a lonely point is
far from all others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.sources.tables import stored

EARTH_RADIUS_M = 6_371_000
# Cells of level n have edges of 4 / 2**n earth radii: all of the earth down to 49 m.
LEVELS = 19
PLACE = ["longitude", "latitude"]
AXES = ["x", "y", "z"]


def _step(along: Column, level: Column) -> Column:
    """The number of the cell along one axis."""
    return F.floor((along + 1) * F.pow(F.lit(2.0), level - 2))


def _cell(level: Column, steps: list[Column]) -> Column:
    """Level and steps in one number; a search can begin one step before the first cell."""
    cell = level.cast("long")
    for step in steps:
        cell = cell * 2**LEVELS + step + 1
    return cell


def _on_curve() -> Column:
    """Place on the curve: which eighth of its cell a point is in, from level to level."""

    def eighth(level: Column) -> Column:
        return sum(_step(F.col(a), level) % 2 * 2**i for i, a in enumerate(AXES))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(0).cast("long"), lambda curve, level: curve * 8 + eighth(level))


def _metres(others: list[Column]) -> Column:
    """Distance in whole metres between a point and another one."""
    half_chord = F.sqrt(sum((F.col(a) - other) ** 2 for a, other in zip(AXES, others))) / 2
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0)))).cast("long")


def _with_reach(places: DataFrame, k: int) -> DataFrame:
    """Places with ``reach``, metres within which there are ``k`` others, from the next ones on the curve."""
    # Each stretch of the curve is searched alone; at its ends this only makes the reach longer.
    stretches = places.withColumn("curve", _on_curve()).repartitionByRange("curve").withColumn("stretch", F.spark_partition_id())
    along = Window.partitionBy("stretch").orderBy("curve", *PLACE)
    beside = [[move(a, n).over(along) for a in AXES] for n in range(1, k + 1) for move in (F.lag, F.lead)]
    metres = F.array_sort(F.array(*map(_metres, beside)))  # nulls last
    everywhere = math.ceil(math.pi * EARTH_RADIUS_M)
    return stretches.select(*PLACE, *AXES, F.coalesce(metres[k - 1], F.lit(everywhere)).alias("reach"))


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """(id, rank, neighbour_id, distance_m) of the ``k`` nearest other ids of each id.

    ``points`` has one row per id with longitude and latitude in degrees.  The
    distance is along a great circle, in whole metres, and ties go to the lesser
    id.  With fewer than ``k`` others, all of them are given.
    """
    most = k + 1  # an id finds itself too
    longitude = F.when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude"))
    placed = stored(points.select("id", longitude.alias("longitude"), "latitude"), "points")
    # Of many ids at one place only the first few can be anyone's neighbours.
    first = Window.partitionBy(*PLACE).orderBy("id")
    few = placed.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most) \
        .groupBy(*PLACE).agg(F.collect_list("id").alias("ids"))
    east, north = F.radians("longitude"), F.radians("latitude")
    places = stored(few.select(*PLACE, "ids", (F.cos(north) * F.cos(east)).alias("x"), (F.cos(north) * F.sin(east)).alias("y"),
                               F.sin(north).alias("z")), "places")

    # A metre more, as distances are rounded.  Cells twice as wide as the reach: it touches two along each axis at most.
    chord = 2 * F.sin(F.least((F.col("reach") + 1) / EARTH_RADIUS_M, F.lit(math.pi)) / 2)
    level = F.least(F.floor(F.log2(4 / (2 * F.col("chord")))), F.lit(LEVELS)).cast("int")
    searches = stored(_with_reach(places.drop("ids"), k).withColumn("chord", chord).withColumn("level", level), "searches")
    around = searches
    for a in AXES:
        first_step, last_step = (_step(F.col(a) + side * F.col("chord"), F.col("level")) for side in (-1, 1))
        around = around.withColumn(f"step_{a}", F.explode(F.sequence(first_step, last_step)))
    around = around.select(*PLACE, *AXES, "reach", _cell(F.col("level"), [F.col(f"step_{a}") for a in AXES]).alias("cell"))

    levels = [row[0] for row in searches.select("level").distinct().collect()] or [0]  # at most LEVELS + 1
    members = places.withColumn("level", F.explode(F.array(*map(F.lit, levels)))).select(
        _cell(F.col("level"), [_step(F.col(a), F.col("level")) for a in AXES]).alias("cell"),
        *[F.col(a).alias(f"other_{a}") for a in AXES], "ids")
    found = around.join(members, "cell").withColumn("distance_m", _metres([F.col(f"other_{a}") for a in AXES])) \
        .where(F.col("distance_m") <= F.col("reach")).select(*PLACE, "distance_m", F.explode("ids").alias("neighbour_id"))
    nearest_first = Window.partitionBy(*PLACE).orderBy("distance_m", "neighbour_id")
    lists = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= most).groupBy(*PLACE).agg(
        F.array_sort(F.collect_list(F.struct("distance_m", "neighbour_id"))).alias("found"))

    others = F.slice(F.filter("found", lambda n: n["neighbour_id"] != F.col("id")), 1, k)
    return placed.join(lists, PLACE).select("id", F.posexplode(others).alias("rank", "n")).select(
        "id", (F.col("rank") + 1).alias("rank"), "n.neighbour_id", "n.distance_m")
