"""One spelling per type, country and region, so that gold counts each place once.

Spellings that differ in case only are one value, shown as most rows write it.
Regions are unified within their country, and a missing region is taken from
most of the other rows of the city.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.tokens import spelling
from brewlake.operators.transforms import dedup_rows
from brewlake.schemas import GOLD_KEYS
from brewlake.session import fresh_dir
from brewlake.sources.tables import latest_snapshot, stored


@dataclass(frozen=True)
class StandardTables:
    """Where one run keeps its results."""

    root: str

    @property
    def spellings(self) -> str:
        """(column_name, country, raw, shown): every raw spelling and what replaces it."""
        return f"{self.root}/spellings"

    @property
    def gold(self) -> str:
        """Brewery counts per unified type, country and region."""
        return f"{self.root}/gold"


def same_value(spelled: str) -> Column:
    """Equal for spellings that differ in case only; '' for a missing value."""
    return F.coalesce(F.lower(spelled), F.lit(""))


def most_frequent(rows: DataFrame, by: list[str], value: str, shown: str) -> DataFrame:
    """(*by, shown): the most frequent ``value`` of each group, the least one of equal count."""
    counts = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*by).agg(F.min(F.struct(-F.col("n"), F.col(value).alias("v"))).alias("best")) \
        .select(*by, F.col("best.v").alias(shown))


def standardise(bronze: DataFrame, out: StandardTables) -> DataFrame:
    """(id, brewery_type, country, region, region_filled) of each distinct row with an id.

    A missing value is null.  ``region_filled`` says that the region came from
    the city.  The spellings and the gold counts are written to ``out``.
    """
    raw_region = F.when(spelling("state_province").isNotNull(), F.col("state_province")).otherwise(F.col("state"))
    rows = dedup_rows(bronze.where(F.col("id").isNotNull())).select(
        "id", F.col("brewery_type").alias("raw_type"), F.col("country").alias("raw_country"), raw_region.alias("raw_region"),
        spelling("brewery_type").alias("type"), spelling("country").alias("land"), spelling(raw_region).alias("part"),
        spelling("city").alias("town"))
    keyed = stored(rows.withColumns({f"{c}_key": same_value(c) for c in ("type", "land", "part", "town")}), "spelled-rows")

    # These mappings are stored, so the planner broadcasts them only when they are small.
    types = stored(most_frequent(keyed.where("type IS NOT NULL"), ["type_key"], "type", "brewery_type"), "types")
    countries = stored(most_frequent(keyed.where("land IS NOT NULL"), ["land_key"], "land", "country"), "countries")
    regions = stored(most_frequent(keyed.where("part IS NOT NULL"), ["land_key", "part_key"], "part", "own_region"), "regions")
    shown = keyed.join(types, "type_key", "left").join(countries, "land_key", "left").join(regions, ["land_key", "part_key"], "left")
    city = ["land_key", "town_key"]
    located = shown.where(F.col("own_region").isNotNull() & F.col("country").isNotNull() & F.col("town").isNotNull())
    by_city = stored(most_frequent(located, city, "own_region", "city_region"), "city-regions")
    filled = F.col("own_region").isNull() & F.col("city_region").isNotNull()
    found = stored(shown.join(by_city, city, "left").select(
        "id", "brewery_type", "country", F.coalesce("own_region", "city_region").alias("region"), filled.alias("region_filled"),
        "raw_type", "raw_country", "raw_region", "own_region"), "standard-rows")

    raw = {"brewery_type": ("raw_type", "brewery_type"), "country": ("raw_country", "country"), "region": ("raw_region", "own_region")}
    every = F.array(*[F.struct(F.lit(column).alias("column_name"), F.when(F.lit(column == "region"), F.col("country")).alias("country"),
                               F.col(was).alias("raw"), F.col(now).alias("shown")) for column, (was, now) in raw.items()])
    found.select(F.inline(every)).where("shown IS NOT NULL").distinct().write.mode("overwrite").parquet(out.spellings)
    found.groupBy(*GOLD_KEYS).agg(F.count(F.lit(1)).alias("brewery_count")).write.mode("overwrite").parquet(out.gold)
    return found.select("id", *GOLD_KEYS, "region_filled")


def standardise_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot with one spelling per type, country and region."""
    return standardise(latest_snapshot(spark, folder), StandardTables(fresh_dir(spark, "standardise_directory")))
