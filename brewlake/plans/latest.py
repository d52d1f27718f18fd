"""Jobs over the latest bronze snapshot: silver, gold, the SQL view and the
reports that read the latest silver.

Each job finds R, the greatest snapshot date, and gates R's bronze rows.
The layer builds write the silver (and gold) of R under a fresh warehouse
folder and return what they wrote, read back; the reports derive the same
silver rows without storing them.  A failed gate makes the job return no
rows (and write nothing), which is how a report over an unpublishable day
reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.operators.quality import IdGateError, check_ids
from brewlake.operators.transforms import silver_rows
from brewlake.plans.layers import LayerStore, build_gold, build_silver, stored_view
from brewlake.schemas import DOCUMENTED_TYPES, GOLD, GOLD_KEYS, SILVER
from brewlake.session import fresh_dir
from brewlake.sources import tables
from brewlake.sources.layers import empty


def _latest_rows(spark: SparkSession, folder: str):
    bronze = tables.bronze(spark, folder)
    day = tables.latest_date(bronze)
    return bronze, day


def latest_silver(spark: SparkSession, folder: str, require_address_2: bool,
                  name: str, latest=None) -> DataFrame | None:
    """Silver of the latest snapshot, or None when its gate fails."""
    bronze, day = latest or _latest_rows(spark, folder)
    if day is None:
        return None
    store = LayerStore.under(fresh_dir(spark, name))
    try:
        return build_silver(spark, tables.on_date(bronze, day), store, day,
                            require_address_2)
    except IdGateError:
        return None


def latest_silver_rows(spark: SparkSession, folder: str,
                       require_address_2: bool) -> DataFrame | None:
    """The latest silver's rows without storing them, or None when the gate fails.

    For reports over silver: the gate runs as for the stored build and the
    rows equal the stored table as read back.
    """
    bronze, day = _latest_rows(spark, folder)
    if day is None:
        return None
    rows = tables.on_date(bronze, day)
    try:
        check_ids(rows)
    except IdGateError:
        return None
    return stored_view(silver_rows(rows, require_address_2=require_address_2, dedup=False))


def latest_gold(spark: SparkSession, folder: str, require_address_2: bool,
                name: str) -> DataFrame | None:
    bronze, day = _latest_rows(spark, folder)
    if day is None:
        return None
    store = LayerStore.under(fresh_dir(spark, name))
    try:
        silver = build_silver(spark, tables.on_date(bronze, day), store, day,
                              require_address_2)
        return build_gold(spark, silver, store, day)
    except IdGateError:
        return None


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of the latest snapshot, address_2 filter on."""
    out = latest_silver(spark, folder, True, "silver_build")
    return out if out is not None else empty(spark, SILVER)


def silver_build_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of the latest snapshot with the address_2 filter off."""
    out = latest_silver(spark, folder, False, "silver_build_all_rows")
    return out if out is not None else empty(spark, SILVER)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Gold counts per type and location of the latest silver."""
    out = latest_gold(spark, folder, True, "gold_build")
    return out if out is not None else empty(spark, GOLD)


def gold_build_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Gold counts of the latest silver built without the address_2 filter."""
    out = latest_gold(spark, folder, False, "gold_build_all_rows")
    return out if out is not None else empty(spark, GOLD)


# Gold as a SQL view over the registered silver table.
GOLD_VIEW_SQL = """
SELECT brewery_type, country, region, count(id) AS brewery_count
FROM silver
GROUP BY brewery_type, country, region
"""


def sql_gold_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register bronze and silver of the latest date as tables; gold is a view.

    The names are ``bronze``, ``silver`` and ``gold``.  Nothing is registered
    when the gate fails.
    """
    bronze, day = _latest_rows(spark, folder)
    silver = latest_silver(spark, folder, True, "sql_gold_view", latest=(bronze, day))
    if silver is None:
        return empty(spark, GOLD)
    tables.on_date(bronze, day).createOrReplaceTempView("bronze")
    silver.createOrReplaceTempView("silver")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW gold AS {GOLD_VIEW_SQL}")
    return spark.table("gold")


def _all_rows_silver(spark, folder, name):
    return latest_silver_rows(spark, folder, False)


def location_partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, share and size rank of each country/region folder of the latest silver."""
    schema = T.StructType([
        T.StructField("country", T.StringType()), T.StructField("region", T.StringType()),
        T.StructField("rows", T.LongType()), T.StructField("share", T.DoubleType()),
        T.StructField("size_rank", T.IntegerType()),
    ])
    silver = latest_silver_rows(spark, folder, True)
    if silver is None:
        return empty(spark, schema)
    sizes = silver.groupBy("country", "region").agg(F.count(F.lit(1)).alias("rows"))
    return rank_sizes(sizes)


def rank_sizes(sizes: DataFrame) -> DataFrame:
    """(country, region, rows) with each location's share of all rows and its rank by size."""
    # Many locations share a size.  n rows have fewer than sqrt(2n) distinct sizes, so
    # these fit in one task and in a broadcast however many locations there are.
    larger = Window.orderBy(F.col("rows").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.groupBy("rows").agg(F.count(F.lit(1)).alias("locations")).select(
        "rows", F.sum(F.col("rows") * F.col("locations")).over(Window.partitionBy()).alias("total"),
        (F.coalesce(F.sum("locations").over(larger), F.lit(0)) + 1).cast("int").alias("size_rank"))
    return sizes.join(F.broadcast(ranks), "rows").select(
        "country", "region", "rows", (F.col("rows") / F.col("total")).alias("share"), "size_rank")


def gold_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Gold with subtotals per location, per country and a grand total."""
    schema = T.StructType([T.StructField("level", T.StringType())] + GOLD.fields)
    silver = latest_silver_rows(spark, folder, True)
    if silver is None:
        return empty(spark, schema)
    # GROUPING SETS keeps null group values apart from subtotal markers:
    # grouping_id tells the level, not the nulls.
    rolled = silver.rollup("country", "region", "brewery_type").agg(
        F.count("id").alias("brewery_count"),
        F.grouping_id("country", "region", "brewery_type").alias("gid"),
    )
    level = (F.when(F.col("gid") == 0, "type_location").when(F.col("gid") == 1, "location")
             .otherwise("country"))
    found = rolled.where(F.col("gid") != 7).select(level.alias("level"), *GOLD_KEYS, "brewery_count")
    # Counted apart, so an empty silver has its total of zero too.
    nothing = [F.lit(None).cast("string").alias(c) for c in GOLD_KEYS]
    total = silver.agg(F.count("id").alias("brewery_count")).select(F.lit("total").alias("level"), *nothing, "brewery_count")
    return found.unionByName(total)


def breweries_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Breweries per country of the latest snapshot, with or without address complement."""
    schema = "country string, breweries bigint"
    silver = _all_rows_silver(spark, folder, "breweries_per_country")
    if silver is None:
        return spark.createDataFrame([], schema)
    return silver.groupBy("country").agg(F.count("id").alias("breweries"))


def type_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each brewery type within each country of the latest snapshot."""
    schema = "country string, brewery_type string, breweries bigint, share double"
    silver = _all_rows_silver(spark, folder, "type_share_by_country")
    if silver is None:
        return spark.createDataFrame([], schema)
    counts = silver.groupBy("country", "brewery_type").agg(F.count(F.lit(1)).alias("breweries"))
    per_country = Window.partitionBy("country")
    return counts.select("country", "brewery_type", "breweries",
                         (F.col("breweries") / F.sum("breweries").over(per_country)).alias("share"))


def top_regions_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The three regions with most breweries in each country of the latest snapshot."""
    schema = "country string, rank int, region string, breweries bigint"
    silver = _all_rows_silver(spark, folder, "top_regions_per_country")
    if silver is None:
        return spark.createDataFrame([], schema)
    counts = silver.groupBy("country", "region").agg(F.count(F.lit(1)).alias("breweries"))
    order = Window.partitionBy("country").orderBy(F.col("breweries").desc(),
                                                  F.col("region").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= 3).select("country", "rank", "region", "breweries")


def city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Breweries per country, region and city of the latest snapshot."""
    schema = "country string, region string, city string, breweries bigint"
    silver = _all_rows_silver(spark, folder, "city_counts")
    if silver is None:
        return spark.createDataFrame([], schema)
    return silver.groupBy("country", "region", "city").agg(F.count(F.lit(1)).alias("breweries"))


def coordinate_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Breweries per one-degree cell of the latest snapshot, for a density map."""
    schema = "cell_lat int, cell_lon int, breweries bigint"
    silver = _all_rows_silver(spark, folder, "coordinate_grid_counts")
    if silver is None:
        return spark.createDataFrame([], schema)
    lat, lon = F.col("latitude"), F.col("longitude")
    placed = silver.where(lat.between(-90, 90) & lon.between(-180, 180))
    return (placed.groupBy(F.floor(lat).cast("int").alias("cell_lat"),
                           F.floor(lon).cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("breweries")))


def gold_pivot_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """One row per location with a count column per documented type."""
    cols = ", ".join(f"{t} bigint" for t in DOCUMENTED_TYPES)
    schema = f"country string, region string, {cols}, other_types bigint, total bigint"
    silver = _all_rows_silver(spark, folder, "gold_pivot_by_type")
    if silver is None:
        return spark.createDataFrame([], schema)
    bt = F.col("brewery_type")
    # Conditional counts in one aggregate: the pivot values are fixed, so no
    # extra pass is needed to discover them.
    counts = [F.count_if(bt == t).alias(t) for t in DOCUMENTED_TYPES]
    other = F.count_if(bt.isNull() | ~bt.isin(*DOCUMENTED_TYPES)).alias("other_types")
    return silver.groupBy("country", "region").agg(*counts, other,
                                                   F.count(F.lit(1)).alias("total"))


def contact_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, breweries with a phone, a website and coordinates."""
    schema = ("country string, breweries bigint, with_phone bigint, with_website bigint, "
              "with_coordinates bigint")
    silver = _all_rows_silver(spark, folder, "contact_completeness")
    if silver is None:
        return spark.createDataFrame([], schema)
    def present(c):
        return F.col(c).isNotNull() & (F.col(c) != "")

    return silver.groupBy("country").agg(
        F.count(F.lit(1)).alias("breweries"),
        F.count_if(present("phone")).alias("with_phone"),
        F.count_if(present("website_url")).alias("with_website"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .alias("with_coordinates"),
    )
