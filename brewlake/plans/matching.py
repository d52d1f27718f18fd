"""Record linkage over the latest snapshot: shared contacts, similar names and outside lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.values import phone_key, web_key
from brewlake.operators.graph import components
from brewlake.operators.linkage import link_records
from brewlake.session import shared_dir
from brewlake.sources import tables

DATE = "snapshot_date"


def _latest_keyed(spark: SparkSession, folder: str) -> DataFrame:
    bronze = tables.bronze(spark, folder)
    day = tables.latest_date(bronze)
    return bronze.where((F.col(DATE) == F.lit(day)) & F.col("id").isNotNull())


def contact_keys(rows: DataFrame) -> DataFrame:
    """(id, key) for every phone key and web key of the rows; the two kinds of
    key are kept apart by a prefix."""
    phones = rows.select("id", F.concat(F.lit("p:"), phone_key("phone")).alias("key"))
    webs = rows.select("id", F.concat(F.lit("w:"), web_key("website_url")).alias("key"))
    return phones.unionByName(webs).where(F.col("key").isNotNull())


def duplicate_brewery_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Breweries of the latest snapshot linked by a shared phone or website,
    transitively; one row per id in a cluster of two or more."""
    shared_dir(spark)
    labels = components(contact_keys(_latest_keyed(spark, folder)), node="id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sizes, "component").where(F.col("cluster_size") >= 2)
    return out.select("id", F.col("component").alias("cluster_id"), "cluster_size")


def near_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of breweries in the same country and city with nearly the same name.

    Similarity is the Jaccard index of the names' token sets; every pair at
    0.8 or above is returned with its exact similarity.
    """
    from brewlake.functions.tokens import name_tokens
    from brewlake.operators.similarity import similar_pairs

    rows = _latest_keyed(spark, folder).where(
        F.col("name").isNotNull() & F.col("country").isNotNull() & F.col("city").isNotNull())
    names = rows.select("id", "country", "city", "name").distinct() \
        .withColumn("tokens", name_tokens("name"))
    return similar_pairs(names, ["country", "city"])


def match_list(records: DataFrame, directory: DataFrame, key: str) -> DataFrame:
    """(key, matched_id) for every record of an outside list without directory ids.

    ``records`` has name, address, city and postal_code, in any spelling, and a
    unique ``key``; ``directory`` has bronze rows of one date.  ``matched_id`` is
    null where no brewery, or no single one, is clearly meant.
    """
    entries = directory.withColumn("address", F.coalesce("address_1", "street"))
    found = link_records(records, entries, ["name", "address", "city", "postal_code"], key)
    return records.select(key).join(found.withColumnRenamed("id", "matched_id"), key, "left")
