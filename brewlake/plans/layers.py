"""Silver and gold builds for one date, and the store that holds the layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brewlake.operators.aggregates import count_by_type_location
from brewlake.operators.quality import check_ids
from brewlake.operators.transforms import cluster_by_location, silver_rows
from brewlake.schemas import GOLD, LOCATION_KEYS, SILVER
from brewlake.sources.layers import read_date, write_date


@dataclass(frozen=True)
class LayerStore:
    """Roots of the three layers.  Any Hadoop URI works (file:, hdfs:, s3a:)."""

    bronze: str
    silver: str
    gold: str
    date_col: str = "snapshot_date"
    # Task log of the refresh, in the layout the run reports read.
    runs: str | None = None

    @classmethod
    def under(cls, root: str, date_col: str = "snapshot_date") -> "LayerStore":
        root = root.rstrip("/")
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", date_col,
                   f"{root}/layer_runs.parquet")


def build_silver(spark: SparkSession, bronze_rows: DataFrame, store: LayerStore, day,
                 require_address_2: bool = True, gate: bool = True,
                 dedup: bool | None = None) -> DataFrame:
    """Gate, reshape and store one date of silver; return it as read back.

    The id gate runs before any write and raises on failure.  Once it has
    passed, ids are unique and non-null, so every row is distinct and the
    full-row deduplication would be a no-op shuffle; it is skipped.  Without
    the gate the deduplication runs, unless ``dedup=False`` says the caller
    has already gated these rows.
    """
    if gate:
        check_ids(bronze_rows)
    if dedup is None:
        dedup = not gate
    rows = silver_rows(bronze_rows, require_address_2=require_address_2, dedup=dedup)
    write_date(cluster_by_location(rows), store.silver, day, store.date_col,
               partition_by=LOCATION_KEYS)
    return read_silver(spark, store, day)


def read_silver(spark: SparkSession, store: LayerStore, day) -> DataFrame:
    """One date of silver in its published column order."""
    return read_date(spark, store.silver, day, SILVER, store.date_col,
                     partition_cols=LOCATION_KEYS)


def build_gold(spark: SparkSession, silver: DataFrame, store: LayerStore, day,
               gate: bool = True) -> DataFrame:
    """Gate the silver read, count per type and location, store and read back."""
    if gate:
        check_ids(silver)
    write_date(count_by_type_location(silver), store.gold, day, store.date_col)
    return read_gold(spark, store, day)


def read_gold(spark: SparkSession, store: LayerStore, day) -> DataFrame:
    return read_date(spark, store.gold, day, GOLD, store.date_col)


def stored_view(silver: DataFrame) -> DataFrame:
    """Silver rows as they read back from the location folders.

    A location value of '' is stored as the default partition and reads
    back as null; nothing else changes.  Jobs that only need the rows, not
    the stored table, use this instead of a write and a read.
    """
    from brewlake.functions.values import blank_to_null

    return silver.withColumn("country", blank_to_null("country")) \
        .withColumn("region", blank_to_null("region"))


def silver_and_gold(spark: SparkSession, bronze_rows: DataFrame, store: LayerStore, day,
                    require_address_2: bool = True) -> DataFrame:
    """Silver then gold for one date; a failed gate stops before gold."""
    silver = build_silver(spark, bronze_rows, store, day, require_address_2)
    return build_gold(spark, silver, store, day)
