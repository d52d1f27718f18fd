"""History jobs: backfills, snapshot differences, versions and the current directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.values import blank_to_null, to_coordinate
from brewlake.operators.history import (
    DATE, date_pairs, diff_snapshots, history_versions, latest_records,
    merge_history, paired_single_contents, with_next,
)
from brewlake.operators.quality import key_report
from brewlake.operators.transforms import silver_rows
from brewlake.plans.ingest import (
    dated_gold, failed_dates_report, ingested_records, layers_for_dates,
)
from brewlake.plans.layers import LayerStore
from brewlake.schemas import GOLD_KEYS, RECORD_FIELDS, SILVER, with_date
from brewlake.session import fresh_dir
from brewlake.sources import tables
from brewlake.sources.layers import empty, read_dates, stored

ATTRIBUTES = RECORD_FIELDS[1:]


def backfill_gold_history(spark: SparkSession, folder: str) -> DataFrame:
    """Silver and gold for every landed snapshot date whose gate passes.

    Failed dates are skipped and their key reports stored under
    ``failed_dates``; they do not stop the other dates.
    """
    store = LayerStore.under(fresh_dir(spark, "backfill_gold_history"))
    good, bad = layers_for_dates(spark, tables.bronze(spark, folder), store)
    failed_dates_report(spark, bad, DATE).write.mode("overwrite") \
        .parquet(f"{store.gold}_failed_dates")
    return dated_gold(spark, store, good)


def silver_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The silver layer for every landed date whose gate passes, dated."""
    store = LayerStore.under(fresh_dir(spark, "silver_all_dates"))
    good, bad = layers_for_dates(spark, tables.bronze(spark, folder), store, gold=False)
    failed_dates_report(spark, bad, DATE).write.mode("overwrite") \
        .parquet(f"{store.silver}_failed_dates")
    schema = with_date(SILVER)
    if not good:
        return empty(spark, schema)
    return read_dates(spark, store.silver, schema).where(F.col(DATE).isin(*good))


def gold_per_passing_date(bronze: DataFrame) -> DataFrame:
    """Gold counts of every date that passes its gate, in one job.

    The same rules as the stored backfill, with the read-back of '' country
    and region as null applied directly, for reports that only need counts.
    """
    report = key_report(bronze, by=[DATE]).where(F.col("verdict") == "ok").select(DATE)
    passing = bronze.join(tables.stored(report, "passing-dates"), DATE, "left_semi")
    silver = silver_rows(passing, dedup=False, keep=[DATE])
    silver = silver.withColumn("country", blank_to_null("country")) \
        .withColumn("region", blank_to_null("region"))
    return silver.groupBy(DATE, *GOLD_KEYS).agg(F.count("id").alias("brewery_count"))


def gold_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Change in gold counts between consecutive dates whose gold could be built."""
    gold = tables.stored(gold_per_passing_date(tables.bronze(spark, folder)), "gold-by-date")
    pairs = date_pairs(gold)
    now = gold.select(DATE, *GOLD_KEYS, F.col("brewery_count").alias("count_now"),
                      F.lit(0).cast("long").alias("count_before"))
    before = with_next(gold, pairs).select(DATE, *GOLD_KEYS, F.lit(0).cast("long").alias("count_now"),
                                           F.col("brewery_count").alias("count_before"))
    both = now.unionByName(before).groupBy(DATE, *GOLD_KEYS).agg(
        F.sum("count_now").cast("long").alias("count_now"),
        F.sum("count_before").cast("long").alias("count_before"))
    named = pairs.where(F.col("previous_date").isNotNull())
    out = both.join(named, DATE)
    return out.select(DATE, "previous_date", *GOLD_KEYS, "count_now", "count_before",
                      (F.col("count_now") - F.col("count_before")).alias("delta"))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Breweries added, removed or changed between consecutive snapshots."""
    return diff_snapshots(tables.bronze(spark, folder), RECORD_FIELDS)


HISTORY = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("valid_from", T.DateType()),
     T.StructField("valid_to", T.DateType()), T.StructField("is_current", T.BooleanType())]
    + [T.StructField(c, T.StringType()) for c in ATTRIBUTES]
)


def _flatten_history(versions: DataFrame, last_day) -> DataFrame:
    return versions.select(
        "id", "valid_from", "valid_to",
        (F.col("valid_to") == F.lit(last_day)).alias("is_current"),
        *[F.col(f"c.{c}").alias(c) for c in ATTRIBUTES],
    )


def brewery_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """A slowly changing history: one row per version of each brewery.

    The stored history is built in one pass for every date before the
    latest, and the latest snapshot is then merged into it the way a daily
    run would: matching versions are extended, changed ones closed by a new
    version.
    """
    table = tables.bronze(spark, folder)
    last = tables.latest_date(table)
    bronze = table.where(F.col("id").isNotNull())
    if last is None:
        return empty(spark, HISTORY)
    root = fresh_dir(spark, "brewery_history_versions")
    earlier = history_versions(bronze.where(F.col(DATE) < F.lit(last)), RECORD_FIELDS)
    before = stored(earlier, f"{root}/history_before")
    merged = merge_history(before, tables.on_date(bronze, last), last, RECORD_FIELDS)
    return _flatten_history(stored(merged, f"{root}/history"), last)


CURRENT_COLUMNS = ATTRIBUTES + ["updated_at"]
CURRENT_ORDER = ["updated_at", "phone"]


def current_directory(rows: DataFrame, last_day) -> DataFrame:
    """One current row per id from dated rows (or an earlier current table)."""
    latest = latest_records(rows, CURRENT_COLUMNS, CURRENT_ORDER)
    return latest.select("id", "first_seen", "last_seen",
                         (F.col("last_seen") < F.lit(last_day)).alias("is_deleted"),
                         *CURRENT_COLUMNS)


def merge_current(current: DataFrame, snapshot: DataFrame, day) -> DataFrame:
    """Upsert one snapshot into a stored current table.

    The stored rows re-enter the same aggregate as dated rows (first_seen as
    an extra earlier date), so merging is associative and re-merging a date
    changes nothing.
    """
    stored_last = current.select("id", F.col("last_seen").alias(DATE), *CURRENT_COLUMNS)
    stored_first = current.select("id", F.col("first_seen").alias(DATE),
                                  *[F.lit(None).cast("string").alias(c) for c in CURRENT_COLUMNS])
    fresh = snapshot.select("id", F.lit(day).alias(DATE), *CURRENT_COLUMNS)
    return current_directory(stored_last.unionByName(stored_first).unionByName(fresh), day)


def current_directory_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current directory after upserting every snapshot in date order.

    Dates before the latest are folded in one pass into the stored table;
    the latest snapshot is then merged into it.
    """
    table = tables.bronze(spark, folder)
    last = tables.latest_date(table)
    bronze = table.where(F.col("id").isNotNull())
    schema = ("id string, first_seen date, last_seen date, is_deleted boolean, "
              + ", ".join(f"{c} string" for c in CURRENT_COLUMNS))
    if last is None:
        return spark.createDataFrame([], schema)
    root = fresh_dir(spark, "current_directory_upsert")
    before = bronze.where(F.col(DATE) < F.lit(last))
    current = stored(current_directory(before, last), f"{root}/current_before")
    merged = merge_current(current, tables.on_date(bronze, last), last)
    return stored(merged, f"{root}/current")


def brewery_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """First and last appearance of each brewery, days present and gaps."""
    table = tables.bronze(spark, folder)
    bronze = table.where(F.col("id").isNotNull())
    # Gaps count the present dates of the whole table, whatever their ids.
    dates = table.select(DATE).distinct()
    index = tables.stored(dates.select(DATE, F.row_number().over(Window.orderBy(DATE)).alias("ix")), "dates")
    seen = bronze.select("id", DATE).distinct().join(index, DATE)
    out = seen.groupBy("id").agg(
        F.min(DATE).alias("first_seen"), F.max(DATE).alias("last_seen"),
        F.count(F.lit(1)).alias("days_present"),
        (F.max("ix") - F.min("ix") + 1).alias("span"),
    )
    return out.select("id", "first_seen", "last_seen", "days_present",
                      (F.col("span") - F.col("days_present")).cast("long").alias("gaps"))


def churn_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Openings and closures per country between consecutive snapshots."""
    table = tables.bronze(spark, folder)
    bronze = table.where(F.col("id").isNotNull())
    pairs = date_pairs(table)
    seen = bronze.select(DATE, "id", "country").distinct()
    now = seen.withColumn("side", F.lit(1))
    before = with_next(seen, pairs).withColumn("side", F.lit(2))
    tagged = now.unionByName(before)
    id_sides = F.bit_or("side").over(Window.partitionBy(DATE, "id"))
    marked = tagged.withColumn("id_sides", id_sides).where(F.col("id_sides") == F.col("side"))
    per_country = marked.select(DATE, "country", "id", "side").distinct() \
        .groupBy(DATE, "country").agg(
            F.count_if(F.col("side") == 1).alias("opened"),
            F.count_if(F.col("side") == 2).alias("closed"))
    named = pairs.where(F.col("previous_date").isNotNull()).select(DATE)
    return per_country.join(named, DATE, "left_semi") \
        .where((F.col("opened") + F.col("closed")) > 0)


def _full_row_columns(bronze: DataFrame) -> list[str]:
    return [c for c in bronze.columns if c != DATE]


def attribute_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and column, breweries whose attribute changed since the previous snapshot."""
    table = tables.bronze(spark, folder)
    bronze = table.where(F.col("id").isNotNull())
    pairs = paired_single_contents(bronze, _full_row_columns(bronze), ATTRIBUTES, date_pairs(table))
    counts = [F.count_if(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}"))).alias(c)
              for c in ATTRIBUTES]
    wide = pairs.groupBy(DATE).agg(*counts)
    stacked = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("changes")) for c in ATTRIBUTES]
    long = wide.select(DATE, F.explode(F.array(*stacked)).alias("s")).select(DATE, "s.*")
    return long.where(F.col("changes") > 0)


def type_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How breweries move between types over consecutive snapshots."""
    table = tables.bronze(spark, folder)
    bronze = table.where(F.col("id").isNotNull())
    pairs = paired_single_contents(bronze, _full_row_columns(bronze), ["brewery_type"], date_pairs(table))
    moved = pairs.where(~F.col("now.brewery_type").eqNullSafe(F.col("before.brewery_type")))
    return moved.groupBy(F.col("before.brewery_type").alias("from_type"),
                         F.col("now.brewery_type").alias("to_type")) \
        .agg(F.count(F.lit(1)).alias("transitions"))


MERGED_COLUMNS = RECORD_FIELDS[1:]


def directory_merge_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The current directory from bronze, upserted with the newly fetched run dates.

    The stored directory holds the latest record of every id from bronze;
    records of feeds that end well are merged into it by date, newest wins.
    """
    bronze = tables.bronze(spark, folder).where(F.col("id").isNotNull())
    as_bronze = bronze.select(
        "id", F.col(DATE).alias("d"), F.lit("bronze").alias("source"),
        *[to_coordinate(c).alias(c) if c in ("longitude", "latitude") else F.col(c)
          for c in MERGED_COLUMNS])
    root = fresh_dir(spark, "directory_merge_from_pages")
    current = stored(_latest_by_id(as_bronze), f"{root}/current_before")
    fetched = ingested_records(spark, folder).where(F.col("id").isNotNull()).select(
        "id", F.col("run_date").alias("d"), F.lit("pages").alias("source"), *MERGED_COLUMNS)
    previous = current.select("id", F.col("last_seen").alias("d"), "source", *MERGED_COLUMNS)
    return stored(_latest_by_id(previous.unionByName(fetched)), f"{root}/current")


def _latest_by_id(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("d", "source", *MERGED_COLUMNS)).alias("b")
    return rows.groupBy("id").agg(best).select(
        "id", F.col("b.d").alias("last_seen"), F.col("b.source").alias("source"),
        *[F.col(f"b.{c}").alias(c) for c in MERGED_COLUMNS])


