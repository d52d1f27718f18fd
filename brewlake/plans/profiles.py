"""Profiling and quality reports over the landed bronze snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions.values import is_numeric_text, postal_shape, trim_space
from brewlake.operators.aggregates import key_counts_and_repeats
from brewlake.operators.quality import key_report
from brewlake.schemas import BRONZE_TEXT_COLUMNS
from brewlake.session import fresh_dir
from brewlake.sources import tables

DATE = "snapshot_date"


def id_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The id gate's key report for every snapshot date, in one scan."""
    return key_report(tables.bronze(spark, folder), by=[DATE])


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the full-row deduplication removes, per snapshot date.

    Identical rows share their (date, id), so only rows of a repeated key
    are grouped by every column; the rest are counted from the key counts.
    """
    bronze = tables.bronze(spark, folder)
    counts, _, many = key_counts_and_repeats(bronze, [DATE, "id"])
    totals = counts.groupBy(DATE).agg(F.sum("n").cast("long").alias("total_rows"))
    per_row = many.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("n"))
    removed = per_row.groupBy(DATE).agg(F.sum(F.col("n") - 1).alias("removed"))
    out = totals.join(removed, DATE, "left").withColumn(
        "removed_rows", F.coalesce(F.col("removed"), F.lit(0)).cast("long"))
    return out.select(DATE, "total_rows",
                      (F.col("total_rows") - F.col("removed_rows")).alias("distinct_rows"),
                      "removed_rows")


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null id that occurs more than once on a date, with its row and
    distinct-content counts.

    Only the rows of repeated ids are grouped by every column; an id
    repeated a great many times is collapsed by the map-side step of that
    aggregate, never gathered whole on one task.
    """
    bronze = tables.bronze(spark, folder).where(F.col("id").isNotNull())
    _, _, many = key_counts_and_repeats(bronze, [DATE, "id"])
    per_content = many.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_content.groupBy(DATE, "id").agg(F.sum("n").cast("long").alias("rows"),
                                               F.count(F.lit(1)).alias("distinct_rows"))


def tag_key_rule(bronze: DataFrame) -> DataFrame:
    """Add ``reason``: 'null_id', 'repeated_id' or null for rows that keep the rule.

    Repeated ids are found by an aggregate per (date, id), whose map-side
    step collapses even a group of copies holding a large share of the rows.
    Only the repeated ids are joined back; they are normally few, so that
    side is broadcast when its size allows and the rows are not shuffled.
    """
    repeated = (bronze.where(F.col("id").isNotNull()).groupBy(DATE, "id")
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(DATE, "id", F.lit("repeated_id").alias("_repeated")))
    tagged = bronze.join(tables.stored(repeated, "repeated-ids"), [DATE, "id"], "left")
    reason = F.when(F.col("id").isNull(), "null_id").otherwise(F.col("_repeated"))
    return tagged.withColumn("reason", reason).drop("_repeated").select(*bronze.columns, "reason")


def bronze_quarantine_split(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows that break the key rule instead of failing their date.

    The kept rows are written as the clean bronze per date and the
    quarantined rows with their reason beside them; the quarantined rows are
    returned.
    """
    return split_by_key_rule(tables.bronze(spark, folder), fresh_dir(spark, "bronze_quarantine_split"))[1] \
        .select(DATE, "id", "name", "reason")


def split_by_key_rule(bronze: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) rows, written by one job into a folder each under ``root``."""
    tagged = tag_key_rule(bronze)
    kept = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    tagged.withColumn("table", kept).write.partitionBy("table", DATE).parquet(root)
    both = bronze.sparkSession.read.schema(f"{_ddl(tagged)}, table string").parquet(root)
    clean, quarantined = (both.where(F.col("table") == t).select(*tagged.columns) for t in ("clean", "quarantine"))
    return clean.drop("reason"), quarantined


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


ALIAS_PAIRS = [("region", "state_province", "state"), ("street", "address_1", "street")]


def alias_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each alias column pair agrees, per snapshot date."""
    bronze = tables.bronze(spark, folder)
    parts = []
    for pair, first, second in ALIAS_PAIRS:
        a, b = F.col(first), F.col(second)
        parts += [
            F.count_if(a.isNull() & b.isNull()).alias(f"{pair}_both_null"),
            F.count_if(a.isNotNull() & b.isNull()).alias(f"{pair}_first_only"),
            F.count_if(a.isNull() & b.isNotNull()).alias(f"{pair}_second_only"),
            F.count_if(a == b).alias(f"{pair}_equal"),
            F.count_if(a != b).alias(f"{pair}_differ"),
        ]
    wide = bronze.groupBy(DATE).agg(*parts)
    kinds = ["both_null", "first_only", "second_only", "equal", "differ"]
    stacked = [F.struct(F.lit(p).alias("pair"), *[F.col(f"{p}_{k}").alias(k) for k in kinds])
               for p, _, _ in ALIAS_PAIRS]
    return wide.select(DATE, F.explode(F.array(*stacked)).alias("s")).select(DATE, "s.*")


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null, empty and blank counts of every raw text column per snapshot date."""
    bronze = tables.bronze(spark, folder)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in BRONZE_TEXT_COLUMNS:
        x = F.col(c)
        aggs += [
            F.count_if(x.isNull()).alias(f"{c}__nulls"),
            F.count_if(x == "").alias(f"{c}__empties"),
            F.count_if((x != "") & (trim_space(x) == "")).alias(f"{c}__blanks"),
        ]
    wide = bronze.groupBy(DATE).agg(*aggs)
    stacked = [F.struct(F.lit(c).alias("column_name"), F.col("rows"),
                        F.col(f"{c}__nulls").alias("nulls"),
                        F.col(f"{c}__empties").alias("empties"),
                        F.col(f"{c}__blanks").alias("blanks"))
               for c in BRONZE_TEXT_COLUMNS]
    return wide.select(DATE, F.explode(F.array(*stacked)).alias("s")).select(DATE, "s.*")


def coordinate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Class of each row's coordinate text per snapshot date."""
    bronze = tables.bronze(spark, folder)
    lon, lat = F.col("longitude"), F.col("latitude")
    lon_d, lat_d = trim_space(lon).try_cast("double"), trim_space(lat).try_cast("double")
    klass = (F.when(lon.isNull() | lat.isNull(), "missing")
             .when(~is_numeric_text(lon) | ~is_numeric_text(lat), "unparsable")
             .when(~lat_d.between(-90, 90) | ~lon_d.between(-180, 180), "out_of_range")
             .otherwise("valid"))
    return bronze.groupBy(DATE, klass.alias("class")).agg(F.count(F.lit(1)).alias("rows"))


def brewery_type_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw brewery_type values and their row counts per snapshot date."""
    return tables.bronze(spark, folder).groupBy(DATE, "brewery_type") \
        .agg(F.count(F.lit(1)).alias("rows"))


def missing_snapshot_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days inside the landed span with no snapshot, with their neighbours."""
    present = tables.bronze(spark, folder).select(DATE).distinct()
    # One row per present date: the table of dates is small even when bronze
    # is not, so the ordered window over it is cheap.
    order = Window.orderBy(DATE)
    pairs = present.select(F.col(DATE).alias("previous_date"),
                           F.lead(DATE).over(order).alias("next_date"))
    gaps = pairs.where(F.datediff("next_date", "previous_date") > 1)
    days = F.sequence(F.date_add("previous_date", 1), F.date_sub("next_date", 1))
    return gaps.select(F.explode(days).alias("missing_date"), "previous_date", "next_date")


def postal_code_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Postal code patterns per country in the latest snapshot."""
    bronze = tables.bronze(spark, folder)
    day = tables.latest_date(bronze)
    rows = bronze.where(F.col(DATE) == F.lit(day))
    return rows.groupBy("country", postal_shape("postal_code").alias("shape")) \
        .agg(F.count(F.lit(1)).alias("rows"))


# log2 of the HLL sketch size.  At 14 the relative standard error is about
# 0.8%, and small groups are counted exactly (the sketch keeps a list of
# coupons until it fills).
SKETCH_LG_K = 14


def approx_distinct_ids_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct breweries ever seen per country, with exact row counts."""
    bronze = tables.bronze(spark, folder)
    return bronze.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", SKETCH_LG_K)).alias("approx_ids"),
    )


def chain_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Names held by at least five distinct ids in the latest snapshot."""
    bronze = tables.bronze(spark, folder)
    day = tables.latest_date(bronze)
    rows = bronze.where((F.col(DATE) == F.lit(day)) & F.col("id").isNotNull()
                        & F.col("name").isNotNull())
    out = rows.groupBy("name").agg(F.count_distinct("id").alias("breweries"),
                                   F.count_distinct("country").alias("countries"))
    return out.where(F.col("breweries") >= 5)

