"""Gold kept up to date from each day's changes, with the reason for every change.

The store keeps three small tables by date: which ids a snapshot has and in which
gold group, the ledger of changes since the date before, and gold itself.  A new
date adds to the gold before it what the ledger says, without a recount.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.values import blank_to_null
from brewlake.operators.aggregates import count_by_type_location
from brewlake.operators.history import DATE
from brewlake.operators.quality import key_report
from brewlake.operators.transforms import project_silver
from brewlake.schemas import GOLD, GOLD_KEYS, with_date
from brewlake.session import fresh_dir
from brewlake.sources import tables
from brewlake.sources.layers import empty, read_dates, write_dates

GROUP = T.StructType([T.StructField(c, T.StringType()) for c in GOLD_KEYS])
MARKS = with_date(T.StructType([T.StructField("id", T.StringType()), T.StructField("in_silver", T.BooleanType()), *GROUP.fields]))
LEDGER = with_date(T.StructType([
    T.StructField("previous_date", T.DateType()), *GROUP.fields, T.StructField("cause", T.StringType()),
    T.StructField("added", T.LongType()), T.StructField("removed", T.LongType())]))


def gold_marks(bronze: DataFrame) -> DataFrame:
    """(snapshot_date, id, in_silver, gold keys) of every bronze row."""
    rows = bronze.withColumn("in_silver", F.col("address_2").isNotNull())
    return project_silver(rows, keep=[DATE, "in_silver"]).select(DATE, "id", "in_silver", "brewery_type",
                         blank_to_null("country").alias("country"), blank_to_null("region").alias("region"))


def gold_changes(marks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Ledger rows of every (snapshot_date, previous_date) of ``pairs``.

    An id has one cause: opened, gone, address (it passes the address filter on
    one of the dates only), place or type.  It counts as removed in its group
    on the earlier date and as added in its group on the later one.
    """
    group = F.struct("in_silver", F.struct(*GOLD_KEYS).alias("g"))
    now = marks.join(pairs, DATE).select(DATE, "previous_date", "id", group.alias("now"))
    before = marks.withColumnRenamed(DATE, "previous_date").join(pairs, "previous_date") \
        .select(DATE, "previous_date", "id", group.alias("before"))
    both = now.unionByName(before, allowMissingColumns=True).groupBy(DATE, "previous_date", "id").agg(
        F.first("now", ignorenulls=True).alias("now"), F.first("before", ignorenulls=True).alias("before"))
    is_in, was_in = (F.coalesce(F.col(f"{side}.in_silver"), F.lit(False)) for side in ("now", "before"))
    same_place = F.lit(True)
    for c in ("country", "region"):
        same_place &= F.col(f"now.g.{c}").eqNullSafe(F.col(f"before.g.{c}"))
    same_type = F.col("now.g.brewery_type").eqNullSafe(F.col("before.g.brewery_type"))
    cause = (F.when(is_in & F.col("before").isNull(), "opened").when(was_in & F.col("now").isNull(), "gone")
             .when(is_in != was_in, "address").when(is_in & ~same_place, "place").when(is_in & ~same_type, "type"))
    sides = F.array(F.struct(is_in.alias("counts"), F.col("now.g").alias("g"), F.lit(1).alias("added"), F.lit(0).alias("removed")),
                    F.struct(was_in.alias("counts"), F.col("before.g").alias("g"), F.lit(0).alias("added"), F.lit(1).alias("removed")))
    moved = both.withColumn("cause", cause).where(F.col("cause").isNotNull()) \
        .select(DATE, "previous_date", "cause", F.inline(sides)).where("counts")
    return moved.groupBy(DATE, "previous_date", "g", "cause").agg(
        F.sum("added").cast("long").alias("added"), F.sum("removed").cast("long").alias("removed")) \
        .select(DATE, "previous_date", "g.*", "cause", "added", "removed")


class GoldLedger:
    """The marks, ledger and gold under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return read_dates(self.spark, f"{self.root}/{name}", schema)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return empty(self.spark, schema)
            raise

    def ledger(self) -> DataFrame:
        """Why each count moved, for every date but the first."""
        return self._read("ledger", LEDGER)

    def gold(self) -> DataFrame:
        """Brewery counts per date, type, country and region."""
        return self._read("gold", with_date(GOLD))

    def merge(self, bronze: DataFrame) -> None:
        """Take in the snapshot dates of ``bronze`` that pass the id gate, new, late or again.

        A date that fails leaves what the store has of it as it is.
        """
        report = key_report(bronze, by=[DATE]).where(F.col("verdict") == "ok").select(DATE)
        passing = tables.stored(report, "passing-dates")
        new = sorted(r[0] for r in passing.collect())
        if not new:
            return
        write_dates(gold_marks(bronze.join(passing, DATE, "left_semi")), f"{self.root}/marks")
        marks = self._read("marks", MARKS)
        days = sorted(r[0] for r in marks.select(DATE).distinct().collect())
        # A new date is also what the date after it is now compared with.
        touched = sorted({days[k] for d in new for k in (bisect_left(days, d), bisect_right(days, d)) if 0 < k < len(days)})
        pairs = [(d, days[bisect_left(days, d) - 1]) for d in touched]
        if pairs:
            changes = tables.stored(gold_changes(marks, self.spark.createDataFrame(pairs, f"{DATE} date, previous_date date")), "changes")
            moved = {r[0] for r in changes.select(DATE).distinct().collect()}
            write_dates(changes, f"{self.root}/ledger", without_rows=[d for d in touched if d not in moved])
        self._update_gold(marks, days, new)

    def _update_gold(self, marks: DataFrame, days: list[dt.date], new: list[dt.date]) -> None:
        """Gold of the new dates: that of the last date before them, and all changes since."""
        first = days.index(new[0])
        if first:
            start = self.gold().where(F.col(DATE) == F.lit(days[first - 1]))
        else:
            start = count_by_type_location(marks.where((F.col(DATE) == F.lit(new[0])) & F.col("in_silver")), by=[DATE])
        changes = self.ledger().where(F.col(DATE).between(new[0] if first else days[1] if len(days) > 1 else new[0], new[-1]))
        steps = changes.select(DATE, *GOLD_KEYS, (F.col("added") - F.col("removed")).alias("brewery_count")).unionByName(start)
        later = F.filter(F.array(*map(F.lit, new)), lambda d: d >= F.col(DATE))
        counts = steps.withColumn(DATE, F.explode(later)).groupBy(DATE, *GOLD_KEYS) \
            .agg(F.sum("brewery_count").alias("brewery_count")).where("brewery_count > 0")
        gold = tables.stored(counts, "gold-counts")
        counted = {r[0] for r in gold.select(DATE).distinct().collect()}
        write_dates(gold, f"{self.root}/gold", without_rows=[d for d in new if d not in counted])


def gold_change_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Breweries added to and removed from each gold group since the date before, by cause."""
    store = GoldLedger(spark, fresh_dir(spark, "gold_change_ledger"))
    store.merge(tables.bronze(spark, folder))
    return store.ledger()
