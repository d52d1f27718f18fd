"""How many breweries stay between any two dates, from small stored summaries.

A summary is a theta sketch of a date's ids.  Sketches can be intersected and
subtracted, so any two dates are compared without reading their snapshots again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.operators.history import DATE
from brewlake.session import fresh_dir
from brewlake.sources import tables
from brewlake.sources.layers import read_dates, write_dates

# 2**17 hashes, at most 1 MB a date: exact up to 131,072 ids; beyond, the ids on both dates are
# off by about 0.3% of all.
SKETCH_SIZE = 17
SUMMARY = T.StructType([T.StructField(DATE, T.DateType()), T.StructField("ids", T.BinaryType())])


class RetentionStore:
    """One summary per date under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def add(self, snapshots: DataFrame) -> None:
        """Summarise the dates of ``snapshots``, replacing what the store has of them."""
        # Copies of an id change nothing in a sketch, and each task sends one sketch per date.
        ids = snapshots.groupBy(DATE).agg(F.theta_sketch_agg(F.col("id"), SKETCH_SIZE).alias("ids"))
        write_dates(ids, self.root)

    def dates(self) -> list[dt.date]:
        return sorted(r[0] for r in read_dates(self.spark, self.root, SUMMARY).select(DATE).collect())

    def between(self, pairs: list[tuple[dt.date, dt.date]]) -> DataFrame:
        """(from_date, to_date, kept, gone, joined) of the given pairs of stored dates."""
        asked = self.spark.createDataFrame(pairs, "from_date date, to_date date")
        summaries = read_dates(self.spark, self.root, SUMMARY)
        both = asked.join(summaries.toDF("from_date", "a"), "from_date").join(summaries.toDF("to_date", "b"), "to_date")

        def counted(sketch, name):
            return F.greatest(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias(name)

        return both.select("from_date", "to_date", counted(F.theta_intersection("a", "b"), "kept"),
                           counted(F.theta_difference("a", "b"), "gone"), counted(F.theta_difference("b", "a"), "joined"))


def retention_between_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Breweries kept, gone and joined between every two snapshot dates."""
    store = RetentionStore(spark, fresh_dir(spark, "retention_between_dates"))
    store.add(tables.bronze(spark, folder).select(DATE, "id"))
    dates = store.dates()
    return store.between([(a, b) for k, a in enumerate(dates) for b in dates[k + 1:]])
