"""Exact medians of many groups, without a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.sources.tables import stored


def exact_medians(values: DataFrame, keys: list[str], width: float) -> DataFrame:
    """(keys, median) of the column ``value``; of an even number, the mean of the middle two.

    ``keys`` must not be null.  Values are counted in bins of ``width``, the
    counts tell which bin holds the middle, and only the different values of that
    bin are put in order.  So a group may hold any share of all rows.
    """
    counts = stored(values.groupBy(*keys, F.floor(F.col("value") / width).alias("bin"), "value")
                    .agg(F.count(F.lit(1)).alias("n")), "value-counts")
    group = Window.partitionBy(*keys)
    bins = counts.groupBy(*keys, "bin").agg(F.sum("n").alias("n")) \
        .withColumn("before", F.sum("n").over(group.orderBy("bin")) - F.col("n")) \
        .withColumn("total", F.sum("n").over(group))
    # Ranks count from 0; with an odd number of values both are the same.
    ranks = {"lower": F.floor((F.col("total") - 1) / 2), "upper": F.floor(F.col("total") / 2)}
    middle = bins.withColumns(ranks).where((F.col("before") <= F.col("upper")) & (F.col("before") + F.col("n") > F.col("lower"))) \
        .select(*keys, "bin", "before", *ranks)
    upto = F.sum("n").over(Window.partitionBy(*keys, "bin").orderBy("value"))
    ordered = counts.join(middle, [*keys, "bin"]).withColumn("end", F.col("before") + upto)
    at = [F.max(F.when((F.col(r) < F.col("end")) & (F.col(r) >= F.col("end") - F.col("n")), F.col("value"))) for r in ranks]
    return ordered.groupBy(*keys).agg(((at[0] + at[1]) / 2).alias("median"))
