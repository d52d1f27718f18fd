"""Counting operators of the gold layer and its report variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.sources.tables import stored
from brewlake.schemas import GOLD_KEYS


def count_by_type_location(df: DataFrame, keys: list[str] | None = None,
                           by: list[str] | None = None) -> DataFrame:
    """Non-null ids per (brewery_type, country, region); null keys form groups.

    A partial aggregate runs before the shuffle, so a hot location costs one
    row per task rather than all of its rows.
    """
    keys = list(by or []) + list(keys or GOLD_KEYS)
    return df.groupBy(*keys).agg(F.count("id").alias("brewery_count"))



def key_counts_and_repeats(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows per key, and the rows split by whether their key repeats.

    Returns (counts, once, many): ``counts`` has the keys and ``n``; ``once``
    holds the rows whose key occurs once, ``many`` the others.  Only a
    repeated key can hold duplicate rows, so whole-row work is needed on
    ``many`` alone.  The counts are a light aggregate of the key columns
    (null is a key value of its own).  The repeated keys are normally few
    and are joined back by broadcast when their size allows, so splitting
    does not shuffle the rows.
    """
    from functools import reduce


    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    repeated = counts.where(F.col("n") > 1).select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], F.lit(True).alias("_repeated"))
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    flagged = df.join(stored(repeated, "repeated-keys"), cond, "left") \
        .drop(*[f"_r_{k}" for k in keys])
    once = flagged.where(F.col("_repeated").isNull()).drop("_repeated")
    many = flagged.where(F.col("_repeated").isNotNull()).drop("_repeated")
    return counts, once, many
