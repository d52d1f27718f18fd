"""The id gate: key counts in one scan, a verdict, and a raise on failure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class IdGateError(ValueError):
    """The key column is not unique and non-null."""

    def __init__(self, verdict: str, total_rows: int, distinct_ids: int, null_ids: int):
        self.verdict = verdict
        self.total_rows = total_rows
        self.distinct_ids = distinct_ids
        self.null_ids = null_ids
        if verdict == "non_unique":
            text = (f"id column contains non-unique values: {total_rows} rows, "
                    f"{distinct_ids} distinct ids, {null_ids} null")
        else:
            text = f"id column contains {null_ids} null values"
        super().__init__(text)


def verdict(total_rows="total_rows", distinct_ids="distinct_ids", null_ids="null_ids") -> Column:
    """'non_unique' before 'has_null' before 'ok'."""
    return (
        F.when(F.col(total_rows) > F.col(distinct_ids), "non_unique")
        .when(F.col(null_ids) > 0, "has_null")
        .otherwise("ok")
    )


def key_report(df: DataFrame, key: str = "id", by: list[str] | None = None) -> DataFrame:
    """One row (per ``by`` group) of total_rows, distinct_ids, null_ids, verdict.

    Rows are counted per key first, then the key counts are summed: null is
    one group of the first step, so it counts as one distinct value without
    a correction.  Both steps aggregate map-side before they shuffle, so a
    key repeated a great many times is collapsed early, and the input is
    scanned once.
    """
    by = by or []
    per_key = df.groupBy(*by, key).agg(F.count(F.lit(1)).alias("_n"))
    sums = [
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("null_ids"),
    ]
    counts = per_key.groupBy(*by).agg(*sums) if by else per_key.agg(*sums)
    return counts.select(*by, "total_rows", "distinct_ids", "null_ids",
                         verdict().alias("verdict"))


def check_ids(df: DataFrame, key: str = "id") -> dict:
    """Raise :class:`IdGateError` unless ``key`` is unique and non-null.

    Only the one-row report reaches the driver.  Empty input passes.
    """
    row = key_report(df, key).first()
    report = row.asDict()
    if report["verdict"] != "ok":
        raise IdGateError(report["verdict"], report["total_rows"],
                          report["distinct_ids"], report["null_ids"])
    return report
