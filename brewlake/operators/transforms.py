"""Row-level silver rules: filter, column merges, projection and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.values import (
    coalesce_first,
    merge_address_lines,
    to_coordinate,
)
from brewlake.schemas import LOCATION_KEYS, SILVER_COLUMNS


def filter_not_null(df: DataFrame, column: str = "address_2") -> DataFrame:
    """Keep rows whose ``column`` is not null; '' passes."""
    return df.where(F.col(column).isNotNull())


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one of each identical row, comparing all columns, null equal to null."""
    return df.dropDuplicates()


def project_silver(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The thirteen silver columns from raw bronze columns.

    region is state_province, else state; address_1 is address_1, else
    street; address_2 joins address_2 and address_3; coordinates are cast
    from trimmed text.  ``keep`` names leading columns to carry along, such as
    the snapshot date.
    """
    exprs = {
        "id": F.col("id"),
        "name": F.col("name"),
        "brewery_type": F.col("brewery_type"),
        "country": F.col("country"),
        "region": coalesce_first("state_province", "state"),
        "city": F.col("city"),
        "postal_code": F.col("postal_code"),
        "address_1": coalesce_first("address_1", "street"),
        "address_2": merge_address_lines("address_2", "address_3"),
        "longitude": _coordinate(df, "longitude"),
        "latitude": _coordinate(df, "latitude"),
        "phone": F.col("phone"),
        "website_url": F.col("website_url"),
    }
    lead = [F.col(c) for c in (keep or [])]
    return df.select(*lead, *[exprs[c].alias(c) for c in SILVER_COLUMNS])


def _coordinate(df: DataFrame, name: str):
    if dict(df.dtypes).get(name) == "string":
        return to_coordinate(name)
    return F.col(name).cast("double")


def silver_rows(df: DataFrame, require_address_2: bool = True, dedup: bool = True,
                keep: list[str] | None = None) -> DataFrame:
    """Bronze rows to silver rows: dedup, optional address_2 filter, projection."""
    out = dedup_rows(df) if dedup else df
    if require_address_2:
        out = filter_not_null(out, "address_2")
    return project_silver(out, keep)


def cluster_by_location(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Group rows of a location into the same write tasks.

    A rebalance rather than a plain repartition: adaptive execution may split
    a hot location (one region can hold a tenth of all rows) over several
    tasks instead of sending it whole to one.
    """
    return df.hint("rebalance", *(columns or LOCATION_KEYS))
