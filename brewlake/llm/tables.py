"""Row keys and the learning split shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names for key columns added beside a caller's own columns.
ROW_ID, ROW_KEY = "__row_id", "__row_key"


def text_key(text: str = "text") -> Column:
    """A hash of the text that, with the id, names a row even when ids repeat."""
    return F.xxhash64(F.col(text))


def spare_name(rows: DataFrame, name: str = "__found") -> str:
    """``name``, with underscores before it until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def same_row(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    """Join condition on equal keys, null keys being equal to each other."""
    condition = F.lit(True)
    for key in keys:
        condition &= left[key].eqNullSafe(right[key])
    return condition


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the ids that no model learns from (null id: false)."""
    remainder = F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4))
    return F.coalesce(remainder == 2, F.lit(False))
