"""Declared schemas of the layers and reports.

Parquet enforces no constraint, so the key rules live in the quality gate;
these schemas fix names, order and types so that no layer depends on
inference (an all-null column, mixed numbers or an empty day would otherwise
change types from one run to the next).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen record fields the directory API declares, in landing order.
RECORD_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
]

# Text columns of a landed bronze snapshot: the record fields plus the source
# change time.
BRONZE_TEXT_COLUMNS = RECORD_FIELDS + ["updated_at"]

# The thirteen silver columns, in published order.
SILVER_COLUMNS = [
    "id", "name", "brewery_type", "country", "region", "city", "postal_code",
    "address_1", "address_2", "longitude", "latitude", "phone", "website_url",
]

GOLD_KEYS = ["brewery_type", "country", "region"]
LOCATION_KEYS = ["country", "region"]

# The brewery types the directory documents, in its own order.
DOCUMENTED_TYPES = [
    "micro", "brewpub", "planning", "nano", "regional", "contract", "bar",
    "large", "proprietor", "closed",
]

COORDINATES = ("longitude", "latitude")


def _strings(names):
    return [T.StructField(n, T.StringType(), True) for n in names]


# One JSON object of a page body.  Coordinates are read as text so that both
# JSON numbers and quoted numbers survive; they are cast afterwards.
RECORD_JSON = T.StructType(_strings(RECORD_FIELDS))
BODY_JSON = T.ArrayType(RECORD_JSON)

# A record once landed from pages: coordinates are doubles.
RECORD = T.StructType(
    [
        T.StructField(n, T.DoubleType() if n in COORDINATES else T.StringType(), True)
        for n in RECORD_FIELDS
    ]
)

INGESTED = T.StructType(
    [
        T.StructField("run_date", T.DateType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("page", T.LongType(), True),
    ]
    + RECORD.fields
)

BRONZE_SNAPSHOT = T.StructType(
    [T.StructField("snapshot_date", T.DateType(), False)] + _strings(BRONZE_TEXT_COLUMNS)
)

ENVELOPE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("page", T.LongType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("elapsed_ms", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

SILVER = T.StructType(
    [
        T.StructField(n, T.DoubleType() if n in COORDINATES else T.StringType(), True)
        for n in SILVER_COLUMNS
    ]
)

GOLD = T.StructType(
    _strings(GOLD_KEYS) + [T.StructField("brewery_count", T.LongType(), True)]
)

KEY_REPORT = T.StructType(
    [
        T.StructField("total_rows", T.LongType(), True),
        T.StructField("distinct_ids", T.LongType(), True),
        T.StructField("null_ids", T.LongType(), True),
        T.StructField("verdict", T.StringType(), True),
    ]
)


def with_date(schema: T.StructType, name: str = "snapshot_date") -> T.StructType:
    """``schema`` with a leading date column."""
    return T.StructType([T.StructField(name, T.DateType(), True)] + schema.fields)
