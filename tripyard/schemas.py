"""Column lists, Spark types and keys of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 source fields of a trip record, in staging column order.
SOURCE_FIELDS = [
    "trip_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "pickup_community_area",
    "dropoff_community_area",
    "payment_type",
    "company",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
]

TIME_FIELDS = ["trip_start_timestamp", "trip_end_timestamp"]
INT_FIELDS = ["trip_seconds", "pickup_community_area", "dropoff_community_area"]
TEXT_FIELDS = ["trip_id", "payment_type", "company"]

# Decimal source fields and their (precision, scale).
DECIMAL_FIELDS = {
    "trip_miles": (10, 3),
    "fare": (10, 2),
    "tips": (10, 2),
    "tolls": (10, 2),
    "extras": (10, 2),
    "trip_total": (10, 2),
    "pickup_centroid_latitude": (10, 7),
    "pickup_centroid_longitude": (10, 7),
    "dropoff_centroid_latitude": (10, 7),
    "dropoff_centroid_longitude": (10, 7),
}

# Longest text the staging contract allows per text column, in characters.
TEXT_LIMITS = {"trip_id": 64, "payment_type": 32, "company": 128}

# The 13 numeric source fields, in staging column order.
NUMERIC_FIELDS = [f for f in SOURCE_FIELDS if f in INT_FIELDS or f in DECIMAL_FIELDS]


def source_type(field: str) -> T.DataType:
    """Spark type of a source field once typed."""
    if field in TIME_FIELDS:
        return T.TimestampNTZType()
    if field in INT_FIELDS:
        return T.IntegerType()
    if field in DECIMAL_FIELDS:
        p, s = DECIMAL_FIELDS[field]
        return T.DecimalType(p, s)
    return T.StringType()


AUDIT_FIELDS = ["ingested_at", "source_hash"]
STAGING_COLUMNS = SOURCE_FIELDS + AUDIT_FIELDS
DERIVED_FIELDS = ["trip_date", "trip_hour", "speed_mph"]
FACT_COLUMNS = SOURCE_FIELDS + DERIVED_FIELDS + AUDIT_FIELDS

STAGING_SCHEMA = T.StructType(
    [T.StructField(f, source_type(f), f != "trip_id") for f in SOURCE_FIELDS]
    + [
        T.StructField("ingested_at", T.TimestampNTZType(), False),
        T.StructField("source_hash", T.StringType(), True),
    ]
)

DERIVED_TYPES = {
    "trip_date": T.DateType(),
    "trip_hour": T.ByteType(),
    "speed_mph": T.DecimalType(10, 3),
}

FACT_SCHEMA = T.StructType(
    [T.StructField(f, source_type(f), f != "trip_id") for f in SOURCE_FIELDS]
    + [T.StructField(f, DERIVED_TYPES[f], True) for f in DERIVED_FIELDS]
    + [
        T.StructField("ingested_at", T.TimestampNTZType(), True),
        T.StructField("source_hash", T.StringType(), True),
    ]
)

# Raw source record: every field as received text.
RAW_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in SOURCE_FIELDS])

STATE_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("last_watermark_ts", T.TimestampNTZType(), True),
        T.StructField("last_run_at", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("notes", T.StringType(), True),
    ]
)
STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]

# Order that decides which landed record of a trip is the latest.
RECORD_ORDER = ["run_id", "page_offset", "row_in_page", "page_id"]
LINE_ORDER = ["run_id", "page_offset", "line_no", "line_id"]
# A landed record is identified by its page and its position in it.
RECORD_KEY = ["page_id", "row_in_page"]

MONEY = T.DecimalType(18, 2)

# A stored staging row's place in the source: the values of RECORD_ORDER or LINE_ORDER.
PLACE_COLUMNS = ["_place_1", "_place_2", "_place_3", "_place_4"]
