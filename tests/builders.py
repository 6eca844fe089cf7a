"""Small landed-record tables built by tests, in the layout of the landed pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripyard import schemas

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("row_in_page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
    + [T.StructField(f, T.StringType()) for f in schemas.SOURCE_FIELDS]
    + [T.StructField("extra_fields", T.StringType())]
)

FETCHED = dt.datetime(2024, 1, 3, 6, 0, 0)


def records(spark: SparkSession, rows: list[dict], fetched_at: dt.datetime = FETCHED) -> DataFrame:
    """Landed records from dicts of source text; row i lands as run i+1, one row per page."""
    out = []
    for i, r in enumerate(rows):
        meta = (
            r.get("run_id", i + 1), r.get("page_id", i + 1), r.get("page_offset", 0), r.get("row_in_page", 0),
            r.get("fetched_at", fetched_at),
        )
        out.append(meta + tuple(r.get(f) for f in schemas.SOURCE_FIELDS) + (r.get("extra_fields"),))
    return spark.createDataFrame(out, RECORD_SCHEMA)


def empty_staging(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.STAGING_SCHEMA)
