"""Stable offset paging of staged trips in source order (start time, then trip id)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.operators.ordering import positions

SOURCE_ORDER = ["trip_start_timestamp", "trip_id"]


def page(staged: DataFrame, offset: int, limit: int) -> DataFrame:
    """Rows at positions offset+1 .. offset+limit, with their 1-based position.

    Positions come from a distributed ordering, so a deep offset costs the same
    as a shallow one and no task holds more than its range of the order. Only the
    order's columns are sorted; the page's rows fetch the others by trip id.
    """
    rows = staged.where(F.col("trip_start_timestamp").isNotNull())
    ranked = positions(rows.select(*SOURCE_ORDER), SOURCE_ORDER)
    hit = ranked.where((F.col("position") > offset) & (F.col("position") <= offset + limit))
    return rows.join(hit.select("trip_id", "position"), "trip_id").select("position", *schemas.STAGING_COLUMNS)
