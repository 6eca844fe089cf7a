"""The analytic fact table: one row per staged trip with a start time.

Adds the calendar date and hour of the start and the per-trip speed. Nothing
else is filtered, so zero, negative and huge amounts stay in the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.ratios import ratio


def speed_mph(miles: Column, seconds: Column) -> Column:
    """miles * 3600 / seconds, exact and rounded half-up to 3 places.

    NULL when seconds is not positive, miles is NULL, or the speed does not fit decimal(10,3).
    """
    raw = ratio(miles * F.lit(3600), seconds, 3, num_scale=3, out_precision=38)
    return F.when((seconds > 0) & miles.isNotNull(), raw.try_cast("decimal(10,3)"))


def derived_columns(staging: DataFrame) -> dict[str, Column]:
    start = F.col("trip_start_timestamp")
    return {
        "trip_date": F.to_date(start),
        "trip_hour": F.hour(start).cast("tinyint"),
        "speed_mph": speed_mph(F.col("trip_miles"), F.col("trip_seconds")),
    }


def build_fact(staging: DataFrame) -> DataFrame:
    """Fact rows in fact column order from staging rows."""
    derived = derived_columns(staging)
    return staging.where(F.col("trip_start_timestamp").isNotNull()).select(
        *[derived[c].alias(c) if c in derived else F.col(c) for c in schemas.FACT_COLUMNS]
    )


def evolve_fact(old_fact: DataFrame) -> DataFrame:
    """Bring a fact table that lacks some derived columns up to the current schema.

    Only missing columns are added and filled; present ones are left untouched.
    Any column that cannot be resolved surfaces as an analysis error.
    """
    derived = derived_columns(old_fact)
    present = set(old_fact.columns)
    missing = [c for c in schemas.DERIVED_FIELDS if c not in present]
    evolved = old_fact.withColumns({c: derived[c] for c in missing}) if missing else old_fact
    return evolved.select(*schemas.FACT_COLUMNS)
