"""Every version of a trip's staging row with the load runs it was valid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.coercion import has_key, typed_fields
from tripyard.operators.staging import latest_per_key

HISTORY_COLUMNS = ["trip_id", "version", "from_run", "replaced_by_run", *schemas.SOURCE_FIELDS[1:]]


def first_versions(staging: DataFrame) -> DataFrame:
    """The history of a staging table that no run has changed yet."""
    none = F.lit(None).cast("long")
    return staging.select("trip_id", F.lit(1).alias("version"), none.alias("from_run"), none.alias("replaced_by_run"), *schemas.SOURCE_FIELDS[1:])


def add_runs(history: DataFrame, records: DataFrame) -> DataFrame:
    """history with the versions that the runs of `records` brought.

    A run's latest record of a trip starts a version when any typed field differs from
    the version before (NULL equals NULL); a return to earlier values does too. Runs may
    come together or one after the other in ascending order, and adding a run again
    changes nothing. Records without a trip_id are left out. All versions of a trip meet
    once, in one shuffle; repeats within a run are dropped before it.
    """
    keyed = records.where(has_key(F.col("trip_id"))).select(*schemas.RECORD_ORDER, *typed_fields())
    latest = latest_per_key(keyed, schemas.RECORD_ORDER, key=("trip_id", "run_id"), fields=["run_id", *schemas.SOURCE_FIELDS])
    values = F.struct(*schemas.SOURCE_FIELDS[1:])
    brought = latest.select("trip_id", F.col("run_id").cast("long").alias("from_run"), F.lit(1).alias("_new"), values.alias("_values"))
    known = history.select("trip_id", "from_run", F.lit(0).alias("_new"), values.alias("_values"))
    chain = Window.partitionBy("trip_id").orderBy(F.col("from_run").asc_nulls_first(), "_new")
    versions = known.unionByName(brought).withColumns({"_before": F.lag("_values").over(chain), "_place": F.row_number().over(chain)})
    versions = versions.where((F.col("_place") == 1) | ~F.col("_values").eqNullSafe(F.col("_before")))
    versions = versions.withColumns({"version": F.row_number().over(chain), "replaced_by_run": F.lead("from_run").over(chain)})
    return versions.select("trip_id", "version", "from_run", "replaced_by_run", "_values.*")


def staging_as_of(history: DataFrame, run_id: int) -> DataFrame:
    """The trips as they stood in staging after run `run_id`."""
    began = F.col("from_run").isNull() | (F.col("from_run") <= run_id)
    held = F.col("replaced_by_run").isNull() | (F.col("replaced_by_run") > run_id)
    return history.where(began & held).select(*schemas.SOURCE_FIELDS)
