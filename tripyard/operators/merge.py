"""Keyed merges of staged rows into stored staging, on Parquet without a table format.

Each merge is one aggregate over the union of both sides keyed by trip id: the
side with priority wins per key. That needs one shuffle on trip_id, where an
anti join followed by a union would need two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.coercion import has_key, typed_fields
from tripyard.operators.staging import latest_per_key

STORED, INCOMING = 0, 1


def _tagged(stored: DataFrame, incoming: DataFrame, order: list[str]) -> DataFrame:
    """Both sides in one frame with a side tag and the incoming record order."""
    fill = [F.lit(None).cast("long").alias(c) for c in order]
    left = stored.select(
        F.lit(STORED).alias("_side"), *fill, *schemas.STAGING_COLUMNS
    )
    right = incoming.select(
        F.lit(INCOMING).alias("_side"), *[F.col(c).cast("long") for c in order],
        *schemas.SOURCE_FIELDS, F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
        F.lit(None).cast("string").alias("source_hash"),
    )
    return left.unionByName(right)


def staged_rows(records: DataFrame, load_ts: Column, order: list[str] | None = None) -> DataFrame:
    """The staging rows a merge of `records` writes: per trip id the latest record, typed, stamped.

    The record's place in the source stays beside them (PLACE_COLUMNS), so that
    later merges can tell which version is newer.
    """
    order = list(order or schemas.RECORD_ORDER)
    keyed = records.where(has_key(F.col("trip_id")))
    typed = keyed.select(*order, *typed_fields())
    latest = latest_per_key(typed, order, fields=[*schemas.SOURCE_FIELDS, *order])
    return latest.select(
        *[F.col(c).cast("long").alias(p) for c, p in zip(order, schemas.PLACE_COLUMNS, strict=True)],
        *schemas.SOURCE_FIELDS, load_ts.cast("timestamp_ntz").alias("ingested_at"),
        F.lit(None).cast("string").alias("source_hash"),
    )


def upsert(
    stored: DataFrame,
    records: DataFrame,
    load_ts: Column,
    order: list[str] | None = None,
) -> DataFrame:
    """Merge landed records into stored staging: insert new ids, replace existing ones wholesale.

    A replaced row takes every column of the latest record, NULLs included, and
    the load time as ingested_at; stored rows of other ids are returned as they are.
    """
    order = list(order or schemas.RECORD_ORDER)
    keyed = records.where(has_key(F.col("trip_id")))
    incoming = keyed.select(*order, *typed_fields())
    both = _tagged(stored, incoming, order)
    merged = latest_per_key(
        both, ["_side", *order], fields=["_side", *schemas.STAGING_COLUMNS]
    )
    return merged.select(
        *schemas.SOURCE_FIELDS,
        F.when(F.col("_side") == INCOMING, load_ts.cast("timestamp_ntz"))
        .otherwise(F.col("ingested_at"))
        .alias("ingested_at"),
        F.when(F.col("_side") == STORED, F.col("source_hash")).alias("source_hash"),
    )


def insert_if_absent(stored: DataFrame, staged: DataFrame, load_ts: Column) -> DataFrame:
    """Add staged trips whose ids are not stored yet; every stored row stays exactly as it is."""
    left = stored.select(F.lit(1).alias("_keep"), *schemas.STAGING_COLUMNS)
    right = staged.select(
        F.lit(0).alias("_keep"), *schemas.SOURCE_FIELDS,
        load_ts.cast("timestamp_ntz").alias("ingested_at"),
        F.lit(None).cast("string").alias("source_hash"),
    )
    merged = latest_per_key(
        left.unionByName(right), ["_keep"], fields=["_keep", *schemas.STAGING_COLUMNS]
    )
    return merged.select(*schemas.STAGING_COLUMNS)


def merge_outcomes(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Count what a merge does: inserted, updated, rewritten, untouched and set_aside rows.

    Updated ids differ from the stored row in at least one of the 18 typed
    fields (NULL equals NULL); rewritten ids carry identical values. Both
    versions of every id come from one aggregate over the union of the two
    sides, so the whole comparison needs a single shuffle on trip_id.
    """
    order = list(schemas.RECORD_ORDER)
    keyed = records.where(has_key(F.col("trip_id")))
    incoming = keyed.select(*order, *typed_fields())
    both = _tagged(stored, incoming, order)
    values = F.struct(*[F.col(f) for f in schemas.SOURCE_FIELDS if f != "trip_id"])
    newest = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    side = F.col("_side")
    pairs = both.groupBy("trip_id").agg(
        F.max_by(values, F.when(side == STORED, F.lit(1))).alias("_v"),
        F.max_by(values, F.when(side == INCOMING, newest)).alias("_n"),
        F.max(F.when(side == STORED, True)).alias("_old"),
        F.max(F.when(side == INCOMING, True)).alias("_new"),
    )
    outcome = (
        F.when(F.col("_old").isNull(), "inserted")
        .when(F.col("_new").isNull(), "untouched")
        .when(F.col("_v").eqNullSafe(F.col("_n")), "rewritten")
        .otherwise("updated")
    )
    counted = pairs.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
    aside = records.where(~has_key(F.col("trip_id"))).agg(F.count(F.lit(1)).alias("rows"))
    counted = counted.unionByName(aside.select(F.lit("set_aside").alias("outcome"), "rows"))
    names = records.sparkSession.createDataFrame(
        [(o,) for o in ("inserted", "updated", "rewritten", "untouched", "set_aside")], "outcome string"
    )
    # Five fixed outcome names.
    return names.join(F.broadcast(counted), "outcome", "left").select(
        "outcome", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )
