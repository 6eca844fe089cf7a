"""Typing landed source records and reducing them to one current row per trip.

Landed pages keep every field as text. Typing follows the staging contract
(see `tripyard.functions.coercion`); records without a trip id are set aside
with a reason, and per trip id the latest record wins whole, NULLs included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.coercion import has_key, typed_fields, wall_clock


def distinct_records(records: DataFrame, key: Sequence[str] = schemas.RECORD_KEY) -> DataFrame:
    """Drop rows stored twice: copies share their page and position and every value."""
    return records.dropDuplicates(list(key))


def type_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 18 source fields typed, beside the record columns named in `keep`."""
    return records.select(*[F.col(c) for c in keep], *typed_fields())


def typed_start(records: DataFrame) -> Column:
    """The typed trip start of a landed record."""
    return wall_clock(records["trip_start_timestamp"])


def latest_per_key(
    rows: DataFrame,
    order: Sequence[str],
    key: str | Sequence[str] = "trip_id",
    fields: Sequence[str] = schemas.SOURCE_FIELDS,
) -> DataFrame:
    """One row per key: the row that is greatest in `order` wins whole.

    The rows are ranked per key and the first is kept. Spark cuts each input
    partition to one candidate per key before the shuffle, so repeats of a hot key
    never meet in one task, and fields that nobody reads later are never read,
    typed or shuffled. `order` should end with a column that tells apart rows that
    are not exact copies; NULL is lowest. `fields` may include order columns.
    """
    latest = Window.partitionBy(*([key] if isinstance(key, str) else key)).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return rows.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").select(*fields)


def with_audit(rows: DataFrame, load_ts: Column, fill_hash: bool = False) -> DataFrame:
    """Staging columns: the typed fields plus ingested_at and source_hash.

    source_hash stays NULL unless `fill_hash` asks for the content fingerprint.
    """
    from tripyard.functions.fingerprint import source_hash

    digest = source_hash() if fill_hash else F.lit(None).cast("string")
    return rows.select(
        *schemas.SOURCE_FIELDS,
        load_ts.cast("timestamp_ntz").alias("ingested_at"),
        digest.alias("source_hash"),
    )


def set_aside(records: DataFrame, id_cols: Sequence[str] = schemas.RECORD_KEY) -> DataFrame:
    """Records that cannot be staged because their trip id is NULL or empty, with the reason."""
    return records.where(~has_key(F.col("trip_id"))).select(
        *id_cols, "run_id", F.lit("missing_key").alias("reason")
    )


def stage_records(
    records: DataFrame,
    load_ts: Column,
    order: Sequence[str] = schemas.RECORD_ORDER,
    fill_hash: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Type landed records and keep the latest per trip id.

    Returns (staged rows in staging columns, set-aside records with a reason).
    """
    keyed = records.where(has_key(F.col("trip_id")))
    typed = type_records(keyed, keep=order)
    staged = with_audit(latest_per_key(typed, order), load_ts, fill_hash)
    return staged, set_aside(records)


def stage_lines(parsed: DataFrame, load_ts: Column, order: Sequence[str] = schemas.LINE_ORDER) -> DataFrame:
    """Staging rows from parsed archive lines: valid, keyed lines, the latest per trip id winning."""
    keyed = parsed.where(F.col("valid") & has_key(F.col("trip_id")))
    typed = type_records(keyed, keep=order)
    return with_audit(latest_per_key(typed, order), load_ts)
