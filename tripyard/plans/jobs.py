"""Jobs that write: incremental load, first backfill, analytics rebuild, raw landing, schema upkeep.

Each job writes data before state: staging (or the analytic tables) first, the
ingestion state last. A job stopped in between is rerun as it is; the merge
replaces by trip id, so the rerun produces the same tables without duplicates.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard import schemas
from tripyard.functions.coercion import has_key, wall_clock
from tripyard.operators import fact as fact_ops
from tripyard.operators import kpis, merge, staging
from tripyard.operators import state as state_ops
from tripyard.sinks import landing, snapshots
from tripyard.sinks.keyed_table import KeyedTable
from tripyard.sources.json_lines import parse_lines, quarantine_reason

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tables:
    """Where a pipeline keeps its tables: one snapshot root per table."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def staging(self) -> str:
        return self.path("stg_trips")

    @property
    def state(self) -> str:
        return self.path("ingestion_state")

    @property
    def landing(self) -> str:
        return self.path("landing")


def table_schemas(spark: SparkSession) -> dict[str, StructType]:
    """The seven tables of a pipeline; a KPI table has the schema its aggregate returns."""
    fact = spark.createDataFrame([], schemas.FACT_SCHEMA)
    now = F.lit(None).cast("timestamp_ntz")
    return {
        "ingestion_state": schemas.STATE_SCHEMA,
        "stg_trips": schemas.STAGING_SCHEMA,
        "fact_trips": schemas.FACT_SCHEMA,
        "daily_kpis": kpis.daily_kpis(fact, now).schema,
        "hourly_kpis": kpis.hourly_kpis(fact).schema,
        "payment_kpis": kpis.payment_kpis(fact).schema,
        "zone_kpis": kpis.zone_kpis(fact).schema,
    }


def stored_tables(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    """The seven tables as loads, refreshes and streams have left them; empty where nothing was written."""
    found = {}
    for name, schema in table_schemas(spark).items():
        if name == "stg_trips":
            found[name] = current_staging(spark, tables)
        else:
            found[name] = current(spark, tables.path(name), None, schema).select(*schema.names)
    return found


def describe_tables(spark: SparkSession, tables: Tables) -> DataFrame:
    """One row per table and column: table_name, position, column_name, data_type, row_count."""
    found = stored_tables(spark, tables)
    columns = [
        (name, i, f.name, f.dataType.simpleString()) for name, df in found.items() for i, f in enumerate(df.schema, 1)
    ]
    listed = spark.createDataFrame(columns, "table_name string, position int, column_name string, data_type string")
    # One row per table.
    return listed.join(F.broadcast(kpis.table_counts(found)), "table_name")


def set_up_tables(spark: SparkSession, tables: Tables) -> dict[str, str]:
    """Create each table that has no committed snapshot yet, empty and typed; others are left alone.

    Running it again changes nothing. Returns the newest folder of every table.
    """
    out = {}
    for name, schema in table_schemas(spark).items():
        root = staging_table(tables).base_root if name == "stg_trips" else tables.path(name)
        last = snapshots.latest(spark, root)
        if last is None:
            out[name] = snapshots.write(spark.createDataFrame([], schema), root, 1)
        else:
            out[name] = last[1]
    return out


COMPACT_EVERY = 8  # staging deltas kept before they are folded into a new base


def staging_table(tables: Tables) -> KeyedTable:
    """Staging as a base snapshot plus one delta per load (one writer per table)."""
    return KeyedTable(tables.staging, "trip_id", schemas.STAGING_SCHEMA, tuple(schemas.PLACE_COLUMNS))


def current_staging(spark: SparkSession, tables: Tables, initial: DataFrame | None = None) -> DataFrame:
    return staging_table(tables).read(spark, initial)


def merge_into_staging(
    spark: SparkSession, records: DataFrame, tables: Tables, load_ts: Column,
    initial_staging: DataFrame | None = None, order: list[str] | None = None, new_load: bool = True,
) -> str:
    """Write the staging rows a merge of `records` replaces or inserts, as the next delta.

    A replacement takes every column from the latest record, so stored rows are
    neither read nor rewritten; the load costs its own size. A new load replaces what
    earlier ones brought; without `new_load` the records belong to the last one, as a
    stream's batches do. Every COMPACT_EVERY deltas are folded into a new base.
    Returns the delta folder.
    """
    table = staging_table(tables)
    folder = table.add_delta(merge.staged_rows(records, load_ts, order), new_load)
    if table.pending_deltas(spark) >= COMPACT_EVERY:
        table.compact(spark, initial_staging)
    return folder


def upsert_job(
    spark: SparkSession, records: DataFrame, tables: Tables, load_ts: Column,
    initial_staging: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Merge landed records into staging; readers see the previous staging until the write commits.

    Returns the staging after the merge and the number of keyed records sent to it.
    """
    folder = merge_into_staging(spark, records, tables, load_ts, initial_staging)
    sent = records.where(has_key(F.col("trip_id"))).count()
    log.info("merged %d records into staging delta %s", sent, folder)
    return current_staging(spark, tables, initial_staging), sent


def stage_job(spark: SparkSession, records: DataFrame, tables: Tables, load_ts: Column) -> DataFrame:
    """Write the staged records, and beside them those set aside with a reason; returns the staged rows as written."""
    staged, aside = staging.stage_records(records, load_ts)
    snapshots.write(aside, tables.path("set_aside"), snapshots.next_version(spark, tables.path("set_aside")))
    return spark.read.parquet(snapshots.write(staged, tables.path("staged"), snapshots.next_version(spark, tables.path("staged"))))


def current(spark: SparkSession, root: str, initial: DataFrame | None, schema) -> DataFrame:
    """The newest committed snapshot of a table, else `initial`, else an empty table."""
    df = snapshots.read(spark, root)
    if df is not None:
        return df
    if initial is not None:
        return initial
    return spark.createDataFrame([], schema)


def _scalar(df: DataFrame):
    """Collect the single value of a one-row, one-column aggregate."""
    return df.first()[0]


def resolve_bound(
    state: DataFrame, dataset: str, starts: DataFrame, lookback_days: int = state_ops.LOOKBACK_DAYS
):
    """The exclusive start bound of a load, computed before anything is written.

    Raises when the dataset has no watermark and its source holds no typed start.
    """
    maxima = state_ops.source_max({dataset: starts})
    bounds = state_ops.start_bounds(state.where(F.col("dataset") == dataset), maxima, lookback_days)
    return _scalar(bounds.select("start_bound"))


def incremental_load(
    spark: SparkSession,
    records: DataFrame,
    tables: Tables,
    dataset: str,
    load_ts: Column,
    initial_staging: DataFrame | None = None,
    initial_state: DataFrame | None = None,
    overlap: str | None = None,
    stop_before_state: bool = False,
    order: list[str] | None = None,
    archived: bool = False,
) -> DataFrame:
    """Merge the landed records after the dataset's bound into staging, then advance its watermark.

    Registers the dataset if absent, lands the batch's raw records, merges it
    (latest record per trip wins), writes the new staging snapshot and only then
    commits the state. `overlap` (an interval such as '24 HOURS') re-reads that
    much before the watermark; the merge makes the repeats harmless.
    `stop_before_state` ends the run after the staging write, as a crash would.
    `order` names the columns that decide which record of a trip is the latest; records
    that are `archived` already are not landed. Returns the staging as written.
    """
    state = state_ops.register(current(spark, tables.state, initial_state, schemas.STATE_SCHEMA), [dataset])
    # Copies stored twice are identical, so the merge collapses them; no de-duplication shuffle here.
    typed = records.withColumn("_start", wall_clock(F.col("trip_start_timestamp")))
    bound = _scalar(state.where(F.col("dataset") == dataset).select(F.max("last_watermark_ts")))
    if bound is None:
        bound = resolve_bound(state, dataset, typed.select(F.col("_start").alias("start")))
    lower = F.lit(bound).cast("timestamp_ntz")
    if overlap:
        lower = lower - F.expr(f"INTERVAL {overlap}")
    first_day = _scalar(spark.range(1).select(F.date_format(lower, "yyyy-MM-dd")))
    # Accepted text begins with the date, so this plain filter is safe and reaches the files.
    batch = typed.where((F.col("trip_start_timestamp") >= first_day) & (F.col("_start") > lower))
    # The load's number changes only when the state is committed: a retry replaces its own landing.
    if not archived:
        number = F.lit(snapshots.next_version(spark, tables.state))
        landing.land(batch.select(number.alias("run_id"), landing.record_line().alias("value")), tables.landing)
    merge_into_staging(spark, batch.drop("_start"), tables, load_ts, initial_staging, order)
    if not stop_before_state:
        advanced = state_ops.advance(state, dataset, batch.select(F.col("_start").alias("start")), load_ts)
        snapshots.write(advanced, tables.state, snapshots.next_version(spark, tables.state))
    return current_staging(spark, tables, initial_staging)


def initial_backfill(
    spark: SparkSession,
    lines: DataFrame,
    tables: Tables,
    dataset: str,
    load_ts: Column,
    initial_state: DataFrame | None = None,
    lookback_days: int = state_ops.LOOKBACK_DAYS,
) -> DataFrame:
    """First load of a never-loaded archive dataset into empty staging.

    The bound is the newest typed start minus `lookback_days`; valid keyed lines
    after it are reduced per trip id, staging is written, then the watermark is
    committed. With no typed start at all the job raises before writing anything.
    """
    state = state_ops.register(current(spark, tables.state, initial_state, schemas.STATE_SCHEMA), [dataset])
    parsed = parse_lines(lines).withColumn("_start", wall_clock(F.col("trip_start_timestamp")))
    valid = parsed.where(F.col("valid"))
    maxima = state_ops.source_max({dataset: valid.select(F.col("_start").alias("start"))})
    no_watermark = state.where(F.col("dataset") == dataset).withColumn("last_watermark_ts", F.lit(None).cast("timestamp_ntz"))
    bound = _scalar(state_ops.start_bounds(no_watermark, maxima, lookback_days).select("start_bound"))
    batch = parsed.where(F.col("_start") > F.lit(bound).cast("timestamp_ntz"))
    reason = quarantine_reason(parsed)
    bad = parsed.where(reason.isNotNull()).select("line_id", "run_id", reason.alias("reason"))
    snapshots.write(bad, tables.path("quarantine"), snapshots.next_version(spark, tables.path("quarantine")))
    valid = batch.where(F.col("valid")).drop("_start")
    merge_into_staging(spark, valid, tables, load_ts, order=list(schemas.LINE_ORDER))
    written = current_staging(spark, tables)
    advanced = state_ops.advance(
        state, dataset, written.select(F.col("trip_start_timestamp").alias("start")), load_ts
    )
    snapshots.write(advanced, tables.state, snapshots.next_version(spark, tables.state))
    return written


ANALYTIC_TABLES = ["fact_trips", "daily_kpis", "hourly_kpis", "payment_kpis", "zone_kpis"]


def ensure_fact_schema(spark: SparkSession, fact_root: str) -> DataFrame | None:
    """Add the derived columns an older fact snapshot lacks, writing a new snapshot.

    Present columns are left untouched; a fact that is already current is not
    rewritten, so running this twice changes nothing. Returns the current fact.
    """
    old = snapshots.read(spark, fact_root)
    if old is None:
        return None
    if all(c in old.columns for c in schemas.DERIVED_FIELDS):
        return old
    folder = snapshots.write(
        fact_ops.evolve_fact(old), fact_root, snapshots.next_version(spark, fact_root), ["trip_date"]
    )
    return spark.read.parquet(folder).select(*schemas.FACT_COLUMNS)


def rebuild_analytics(spark: SparkSession, staged: DataFrame, root: str, refreshed_at: Column) -> DataFrame:
    """Rebuild the fact table and the four KPI tables in full from staging.

    The fact is written partitioned by trip_date and the KPI tables are computed
    from the written fact, so each is one pruned scan. Every table is replaced
    by a new snapshot. Returns the rows each table holds afterwards.
    """
    t = Tables(root)
    ensure_fact_schema(spark, t.path("fact_trips"))
    fact_folder = snapshots.write(
        fact_ops.build_fact(staged), t.path("fact_trips"), snapshots.next_version(spark, t.path("fact_trips")),
        ["trip_date"],
    )
    fact = spark.read.parquet(fact_folder).select(*schemas.FACT_COLUMNS)
    built = {
        "daily_kpis": kpis.daily_kpis(fact, refreshed_at),
        "hourly_kpis": kpis.hourly_kpis(fact),
        "payment_kpis": kpis.payment_kpis(fact),
        "zone_kpis": kpis.zone_kpis(fact),
    }
    folders = {"fact_trips": fact_folder}
    for name, df in built.items():
        folders[name] = snapshots.write(df, t.path(name), snapshots.next_version(spark, t.path(name)))
    return kpis.table_counts({name: spark.read.parquet(folders[name]) for name in ANALYTIC_TABLES})


def raw_landing(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Land every record as a JSON line in its run's folder, replacing runs landed before; count the lines of all runs."""
    landing.land(records.select("run_id", landing.record_line().alias("value")), root)
    return landing.landed_counts(spark, root)
