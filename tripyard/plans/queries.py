"""Queries over a folder of stored tables; each takes (spark, folder) and returns a DataFrame.

They compose the operators in `tripyard.operators` over the landed pages
(trip_records), the stored staging (stg_snapshot), the JSON-lines archive
(trip_lines) and the ingestion state (ingestion_state).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.coercion import typed_field
from tripyard.functions.fingerprint import source_hash
from tripyard.functions.literals import collect_scalar
from tripyard.operators import kpis, merge, occupancy, paging, quality, reports, staging
from tripyard.operators import state as state_ops
from tripyard.plans import jobs, nightly
from tripyard.plans.inputs import ARCHIVE_DATASET, TRIP_DATASET, TripTables
from tripyard.session import fresh_dir
from tripyard.sinks import snapshots
from tripyard.streaming import monitors, staging_stream
from tripyard.streaming.sources import table_stream
from tripyard.sources.json_lines import quarantine_reason


# What the daily KPIs read of the fact.
DAILY_COLUMNS = ["trip_date", "trip_total", "tips", "trip_miles", "trip_seconds", "speed_mph"]


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed landed records, one current row per trip id; records without an id are written beside them with a reason."""
    t = TripTables(spark, folder)
    return jobs.stage_job(spark, t.records, jobs.Tables(fresh_dir(spark, "stage_trips")), t.clock())


def upsert_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stored staging after merging every landed record, written as a new staging snapshot."""
    t = TripTables(spark, folder)
    tables = jobs.Tables(fresh_dir(spark, "upsert_trips"))
    written, _ = jobs.upsert_job(spark, t.records, tables, t.clock(), initial_staging=t.snapshot)
    return written


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table built from merged staging."""
    return TripTables(spark, folder).fact()


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = TripTables(spark, folder)
    return kpis.daily_kpis(t.fact(), t.clock())


def hourly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.hourly_kpis(TripTables(spark, folder).fact())


def payment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.payment_kpis(TripTables(spark, folder).fact())


def zone_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.zone_kpis(TripTables(spark, folder).fact())


def ntile_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.ntile_buckets(TripTables(spark, folder).fact())


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = TripTables(spark, folder)
    fact = t.stored_fact(*DAILY_COLUMNS)
    return kpis.table_counts({"fact_trips": fact, "daily_kpis": kpis.daily_kpis(fact, t.clock())})


def _daily(t: TripTables) -> DataFrame:
    """Daily KPIs for reports that read them more than once: the small table is stored."""
    return t.stored(kpis.daily_kpis(t.fact(), t.clock()), "daily_kpis")


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headline_metrics(TripTables(spark, folder).fact())


def daily_p99(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_p99(TripTables(spark, folder).stored_fact("trip_date", "trip_total"))


def daily_p99_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_p99_approx(TripTables(spark, folder).fact())


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_trend(_daily(TripTables(spark, folder)))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_mix(TripTables(spark, folder).fact())


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_companies(TripTables(spark, folder).fact())


def company_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return reports.company_concentration(TripTables(spark, folder).fact())


def company_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.company_scorecard(TripTables(spark, folder).fact())


def hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hour_profile(TripTables(spark, folder).fact())


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = TripTables(spark, folder)
    return reports.weekday_profile(kpis.daily_kpis(t.fact(), t.clock()))


def top_zones(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_zones(kpis.zone_kpis(TripTables(spark, folder).fact()))


def zone_ticket(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zone_ticket(kpis.zone_kpis(TripTables(spark, folder).fact()))


def geo_demand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.geo_demand(TripTables(spark, folder).fact())


def premium_trips(spark: SparkSession, folder: str) -> DataFrame:
    fact = TripTables(spark, folder).stored_fact("trip_id", "trip_date", "company", "payment_type", "trip_total")
    return reports.premium_trips(fact, reports.daily_p99(fact))


def premium_summary(spark: SparkSession, folder: str) -> DataFrame:
    fact = TripTables(spark, folder).stored_fact("trip_date", "trip_total")
    return reports.premium_summary(fact, reports.daily_p99(fact))


def month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_over_month(_daily(TripTables(spark, folder)))


def week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.week_over_week(_daily(TripTables(spark, folder)))


def weekday_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_hour_demand(TripTables(spark, folder).stored_fact("trip_date", "trip_hour", "trip_total"))


def zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zone_flows(TripTables(spark, folder).fact())


def company_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.company_monthly_share(TripTables(spark, folder).stored_fact("trip_date", "company", "trip_total"))


def tip_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tip_behaviour(TripTables(spark, folder).fact())


def company_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.company_daily_kpis(TripTables(spark, folder).fact())


def revenue_components(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_components(TripTables(spark, folder).fact())


def kpi_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = TripTables(spark, folder)
    fact = t.stored_fact(*DAILY_COLUMNS, "trip_hour", "payment_type", "pickup_community_area", "dropoff_community_area")
    return reports.kpi_reconciliation(
        kpis.daily_kpis(fact, t.clock()), kpis.hourly_kpis(fact), kpis.payment_kpis(fact),
        kpis.zone_kpis(fact), fact,
    )


# Ingestion state and incremental selection.

NEW_DATASETS = ["m7tq-4rcz", "vx2e-9kbn", "p5rt-0new"]
OVERLAP = "INTERVAL 24 HOURS"


def register_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The state table after registering the known dataset ids."""
    return state_ops.register(TripTables(spark, folder).state, NEW_DATASETS)


def source_max_probe(spark: SparkSession, folder: str) -> DataFrame:
    return state_ops.source_max(TripTables(spark, folder).dataset_starts())


def bootstrap_window(spark: SparkSession, folder: str) -> DataFrame:
    t = TripTables(spark, folder)
    bounds = state_ops.start_bounds(t.state, state_ops.source_max(t.dataset_starts()))
    return bounds.select("dataset", "start_bound", "from_watermark")


def _slice(t: TripTables, lower: Column) -> DataFrame:
    starts = staging.distinct_records(t.record_starts().where(F.col("start") > lower))
    return starts.select(
        "page_id", "row_in_page", "run_id", "trip_id", F.col("start").alias("trip_start_timestamp")
    )


def incremental_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed records starting strictly after the committed watermark."""
    t = TripTables(spark, folder)
    return _slice(t, state_ops.watermark_of(t.state, TRIP_DATASET))


def overlap_slice(spark: SparkSession, folder: str) -> DataFrame:
    """As incremental_slice, re-reading 24 hours before the watermark."""
    t = TripTables(spark, folder)
    return _slice(t, state_ops.watermark_of(t.state, TRIP_DATASET) - F.expr(OVERLAP))


def advance_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The state after loading the strict incremental slice: staging is written first, then the state."""
    t = TripTables(spark, folder)
    tables = jobs.Tables(fresh_dir(spark, "advance_watermark"))
    jobs.incremental_load(spark, t.records, tables, TRIP_DATASET, t.clock(), initial_staging=t.snapshot, initial_state=t.state)
    return snapshots.read(spark, tables.state)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: records fetched after the last commit that start at or before the watermark."""
    t = TripTables(spark, folder)
    row = t.state.where(F.col("dataset") == TRIP_DATASET)
    wm = collect_scalar(row.select(F.max("last_watermark_ts")))
    committed = collect_scalar(row.select(F.max("last_run_at")))
    late = staging.distinct_records(t.record_starts().where(
        (F.col("fetched_at") > committed) & F.col("start").isNotNull() & (F.col("start") <= wm)
    ))
    return late.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("late_records"),
        F.count_distinct("trip_id").alias("late_trips"),
        F.min("start").alias("oldest_start"),
        F.max("start").alias("newest_start"),
    )


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    t = TripTables(spark, folder)
    return merge.insert_if_absent(t.snapshot, t.staged(), t.clock())


def upsert_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = TripTables(spark, folder)
    return merge.merge_outcomes(t.snapshot, t.records)


def ingestion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: bound, newest source start, records pending after the bound and the lag."""
    t = TripTables(spark, folder)
    starts = t.dataset_starts()
    maxima = state_ops.source_max(starts)  # copies cannot change a maximum
    bounds = state_ops.start_bounds(t.state, maxima, strict=False)
    pending = None
    starts[TRIP_DATASET] = staging.distinct_records(starts[TRIP_DATASET])
    for dataset, rows in starts.items():
        one = rows.where(F.col("start").isNotNull()).select(F.lit(dataset).alias("dataset"), "start")
        pending = one if pending is None else pending.unionByName(one)
    counted = (
        pending.join(F.broadcast(bounds.select("dataset", "start_bound")), "dataset")
        .where(F.col("start") > F.col("start_bound"))
        .groupBy("dataset").agg(F.count(F.lit(1)).alias("pending_records"))
    )
    out = bounds.join(counted, "dataset", "left")
    lag = quality.minutes_between(F.col("start_bound"), F.col("max_start"))
    return out.select(
        "dataset", "start_bound", F.col("max_start").alias("source_max"),
        F.coalesce(F.col("pending_records"), F.lit(0)).cast("long").alias("pending_records"),
        lag.alias("lag_minutes"),
    )


# Typing and quality of landed records.


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Valid archive lines reduced to the 18 source fields as text."""
    parsed = TripTables(spark, folder).parsed_lines()
    return parsed.where(F.col("valid")).select("line_id", *schemas.SOURCE_FIELDS)


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    recs = staging.distinct_records(TripTables(spark, folder).records)
    return recs.select(*schemas.RECORD_KEY, *[typed_field(f).alias(f) for f in schemas.TIME_FIELDS])


def coerce_numerics(spark: SparkSession, folder: str) -> DataFrame:
    recs = staging.distinct_records(TripTables(spark, folder).records)
    return recs.select(*schemas.RECORD_KEY, *[typed_field(f).alias(f) for f in schemas.NUMERIC_FIELDS])


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Content fingerprint of every staged trip."""
    return TripTables(spark, folder).staged().select("trip_id", source_hash().alias("source_hash"))


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """What breaks the staging contract, per record and column; the valid records are written beside it."""
    t = TripTables(spark, folder)
    valid, bad = quality.split_valid(t.records)
    t.stored(valid, "valid_records")
    return t.stored(bad, "rejected_fields")


def json_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging rows from the JSON-lines archive; lines that cannot be staged are written beside them."""
    t = TripTables(spark, folder)
    t.stored(json_line_quarantine(spark, folder), "quarantine")
    return t.staged_lines()


def json_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines that cannot be staged, with the reason."""
    parsed = TripTables(spark, folder).parsed_lines()
    reason = quarantine_reason(parsed)
    return parsed.where(reason.isNotNull()).select("line_id", "run_id", reason.alias("reason"))


def trip_versions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.trip_versions(TripTables(spark, folder).records)


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile(TripTables(spark, folder).records)


def extra_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = TripTables(spark, folder)
    return quality.extra_fields(t.records, t.lines)


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_variants(TripTables(spark, folder).records)


def repeated_landings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_landings(TripTables(spark, folder).records)


def arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    return quality.arrival_delay(TripTables(spark, folder).records)


def approx_distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_trips(TripTables(spark, folder).records)


PAGE_OFFSET, PAGE_LIMIT = 1000, 10000


def ordered_page(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips at positions offset+1 .. offset+limit of (start, trip_id) order."""
    return paging.page(TripTables(spark, folder).staged(), PAGE_OFFSET, PAGE_LIMIT)


# Jobs that write tables: each run keeps its tables in a new folder under the
# session's shared checkpoint folder and returns what it wrote, read back.


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental load of the landed pages into the stored staging, then the watermark commit."""
    t = TripTables(spark, folder)
    tables = jobs.Tables(fresh_dir(spark, "incremental_load"))
    return jobs.incremental_load(
        spark, t.records, tables, TRIP_DATASET, t.clock(), initial_staging=t.snapshot, initial_state=t.state
    )


def initial_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the never-loaded archive dataset into empty staging."""
    t = TripTables(spark, folder)
    tables = jobs.Tables(fresh_dir(spark, "initial_backfill"))
    return jobs.initial_backfill(spark, t.lines, tables, ARCHIVE_DATASET, t.archive_clock(), initial_state=t.state)


def rebuild_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the fact and KPI tables from merged staging; row count per table."""
    t = TripTables(spark, folder)
    return jobs.rebuild_analytics(spark, t.merged(), fresh_dir(spark, "rebuild_analytics"), t.clock())


def nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Both datasets loaded into one staging and the analytics refreshed from it; the daily table."""
    t = TripTables(spark, folder)
    tables = jobs.Tables(fresh_dir(spark, "nightly_run"))
    nightly.nightly_run(spark, (TRIP_DATASET, t.records), (ARCHIVE_DATASET, t.lines), tables, t.clock(), t.snapshot, t.state)
    return snapshots.read(spark, tables.path("daily_kpis"))


RELOADED = dt.date(2026, 4, 1), dt.date(2026, 4, 30)


def reload_period(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after an incremental load and a reload of April's trips."""
    t = TripTables(spark, folder)
    tables = jobs.Tables(fresh_dir(spark, "reload_period"))
    jobs.incremental_load(spark, t.records, tables, TRIP_DATASET, t.clock(), t.snapshot, t.state)
    return nightly.reload_period(spark, t.records, tables, *RELOADED, t.clock(), t.snapshot)


def load_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Records, batch, watermark and lag of every load run per dataset."""
    t = TripTables(spark, folder)
    starts = t.dataset_starts()
    starts[TRIP_DATASET] = staging.distinct_records(starts[TRIP_DATASET])
    return state_ops.run_history(t.runs, starts)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each load run restated the trips and revenue of each day."""
    t = TripTables(spark, folder)
    return reports.revenue_restatements(t.snapshot, t.records)


def trip_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every trip with the load runs it was valid for, from a stored history."""
    t = TripTables(spark, folder)
    return nightly.keep_history(spark, t.records, jobs.Tables(fresh_dir(spark, "trip_history")), t.snapshot)


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Peak and average number of trips under way in every hour: the fleet that a shift needs."""
    return occupancy.trips_under_way(TripTables(spark, folder).fact())


def raw_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record as one JSON line in a folder per run; lines per run."""
    t = TripTables(spark, folder)
    return jobs.raw_landing(spark, t.records, fresh_dir(spark, "raw_landing"))


# Streaming jobs: each drains the landed table as a stream (trigger availableNow)
# with its progress in a checkpoint under the shared folder, then returns the
# table it maintains.


def _stream_root(spark: SparkSession, purpose: str) -> tuple[jobs.Tables, str]:
    root = fresh_dir(spark, purpose)
    return jobs.Tables(root), f"{root}/_checkpoint"


def streaming_load(spark: SparkSession, folder: str) -> DataFrame:
    """Staging kept current from the stream of landed pages, starting from the stored staging."""
    t = TripTables(spark, folder)
    tables, ck = _stream_root(spark, "streaming_load")
    stream = table_stream(spark, folder, "trip_records.parquet")
    staging_stream.stream_records_into_staging(spark, stream, tables, ck, initial_staging=t.snapshot)
    return staging_stream.current_staging(spark, tables, t.snapshot)


def streaming_json_load(spark: SparkSession, folder: str) -> DataFrame:
    """Staging kept current from the stream of archive lines; bad lines are quarantined."""
    t = TripTables(spark, folder)
    tables, ck = _stream_root(spark, "streaming_json_load")
    stream = table_stream(spark, folder, "trip_lines.parquet")
    staging_stream.stream_lines_into_staging(spark, stream, tables, ck, t.archive_clock())
    return staging_stream.current_staging(spark, tables, None)


def streaming_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs kept current while landed pages stream in."""
    t = TripTables(spark, folder)
    tables, ck = _stream_root(spark, "streaming_daily_kpis")
    stream = table_stream(spark, folder, "trip_records.parquet")
    staging_stream.stream_daily_kpis(spark, stream, tables, ck, t.snapshot, t.clock())
    return staging_stream.current_daily_kpis(spark, tables)


def streaming_run_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run landing quality from the stream of landed pages."""
    root = fresh_dir(spark, "streaming_run_monitor")
    monitors.monitor_runs(table_stream(spark, folder, "trip_records.parquet"), root, f"{root}/_checkpoint")
    return monitors.run_summary(spark, root)


def streaming_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The high-water mark of typed starts, run by run, from the stream of landed pages."""
    root = fresh_dir(spark, "streaming_watermark")
    monitors.track_watermark(table_stream(spark, folder, "trip_records.parquet"), f"{root}/per_run",
                             f"{root}/_checkpoint")
    return monitors.watermark_history(spark, f"{root}/per_run")
