"""Jobs around the nightly load: the whole run, reloading a period, refreshing touched days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.coercion import has_key, wall_clock
from tripyard.operators import fact as fact_ops
from tripyard.operators import history, kpis, staging
from tripyard.plans import jobs
from tripyard.plans.jobs import Tables
from tripyard.sinks import snapshots
from tripyard.sources.json_lines import parse_lines, quarantine_reason


def _replace(df: DataFrame, root: str) -> DataFrame:
    """Write df as the next snapshot of a table and read it back."""
    spark = df.sparkSession
    return spark.read.parquet(snapshots.write(df, root, snapshots.next_version(spark, root)))


def nightly_run(
    spark: SparkSession,
    records: tuple[str, DataFrame],
    lines: tuple[str, DataFrame],
    tables: Tables,
    load_ts: Column,
    initial_staging: DataFrame | None = None,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Load two datasets into one staging, then refresh the fact and KPI tables from it.

    `records` and `lines` are (dataset id, landed pages) and (dataset id, archive lines).
    A trip that both bring ends with the row of the archive, which is loaded last. Lines
    and records that can't be staged are written beside staging with the reason. Each
    watermark is committed after its staging, so a stopped run is simply run again.
    Returns the rows that the fact and each KPI table hold.
    """
    parsed = _replace(parse_lines(lines[1]), tables.path("parsed_lines"))
    reason = quarantine_reason(parsed)
    _replace(parsed.where(reason.isNotNull()).select("line_id", "run_id", reason.alias("reason")), tables.path("quarantine"))
    _replace(staging.set_aside(records[1]), tables.path("set_aside"))
    jobs.incremental_load(spark, records[1], tables, records[0], load_ts, initial_staging, initial_state)
    jobs.incremental_load(spark, parsed.where("valid"), tables, lines[0], load_ts, initial_staging, order=list(schemas.LINE_ORDER), archived=True)
    return _replace(
        jobs.rebuild_analytics(spark, jobs.current_staging(spark, tables, initial_staging), tables.root, load_ts), tables.path("table_counts")
    )


def reload_period(
    spark: SparkSession, records: DataFrame, tables: Tables, first: dt.date, last: dt.date, load_ts: Column,
    initial_staging: DataFrame | None = None,
) -> DataFrame:
    """Take trips of a period into staging again, whatever the watermark says; returns the staging.

    A trip belongs to the period when any of its records starts on one of its days. It
    gets the latest of all its records, so a reload never brings back an older version.
    The ingestion state isn't touched.
    """
    keyed = records.where(has_key(F.col("trip_id")))
    chosen = keyed.where(F.to_date(wall_clock("trip_start_timestamp")).between(F.lit(first), F.lit(last)))
    jobs.merge_into_staging(spark, keyed.join(chosen.select("trip_id").distinct(), "trip_id", "left_semi"), tables, load_ts, initial_staging)
    return jobs.current_staging(spark, tables, initial_staging)


def keep_history(spark: SparkSession, records: DataFrame, tables: Tables, initial_staging: DataFrame) -> DataFrame:
    """Add the runs of `records` to the stored trip history and return it.

    The first call begins it with `initial_staging`. The new history appears as a whole,
    so a stopped call leaves the old one and is simply made again.
    """
    root = tables.path("trip_history")
    stored = snapshots.read(spark, root)
    return _replace(history.add_runs(history.first_versions(initial_staging) if stored is None else stored, records), root)


KPI_TABLES = {"daily_kpis": None, "hourly_kpis": kpis.hourly_kpis, "payment_kpis": kpis.payment_kpis, "zone_kpis": kpis.zone_kpis}


def refresh_kpis(spark: SparkSession, tables: Tables, refreshed_at: Column, initial_staging: DataFrame | None = None) -> DataFrame:
    """Refresh the four KPI tables for the days that loads have touched since the last refresh.

    A day is touched when a trip that a load replaced or inserted starts on it, before or
    after the load. Rows of touched days are computed anew, so days and groups left
    without trips disappear; all others stay as stored. The staging version that the
    tables include is noted last: a stopped refresh is done again in full. The first
    refresh touches every day. Returns the touched days (dt).
    """
    table, noted = jobs.staging_table(tables), tables.path("kpi_staging_version")
    now, seen = table.version(spark), snapshots.read(spark, noted)
    start = F.to_date("trip_start_timestamp")
    if seen is None:
        fact = fact_ops.build_fact(table.read(spark, initial_staging, upto=now))
        days, kept = None, {}
    else:
        since = seen.first()["version"]
        new = table.read(spark, initial_staging, upto=now, keys=table.changed_keys(spark, since, now), since=since)
        new = _replace(new.select("trip_id", start.alias("dt")), tables.path("touched_trips"))
        old = table.read(spark, initial_staging, upto=since, keys=new.select("trip_id"))
        both = new.select("dt").unionByName(old.select(start.alias("dt")))
        days = _replace(both.where("dt is not null").distinct(), tables.path("touched_days"))
        # At most one value per calendar day.
        touched = [r["dt"] for r in days.collect()]
        fact = fact_ops.build_fact(table.read(spark, initial_staging, upto=now, where=start.isin(touched)))
        kept = {name: df.join(F.broadcast(days), "dt", "left_anti") for name, df in jobs.stored_tables(spark, tables).items() if name in KPI_TABLES}
    for name, build in KPI_TABLES.items():
        rows = build(fact) if build else kpis.daily_kpis(fact, refreshed_at)
        _replace(kept[name].unionByName(rows) if kept else rows, tables.path(name))
    _replace(spark.createDataFrame([(now,)], "version long"), noted)
    return days if days is not None else snapshots.read(spark, tables.path("daily_kpis")).select("dt")
