"""Loads from the live trip service: archive its records whole, then stage them from the archive."""

from __future__ import annotations

import datetime as dt
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.coercion import wall_clock
from tripyard.operators import state as state_ops
from tripyard.plans import jobs
from tripyard.plans.jobs import Tables
from tripyard.sinks import landing, snapshots
from tripyard.sources.json_lines import parse_lines


class Service(Protocol):
    """What a load asks of a service; `tripyard.sources.paged_rest.TripService` is one."""

    def newest_start(self) -> dt.datetime | None: ...

    def records(self, after: dt.datetime, upto: dt.datetime) -> DataFrame: ...


def start_bound(state: DataFrame, dataset: str, newest: dt.datetime | None) -> dt.datetime:
    """The exclusive start bound of a load: the committed watermark, else 60 days before the service's newest start."""
    row = state.where(F.col("dataset") == dataset).agg(F.max("last_watermark_ts")).first()
    if row[0] is not None:
        return row[0]
    if newest is None:
        raise RuntimeError(f"the service holds no start to bound the first load of dataset {dataset}")
    return newest - dt.timedelta(days=state_ops.LOOKBACK_DAYS)


def archive_service(service: Service, root: str, run: int, bound: dt.datetime, newest: dt.datetime | None) -> None:
    """Archive every record after the bound as JSON lines, in the run's folder under the bound's date.

    Archiving a run again replaces what it archived; other runs' records stay.
    """
    rows = service.records(bound, newest or bound)
    since = F.lit(bound.date().isoformat())
    lines = rows.select(F.lit(run).alias("run_id"), since.alias("since_date"), F.col("record").alias("value"))
    landing.land(lines, root, within=["since_date"], balanced=True)  # the service is read in even slices


def archived_records(spark: SparkSession, root: str) -> DataFrame:
    """The archive as read back: since_date, record and how many copies of it the service sent."""
    lines = landing.landed_lines(spark, root, within=["since_date"])
    return lines.groupBy("since_date", F.col("value").alias("record")).agg(F.count(F.lit(1)).alias("copies"))


def service_load(
    spark: SparkSession, service: Service, tables: Tables, dataset: str, load_ts: Column,
    initial_staging: DataFrame | None = None, initial_state: DataFrame | None = None,
) -> DataFrame:
    """Fetch what started after the bound, archive it, merge it from the archive, then commit the watermark.

    A load keeps its number until its watermark is committed. A stopped load that is run
    again therefore finds a complete archive of its own and doesn't fetch a second time;
    an incomplete one is fetched anew. Staging is replaced by trip id, so nothing is lost
    or doubled wherever the load stopped. Returns the staging.
    """
    state = state_ops.register(jobs.current(spark, tables.state, initial_state, schemas.STATE_SCHEMA), [dataset])
    number, archive = snapshots.next_version(spark, tables.state), tables.path("service_archive")
    if number not in landing.landed_runs(spark, archive):
        newest = service.newest_start()
        archive_service(service, archive, number, start_bound(state, dataset, newest), newest)
    lines = landing.landed_lines(spark, archive).where(F.col("run_id") == number)
    # The service has one record per trip; the text's hash only decides between keyless or repeated ones.
    place = [F.lit(0).cast("long").alias("page_offset"), F.lit(0).alias("line_no"), F.xxhash64("value").alias("line_id")]
    parsed = parse_lines(lines.select("run_id", *place, F.col("value").alias("line"))).where("valid")
    jobs.merge_into_staging(spark, parsed, tables, load_ts, initial_staging, order=list(schemas.LINE_ORDER))
    advanced = state_ops.advance(state, dataset, parsed.select(wall_clock("trip_start_timestamp").alias("start")), load_ts)
    snapshots.write(advanced, tables.state, number)
    return jobs.current_staging(spark, tables, initial_staging)
