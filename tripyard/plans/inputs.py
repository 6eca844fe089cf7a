"""The shared inputs of the queries: landed pages, stored staging and state, read from one folder.

Queries replay landed pages, so their clock (ingested_at, refreshed_at) is the
fetch time of the newest landed page rather than the wall clock: a rerun over
the same tables returns the same rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.coercion import wall_clock
from tripyard.functions.literals import collect_scalar
from tripyard.operators import fact as fact_ops
from tripyard.operators import merge, staging
from tripyard.sources.json_lines import parse_lines
from tripyard.session import fresh_dir
from tripyard.sinks import snapshots
from tripyard.sources.tables import read_table

TRIP_DATASET = "m7tq-4rcz"  # dataset whose landed pages are trip_records
ARCHIVE_DATASET = "vx2e-9kbn"  # dataset whose JSON-lines archive is trip_lines


class TripTables:
    """Lazily built DataFrames over the tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def records(self) -> DataFrame:
        return self.table("trip_records")

    @cached_property
    def snapshot(self) -> DataFrame:
        return self.table("stg_snapshot")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("trip_lines")

    @cached_property
    def state(self) -> DataFrame:
        return self.table("ingestion_state")

    @cached_property
    def runs(self) -> DataFrame:
        return self.table("load_runs")

    def clock(self) -> Column:
        """Replay clock: the newest fetch time of the landed pages."""
        return self._clock

    @cached_property
    def _clock(self) -> Column:
        return collect_scalar(self.records.select(F.max("fetched_at")))

    def staged(self) -> DataFrame:
        return staging.stage_records(self.records, self.clock())[0]

    def merged(self) -> DataFrame:
        """Stored staging after merging every landed record (the upsert)."""
        return merge.upsert(self.snapshot, self.records, self.clock())

    def fact(self) -> DataFrame:
        return fact_ops.build_fact(self.merged())

    def stored_fact(self, *columns: str) -> DataFrame:
        """`columns` of the fact, written once to the shared folder and read back.

        Reports that read the fact more than once use this, so the merge behind it
        runs once instead of per branch and only over the columns they need.
        """
        return self.stored(self.fact().select(*columns), "fact_trips")

    def stored(self, df: DataFrame, purpose: str) -> DataFrame:
        """df written once to the shared folder and read back."""
        return self.spark.read.parquet(snapshots.write(df, fresh_dir(self.spark, purpose), 1))

    def archive_clock(self) -> Column:
        """Replay clock of the archive: the newest run's since_date, at midnight."""
        return self._archive_clock

    @cached_property
    def _archive_clock(self) -> Column:
        return collect_scalar(self.lines.select(F.max("since_date").cast("date").cast("timestamp_ntz")))

    def parsed_lines(self) -> DataFrame:
        return parse_lines(self.lines)

    def staged_lines(self) -> DataFrame:
        return staging.stage_lines(self.parsed_lines(), self.archive_clock())

    def record_starts(self) -> DataFrame:
        """Landed records with their typed start as `start`; a record stored twice is there twice."""
        return self.records.withColumn("start", wall_clock(F.col("trip_start_timestamp")))

    def line_starts(self) -> DataFrame:
        """Valid archive lines with their typed start as `start`."""
        parsed = self.parsed_lines().where(F.col("valid"))
        return parsed.withColumn("start", wall_clock(F.col("trip_start_timestamp")))

    def dataset_starts(self) -> dict[str, DataFrame]:
        return {TRIP_DATASET: self.record_starts(), ARCHIVE_DATASET: self.line_starts()}
