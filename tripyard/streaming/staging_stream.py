"""Keeping staging (and the daily KPIs) current while landed pages stream in.

Each micro-batch is merged into staging by the rules of the batch upsert. Because
a replacement takes every column from the incoming record, a batch writes only
its own rows, as the next delta of a base-plus-deltas table, and costs its own
size rather than the table's; deltas are folded into a new base every few batches.
A batch replayed after a stop writes the same rows again, which changes nothing,
because a row's place in the source decides which version is newest. Progress
lives in the checkpoint, so a restart neither repeats nor skips committed batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.literals import collect_scalar
from tripyard.operators import fact as fact_ops
from tripyard.operators import kpis
from tripyard.plans.jobs import Tables, merge_into_staging, staging_table
from tripyard.sinks import snapshots
from tripyard.sources.json_lines import parse_lines, quarantine_reason

Prepare = Callable[[DataFrame, int], DataFrame]


def batch_clock(batch: DataFrame, col: str = "fetched_at") -> Column:
    """Load time of a micro-batch: the newest fetch time it carries."""
    return collect_scalar(batch.select(F.max(col)))


def _run(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def current_staging(spark: SparkSession, tables: Tables, initial_staging: DataFrame | None) -> DataFrame:
    """Staging as the stream has left it: the base and every delta after it."""
    return staging_table(tables).read(spark, initial_staging)


def stream_records_into_staging(
    spark: SparkSession,
    stream: DataFrame,
    tables: Tables,
    checkpoint: str,
    initial_staging: DataFrame | None = None,
) -> None:
    """Run the landed-record stream until it is drained, merging each micro-batch into staging."""

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_into_staging(spark, batch, tables, batch_clock(batch), initial_staging, new_load=False)

    _run(stream, each, checkpoint)


def stream_lines_into_staging(
    spark: SparkSession,
    stream: DataFrame,
    tables: Tables,
    checkpoint: str,
    clock: Column,
    initial_staging: DataFrame | None = None,
) -> None:
    """Run the archive-line stream: quarantine bad lines, merge the rest into staging."""

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch)
        reason = quarantine_reason(parsed)
        bad = parsed.where(reason.isNotNull()).select("line_id", "run_id", reason.alias("reason"))
        snapshots.write(bad, tables.path("quarantine"), batch_id + 1)
        merge_into_staging(spark, parsed.where(F.col("valid")), tables, clock, initial_staging, schemas.LINE_ORDER, new_load=False)

    _run(stream, each, checkpoint)


def quarantined(spark: SparkSession, tables: Tables) -> DataFrame:
    """Every quarantined line once, over all micro-batches."""
    folders = [f for _, f in snapshots.committed(spark, tables.path("quarantine"))]
    if not folders:
        return spark.createDataFrame([], "line_id bigint, run_id bigint, reason string")
    return spark.read.parquet(*folders).dropDuplicates(["line_id"])


# Additive per-day state behind the daily KPIs: sums and counts with their scales.
STATE_SUMS = {
    "trips": "long", "_rev": "decimal(38,2)", "_n_total": "long", "_tips": "decimal(38,2)", "_n_tips": "long",
    "_miles": "decimal(38,3)", "_n_miles": "long", "_secs": "long", "_n_secs": "long",
    "_speed": "decimal(38,3)", "_n_speed": "long",
}


def _contribution(fact: DataFrame, sign: int, clock: Column) -> tuple[DataFrame, DataFrame]:
    """(per-day sums, per-day histogram of totals) of fact rows, with every figure times `sign`."""
    sums = kpis.daily_sums(fact).select(
        "dt", *[(F.coalesce(F.col(c), F.lit(0)) * sign).cast(t).alias(c) for c, t in STATE_SUMS.items()],
        clock.cast("timestamp_ntz").alias("refreshed_at"),
    )
    hist = fact.where(F.col("trip_total").isNotNull()).groupBy(
        F.col("trip_date").alias("dt"), "trip_total"
    ).agg((F.count(F.lit(1)) * sign).cast("long").alias("n"))
    return sums, hist


def _fold(parts: list[DataFrame], keys: list[str], value_aggs: list[Column], keep: Column) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy(*keys).agg(*value_aggs).where(keep)


def daily_from_state(state: DataFrame, hist: DataFrame) -> DataFrame:
    """Daily KPI rows from the per-day sums and the histogram of totals."""
    largest = hist.groupBy("dt").agg(F.max("trip_total").alias("_max_total"))
    # One row per calendar day on both sides.
    g = state.join(F.broadcast(largest), "dt", "left")
    return kpis.daily_from_sums(g, F.col("refreshed_at"))


def stream_daily_kpis(
    spark: SparkSession,
    stream: DataFrame,
    tables: Tables,
    checkpoint: str,
    initial_staging: DataFrame,
    initial_clock: Column,
) -> None:
    """Keep staging and the daily KPIs current from per-day additive state.

    Each batch is merged into staging. Then every trip that staging gained or changed
    since the version the state includes has its old contribution subtracted and its new
    one added. So a correction replaces the earlier version, also when it moves the trip
    to another day, and what other loads merged meanwhile is counted as well. A state is
    numbered by itself, not by the stream's batches, and notes the staging version it
    includes; a batch replayed after a stop therefore leads to the same state.
    """
    state_root, hist_root, seen_root = (tables.path(n) for n in ("daily_state", "daily_totals", "daily_staging_version"))
    table = staging_table(tables)

    def part_of(root: str, version: int) -> DataFrame:
        return spark.read.parquet(dict(snapshots.committed(spark, root))[version])

    def write(state: DataFrame, hist: DataFrame, includes: int, version: int) -> None:
        """The state goes last: until it is there, its other two parts don't count."""
        snapshots.write(hist, hist_root, version)
        snapshots.write(spark.createDataFrame([(includes,)], "version long"), seen_root, version)
        folder = snapshots.write(state, state_root, version)
        daily = daily_from_state(spark.read.parquet(folder), part_of(hist_root, version))
        snapshots.write(daily, tables.path("daily_kpis"), snapshots.next_version(spark, tables.path("daily_kpis")))

    if snapshots.latest(spark, state_root) is None:
        at = table.version(spark)
        write(*_contribution(fact_ops.build_fact(table.read(spark, initial_staging, upto=at)), 1, initial_clock), at, 1)

    def each(batch: DataFrame, batch_id: int) -> None:
        clock = batch_clock(batch)
        merge_into_staging(spark, batch, tables, clock, initial_staging, new_load=False)
        last, folder = snapshots.latest(spark, state_root)
        seen, now = part_of(seen_root, last).first()["version"], table.version(spark)
        keys = table.changed_keys(spark, seen, now)
        old, new = (fact_ops.build_fact(table.read(spark, initial_staging, upto=v, keys=keys)) for v in (seen, now))
        minus, plus = _contribution(old, -1, clock), _contribution(new, 1, clock)
        new_state = _fold(
            [spark.read.parquet(folder), plus[0], minus[0]], ["dt"],
            [F.sum(c).cast(t).alias(c) for c, t in STATE_SUMS.items()] + [F.max("refreshed_at").alias("refreshed_at")],
            F.col("trips") > 0,
        )
        new_hist = _fold([part_of(hist_root, last), plus[1], minus[1]], ["dt", "trip_total"],
                         [F.sum("n").cast("long").alias("n")], F.col("n") > 0)
        write(new_state, new_hist, now, last + 1)

    _run(stream, each, checkpoint)


def current_daily_kpis(spark: SparkSession, tables: Tables) -> DataFrame:
    """The daily KPI table as the stream has left it."""
    return snapshots.read(spark, tables.path("daily_kpis"))
