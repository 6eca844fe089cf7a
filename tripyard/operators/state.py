"""Ingestion state: dataset registration, start bounds and the high-water mark.

The state table holds one row per dataset. A load takes source starts strictly
after the dataset's bound: its committed watermark, or on a first run the
source's newest start minus a lookback. State is written last, after the data,
so a run stopped before that point is simply rerun; the merge absorbs repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.literals import collect_scalar
from tripyard.operators.quality import minutes_between

LOOKBACK_DAYS = 60


def register(state: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """The state with each id in `datasets` added (other columns NULL) if absent.

    Registered rows are returned untouched; ids compare exactly.
    """
    spark = state.sparkSession
    new = spark.createDataFrame([(d,) for d in datasets], "dataset string").select(
        "dataset",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.STATE_SCHEMA.fields[1:]],
    )
    absent = new.join(state.select("dataset"), "dataset", "left_anti")
    return state.select(*schemas.STATE_COLUMNS).unionByName(absent)


def source_max(starts: dict[str, DataFrame]) -> DataFrame:
    """Newest typed start per dataset; `starts` maps a dataset id to a frame with a `start` column.

    A dataset without any typed start gets no row.
    """
    out = None
    for dataset, rows in starts.items():
        one = rows.agg(F.max("start").alias("max_start")).where(F.col("max_start").isNotNull())
        one = one.select(F.lit(dataset).alias("dataset"), "max_start")
        out = one if out is None else out.unionByName(one)
    return out


def start_bounds(
    state: DataFrame, maxima: DataFrame, lookback_days: int = LOOKBACK_DAYS, strict: bool = True
) -> DataFrame:
    """Each state row's exclusive start bound and whether it came from the watermark.

    Without a watermark the bound is the source maximum minus `lookback_days`,
    time of day kept. With `strict`, a dataset that needs the source maximum but
    has none fails the job; otherwise its row is left out.
    """
    j = state.join(maxima, "dataset", "left")
    from_wm = F.col("last_watermark_ts").isNotNull()
    bound = F.when(from_wm, F.col("last_watermark_ts")).otherwise(
        F.col("max_start") - F.make_dt_interval(F.lit(lookback_days))
    )
    if strict:
        bound = F.when(
            ~from_wm & F.col("max_start").isNull(),
            F.raise_error(F.concat(F.lit("no typed start to bound the first load of dataset "), F.col("dataset"))),
        ).otherwise(bound).cast("timestamp_ntz")
    out = j.select("dataset", bound.alias("start_bound"), from_wm.alias("from_watermark"), "max_start")
    if not strict:
        out = out.where(F.col("start_bound").isNotNull())
    return out


def watermark_of(state: DataFrame, dataset: str) -> Column:
    """The committed watermark of one dataset, as a scalar (NULL when unset or unregistered)."""
    return collect_scalar(state.where(F.col("dataset") == dataset).select(F.max("last_watermark_ts")))


def advance(state: DataFrame, dataset: str, batch_starts: DataFrame, run_ts: Column) -> DataFrame:
    """The state after committing a batch whose typed starts are `batch_starts.start`.

    With a non-NULL start the dataset's row gets the larger of its watermark and
    the batch maximum, last_run_at = run_ts and status 'ok'; notes are kept. An
    empty batch changes nothing, last_run_at included.
    """
    batch_max = collect_scalar(batch_starts.select(F.max("start")))
    hit = (F.col("dataset") == dataset) & batch_max.isNotNull()
    return state.select(
        "dataset",
        F.when(hit, F.greatest(F.col("last_watermark_ts"), batch_max)).otherwise(F.col("last_watermark_ts"))
        .alias("last_watermark_ts"),
        F.when(hit, run_ts.cast("timestamp_ntz")).otherwise(F.col("last_run_at")).alias("last_run_at"),
        F.when(hit, F.lit("ok")).otherwise(F.col("status")).alias("status"),
        "notes",
    )


def run_history(runs: DataFrame, starts: dict[str, DataFrame], lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """What each logged run fetched and loaded per dataset, and the watermark it left.

    `starts` maps a dataset id to its records' run_id and typed `start` (NULL where there
    is none). The runs are strict incremental loads in order of run_id that began without
    a watermark. A watermark is then the largest start over all finished runs so far, so
    the whole history comes from one running maximum. A run that never finished loads its
    batch but leaves the earlier watermark. The log has a row per run.
    """
    every = reduce(DataFrame.unionByName, [df.select(F.lit(d).alias("dataset"), "run_id", "start") for d, df in starts.items()])
    log = runs.select("run_id", "finished_at", F.explode(F.array(*[F.lit(d) for d in starts])).alias("dataset"))
    newest = every.groupBy("dataset", "run_id").agg(F.max("start").alias("newest"))
    earlier = Window.partitionBy("dataset").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    committed = F.when(F.col("finished_at").isNotNull(), F.col("newest"))
    log = log.join(newest, ["dataset", "run_id"], "left").withColumn("before", F.max(committed).over(earlier))
    log = log.withColumn("after", F.greatest("before", committed))
    bound = F.coalesce(F.col("before"), F.col("newest") - F.make_dt_interval(F.lit(lookback_days)))
    bounds = log.select("dataset", "run_id", bound.alias("bound"))
    counts = every.join(bounds, ["dataset", "run_id"]).groupBy("dataset", "run_id").agg(
        F.count(F.lit(1)).alias("fetched"), F.count_if(F.col("start") > F.col("bound")).alias("loaded")
    )
    return log.join(counts, ["dataset", "run_id"], "left").select(
        "dataset", "run_id",
        F.coalesce("fetched", F.lit(0)).cast("long").alias("fetched_records"),
        F.coalesce("loaded", F.lit(0)).cast("long").alias("batch_records"),
        F.col("after").alias("watermark_after"),
        minutes_between(F.col("after"), F.col("finished_at")).alias("lag_minutes"),
    )
