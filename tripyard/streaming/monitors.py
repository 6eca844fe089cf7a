"""Landing monitors kept from the stream of landed pages, one row per load run.

A record can be stored twice and files can arrive in any order, days apart. Each
micro-batch therefore writes its distinct records, a few narrow columns, and the
summary removes copies across batches when it is read: no record is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.coercion import has_key, wall_clock
from tripyard.operators.ordering import positions
from tripyard.sinks import snapshots

def _complete_to_snapshots(agg: DataFrame, root: str, checkpoint: str) -> None:
    def each(batch: DataFrame, batch_id: int) -> None:
        snapshots.write(batch, root, batch_id + 1)

    q = (
        agg.writeStream.outputMode("complete").foreachBatch(each)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def monitor_runs(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Drain the landed-record stream into the columns the run summary needs, one row per record and batch."""
    start_text = F.col("trip_start_timestamp")

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *schemas.RECORD_KEY, "run_id", F.when(has_key(F.col("trip_id")), F.col("trip_id")).alias("trip_id"),
            (start_text.isNotNull() & wall_clock(start_text).isNull()).alias("bad_start"), "fetched_at",
        )
        snapshots.write(rows.dropDuplicates(list(schemas.RECORD_KEY)), f"{root}/records", batch_id + 1)

    q = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: records, keyless, bad_start, trips, first_fetch and last_fetch, over distinct records."""
    batches = [f for _, f in snapshots.committed(spark, f"{root}/records")]
    records = spark.read.parquet(*batches).dropDuplicates(list(schemas.RECORD_KEY))
    return records.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("trip_id").isNull(), 1)).alias("keyless"),
        F.count(F.when(F.col("bad_start"), 1)).alias("bad_start"),
        F.count_distinct("trip_id").alias("trips"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def track_watermark(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Drain the stream into the newest typed start per run under `root`."""
    per_run = stream.groupBy("run_id").agg(F.max(wall_clock(F.col("trip_start_timestamp"))).alias("run_max_start"))
    _complete_to_snapshots(per_run, root, checkpoint)


def watermark_history(spark: SparkSession, root: str) -> DataFrame:
    """Per run: its newest start and the high-water mark over all runs up to it."""
    per_run = snapshots.read(spark, root)
    ranked = positions(per_run, ["run_id"], weight="run_max_start", combine="max")
    return ranked.select("run_id", "run_max_start", F.col("running_weight").alias("watermark_after"))
