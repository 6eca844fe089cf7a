"""How many trips are under way at once, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.ratios import ratio

HOUR = 3_600_000_000  # microseconds


def trips_under_way(fact: DataFrame) -> DataFrame:
    """dt, hour, peak_trips and avg_trips of every hour with a trip under way.

    A trip is under way from its start until trip_seconds later, that moment excluded.
    It counts as one up at its start and one down at its end, however long it lasts.
    Ups and downs of the same moment are summed before anything is ordered, so a busy
    hour holds one row per moment. `peak_trips` is the highest running sum within the
    hour, `avg_trips` the time under way divided by an hour, rounded half-up. Trips
    without a start, or without seconds above 0, are never under way.
    """
    trips = fact.where("trip_start_timestamp IS NOT NULL AND trip_seconds > 0")
    end = F.expr("timestampadd(SECOND, trip_seconds, trip_start_timestamp)")
    sides = F.array(
        F.struct(F.col("trip_start_timestamp").alias("t"), F.lit(1).cast("long").alias("change")),
        F.struct(end.alias("t"), F.lit(-1).cast("long").alias("change")),
    )
    events = trips.select(F.explode(sides).alias("e")).select("e.t", "e.change")
    hour = F.datediff(F.to_date("t"), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour("t")
    into = ((F.minute("t") * 60 + F.expr("extract(SECOND FROM t)")) * 1_000_000).cast("long")
    moments = events.groupBy(hour.alias("h"), into.alias("into")).agg(F.sum("change").alias("change")).where("change <> 0")

    so_far = Window.partitionBy("h").orderBy("into").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = moments.withColumn("level", F.sum("change").over(so_far)).groupBy("h").agg(
        F.max("level").alias("top"), F.sum("change").alias("net"), F.min("into").alias("first"),
        F.sum(F.col("change").cast("decimal(38,0)") * (F.lit(HOUR) - F.col("into"))).alias("time"),
    )
    # One row per calendar hour from here on.
    in_order = Window.orderBy("h")
    after = F.sum("net").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hours = hours.withColumns({"after": after, "next": F.lead("h").over(in_order)}).withColumn("before", F.col("after") - F.col("net"))
    top = F.col("before") + F.col("top")
    changed = hours.select(
        "h",
        F.when(F.col("first") == 0, top).otherwise(F.greatest(top, "before")).alias("peak"),
        (F.col("before").cast("decimal(38,0)") * HOUR + F.col("time")).alias("time"),
    )
    unchanged = hours.where("after > 0 AND next > h + 1").select(
        F.explode(F.sequence(F.col("h") + 1, F.col("next") - 1)).alias("h"), F.col("after").alias("peak"),
        (F.col("after").cast("decimal(38,0)") * HOUR).alias("time"),
    )
    return changed.unionByName(unchanged).where("peak > 0").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("h") / 24).cast("int")).alias("dt"),
        F.pmod("h", F.lit(24)).cast("tinyint").alias("hour"),
        F.col("peak").cast("long").alias("peak_trips"),
        ratio(F.col("time"), F.lit(HOUR), 4).alias("avg_trips"),
    )
