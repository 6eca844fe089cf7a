"""The four KPI tables the dashboards read, and the ranking behind the daily p99 label.

All KPI tables aggregate fact rows, so each is one column-pruned scan with a
partial and a final aggregate and a single shuffle on its small group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.ratios import idiv, mean, ratio
from tripyard.operators.ordering import positions

MONEY = "decimal(18,2)"
P99_MIN_TOTALS = 100  # fewer non-NULL totals than this give a NULL p99_trip_total


def trips() -> Column:
    return F.count(F.lit(1)).alias("trips")


def money_sum(col: str, name: str) -> Column:
    return F.sum(col).cast(MONEY).alias(name)


def payment_label(col: str = "payment_type") -> Column:
    """Payment type with NULL reported as 'Unknown' (merging with that literal)."""
    return F.coalesce(F.col(col), F.lit("Unknown"))


def company_label(col: str = "company") -> Column:
    """Company with NULL reported as 'Unknown'."""
    return F.coalesce(F.col(col), F.lit("Unknown"))


def daily_sums(fact: DataFrame) -> DataFrame:
    """Per trip_date: the additive sums and counts behind the daily KPIs, plus the largest total."""
    return fact.groupBy(F.col("trip_date").alias("dt")).agg(
        trips(),
        F.sum("trip_total").alias("_rev"),
        F.count("trip_total").alias("_n_total"),
        F.sum("tips").alias("_tips"),
        F.count("tips").alias("_n_tips"),
        F.sum("trip_miles").alias("_miles"),
        F.count("trip_miles").alias("_n_miles"),
        F.sum("trip_seconds").alias("_secs"),
        F.count("trip_seconds").alias("_n_secs"),
        F.sum("speed_mph").alias("_speed"),
        F.count("speed_mph").alias("_n_speed"),
        F.max("trip_total").alias("_max_total"),
    )


def daily_from_sums(g: DataFrame, refreshed_at: Column) -> DataFrame:
    """The daily KPI columns from `daily_sums` rows (or sums kept up to date another way).

    p99_trip_total is the day's largest total when it has at least 100 non-NULL
    totals, else NULL: a gated maximum, which is what the top one of 100
    equal-count buckets yields, not a percentile.
    """
    rev = F.when(F.col("_n_total") > 0, F.col("_rev"))
    tips = F.when(F.col("_n_tips") > 0, F.col("_tips"))
    return g.select(
        "dt",
        F.col("trips").cast("long").alias("trips"),
        rev.cast(MONEY).alias("revenue_total"),
        ratio(rev, F.col("trips"), 4, num_scale=2).alias("revenue_per_trip"),
        tips.cast(MONEY).alias("tips_total"),
        ratio(tips, rev, 6, num_scale=2, den_scale=2).alias("tip_rate"),
        mean(F.col("_miles"), F.col("_n_miles"), 4, value_scale=3).alias("avg_trip_miles"),
        mean(F.col("_secs"), F.col("_n_secs"), 4).alias("avg_trip_seconds"),
        mean(F.col("_speed"), F.col("_n_speed"), 4, value_scale=3).alias("avg_speed_mph"),
        F.when(F.col("_n_total") >= P99_MIN_TOTALS, F.col("_max_total")).cast(MONEY).alias("p99_trip_total"),
        refreshed_at.cast("timestamp_ntz").alias("refreshed_at"),
    )


def daily_kpis(fact: DataFrame, refreshed_at: Column) -> DataFrame:
    """One row per trip_date: trips, revenue, ticket, tips, tip rate, means and the gated max."""
    return daily_from_sums(daily_sums(fact), refreshed_at)


def hourly_kpis(fact: DataFrame) -> DataFrame:
    """One row per (trip_date, trip_hour): trips, revenue, mean duration and mean per-trip speed."""
    g = fact.groupBy(F.col("trip_date").alias("dt"), F.col("trip_hour").alias("hour")).agg(
        trips(),
        F.sum("trip_total").alias("_rev"),
        F.sum("trip_seconds").alias("_secs"),
        F.count("trip_seconds").alias("_n_secs"),
        F.sum("speed_mph").alias("_speed"),
        F.count("speed_mph").alias("_n_speed"),
    )
    return g.select(
        "dt",
        F.col("hour").cast("tinyint").alias("hour"),
        "trips",
        F.col("_rev").cast(MONEY).alias("revenue_total"),
        mean(F.col("_secs"), F.col("_n_secs"), 4).alias("avg_trip_seconds"),
        mean(F.col("_speed"), F.col("_n_speed"), 4, value_scale=3).alias("avg_speed_mph"),
    )


def payment_kpis(fact: DataFrame) -> DataFrame:
    """Trips and revenue per date and payment type; text compares exactly."""
    return fact.groupBy(F.col("trip_date").alias("dt"), payment_label().alias("payment_type")).agg(
        trips(), money_sum("trip_total", "revenue_total")
    )


def zone_rows(fact: DataFrame, *extra: str) -> DataFrame:
    """Fact rows once per zone role ('pickup', 'dropoff') with a non-NULL area of that role."""
    roles = fact.select(
        *extra,
        "trip_total",
        F.col("pickup_community_area").alias("pickup"),
        F.col("dropoff_community_area").alias("dropoff"),
    ).unpivot([*extra, "trip_total"], ["pickup", "dropoff"], "zone_type", "community_area")
    return roles.where(F.col("community_area").isNotNull())


def zone_kpis(fact: DataFrame) -> DataFrame:
    """Trips and revenue per date, zone role and community area.

    A trip counts once per role with its full revenue, so compare only within one zone_type.
    """
    return (
        zone_rows(fact.withColumnRenamed("trip_date", "dt"), "dt")
        .groupBy("dt", "zone_type", "community_area")
        .agg(trips(), money_sum("trip_total", "revenue_total"))
    )


def ntile_buckets(fact: DataFrame, buckets: int = 100) -> DataFrame:
    """Each day's non-NULL totals in `buckets` ordered equal-count buckets.

    Ordered by trip_total then trip_id; with n rows every bucket holds n div 100
    rows and the first n mod 100 buckets one more, as NTILE numbers them.
    """
    rows = fact.where(F.col("trip_total").isNotNull()).select("trip_id", "trip_date", "trip_total")
    ranked = positions(rows, ["trip_total", "trip_id"], groups=["trip_date"])
    n, pos = F.col("group_rows"), F.col("position")
    q = idiv(n, F.lit(buckets))
    r = n - q * buckets
    big = r * (q + 1)
    bucket = F.when(pos <= big, idiv(pos - 1, q + 1) + 1).when(
        q > 0, r + idiv(pos - 1 - big, q) + 1
    )
    return ranked.select("trip_id", "trip_date", "trip_total", bucket.cast("int").alias("bucket"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table, one row each, 0 for an empty table."""
    counted = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        counted = one if counted is None else counted.unionByName(one)
    return counted
