"""Dashboard reports over the fact and KPI tables.

Every ratio is exact and rounded half-up once (see `tripyard.functions.ratios`)
and is NULL when its denominator is NULL, zero or negative. "Ticket" is revenue
divided by trips, trips without a total included. Company and payment labels
compare exactly, with NULL reported as 'Unknown'. Whole-table totals are
computed once by a one-row aggregate and used as constants, never by a join
against all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.coercion import has_key, typed_field
from tripyard.functions.literals import collect_scalar
from tripyard.functions.ratios import idiv, mean, ratio, share
from tripyard.operators.kpis import MONEY, company_label, money_sum, payment_label, trips
from tripyard.operators.ordering import positions
from tripyard.operators.staging import latest_per_key

TOP_K = 10
PERCENT = 99  # the percentile of the premium-trip threshold


def _ticket(rev: str = "_rev", n: str = "trips") -> Column:
    return ratio(F.col(rev), F.col(n), 4, num_scale=2)


def _weighted_speed(miles: str = "_miles", secs: str = "_secs") -> Column:
    """Sum of miles * 3600 over sum of seconds, each over its own non-NULL values."""
    return ratio(F.col(miles) * F.lit(3600), F.col(secs), 4, num_scale=3)


def metrics(fact: DataFrame, by: list[str | Column] | None = None) -> DataFrame:
    """Headline measures for any grouping of fact rows.

    trips, revenue_total, revenue_per_trip, tips_total, tip_rate,
    avg_trip_minutes, avg_speed_mph (mean of trip speeds), weighted_speed_mph
    (miles over hours) and revenue_per_mile.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in (by or [])]
    g = fact.groupBy(*keys).agg(
        trips(),
        F.sum("trip_total").alias("_rev"),
        F.sum("tips").alias("_tips"),
        F.sum("trip_seconds").alias("_secs"),
        F.count("trip_seconds").alias("_n_secs"),
        F.sum("trip_miles").alias("_miles"),
        F.sum("speed_mph").alias("_speed"),
        F.count("speed_mph").alias("_n_speed"),
    )
    names = [c for c in g.columns if not c.startswith("_") and c != "trips"]
    return g.select(
        *names,
        "trips",
        F.col("_rev").cast(MONEY).alias("revenue_total"),
        _ticket().alias("revenue_per_trip"),
        F.col("_tips").cast(MONEY).alias("tips_total"),
        share(F.col("_tips"), F.col("_rev")).alias("tip_rate"),
        ratio(F.col("_secs"), F.col("_n_secs") * 60, 4).alias("avg_trip_minutes"),
        mean(F.col("_speed"), F.col("_n_speed"), 4, value_scale=3).alias("avg_speed_mph"),
        _weighted_speed().alias("weighted_speed_mph"),
        ratio(F.col("_rev"), F.col("_miles"), 4, num_scale=2, den_scale=3).alias("revenue_per_mile"),
    )


def headline_metrics(fact: DataFrame) -> DataFrame:
    """One row over all trips: revenue, trips, ticket, tips, tip rate, minutes, speed, revenue per mile."""
    g = fact.agg(
        trips(),
        F.sum("trip_total").alias("_rev"),
        F.sum("tips").alias("_tips"),
        F.sum("trip_seconds").alias("_secs"),
        F.count("trip_seconds").alias("_n_secs"),
        F.sum("trip_miles").alias("_miles"),
    )
    return g.select(
        "trips",
        F.col("_rev").cast(MONEY).alias("revenue_total"),
        _ticket().alias("revenue_per_trip"),
        F.col("_tips").cast(MONEY).alias("tips_total"),
        share(F.col("_tips"), F.col("_rev")).alias("tip_rate"),
        ratio(F.col("_secs"), F.col("_n_secs") * 60, 4).alias("avg_trip_minutes"),
        _weighted_speed().alias("weighted_speed_mph"),
        ratio(F.col("_rev"), F.col("_miles"), 4, num_scale=2, den_scale=3).alias("revenue_per_mile"),
    )


def exact_percentile(
    fact: DataFrame, by: list[str], value: str = "trip_total", percent: int = PERCENT, name: str = "p99_exact"
) -> DataFrame:
    """The smallest value v per group with at least `percent`% of the group's non-NULL values <= v.

    That is the ceil(percent/100 * n)-th smallest; NULL when the group has no
    values. Values are first reduced to (group, value, count), so repeats are
    counted, not sorted, and the running counts come from a distributed ordering.
    Returns the group keys, `totals` (non-NULL values) and `name`.
    """
    groups = fact.groupBy(*by).agg(F.count(value).alias("totals"))
    hist = fact.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    ranked = positions(hist, [value], groups=by, weight="n")
    k = idiv(F.col("group_weight") * percent + (100 - 1), F.lit(100))
    hit = ranked.where((F.col("running_weight") - F.col("n") < k) & (F.col("running_weight") >= k))
    picked = hit.select(*by, F.col(value).alias("_p"))
    if not by:
        return groups.select(F.col("totals").cast("long"), collect_scalar(picked.select(F.max("_p"))).cast(MONEY).alias(name))
    cond = None
    for c in by:
        e = groups[c].eqNullSafe(picked[c])
        cond = e if cond is None else cond & e
    joined = groups.join(picked, cond, "left")
    return joined.select(*[groups[c] for c in by], F.col("totals").cast("long"), F.col("_p").cast(MONEY).alias(name))


def daily_p99(fact: DataFrame) -> DataFrame:
    """The true 99th percentile of each day's totals: the ceil(0.99 n)-th smallest."""
    return exact_percentile(fact.withColumnRenamed("trip_date", "dt"), ["dt"])


def daily_p99_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 99th percentile per day from a mergeable sketch; always an actual total.

    The rank error is at most n / accuracy, well inside 1% of the day's totals.
    """
    return fact.groupBy(F.col("trip_date").alias("dt")).agg(
        F.count("trip_total").alias("totals"),
        F.percentile_approx("trip_total", PERCENT / 100, accuracy).cast(MONEY).alias("p99_approx"),
    )


def revenue_trend(daily: DataFrame, days: int = 7) -> DataFrame:
    """Daily trips and revenue with trailing sums over the days dt-6 .. dt that have rows.

    Each daily row is sent to the 7 days whose window holds it and summed there,
    so no window runs over the whole calendar in one task.
    """
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "dt", "trips", "revenue_total"
    ).select(F.date_add("dt", F.col("_k")).alias("dt"), "trips", "revenue_total")
    sums = spread.groupBy("dt").agg(
        F.sum("trips").alias("trips_7d"), F.sum("revenue_total").alias("revenue_7d")
    )
    return daily.select("dt", "trips", "revenue_total").join(sums, "dt", "left").select(
        "dt", "trips", "revenue_total", F.col("trips_7d").cast("long"),
        F.col("revenue_7d").cast(MONEY).alias("revenue_7d"),
    )


def payment_mix(fact: DataFrame) -> DataFrame:
    """Share of trips and of revenue by payment type over the whole period."""
    g = fact.groupBy(payment_label().alias("payment_type")).agg(trips(), F.sum("trip_total").alias("_rev"))
    whole = Window.partitionBy()  # over the grouped rows, one per payment type
    g = g.withColumns({"_all_trips": F.sum("trips").over(whole), "_all_rev": F.sum("_rev").over(whole)})
    all_trips, all_rev = F.col("_all_trips"), F.col("_all_rev")
    return g.select(
        "payment_type", "trips", F.col("_rev").cast(MONEY).alias("revenue_total"),
        ratio(F.col("trips"), all_trips, 6).alias("trip_share"),
        share(F.col("_rev"), all_rev).alias("revenue_share"),
    )


def _company_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy(company_label().alias("company")).agg(
        money_sum("trip_total", "revenue_total"), trips()
    )


def _revenue_order() -> list[Column]:
    return [F.col("revenue_total").desc_nulls_last(), F.col("company").asc()]


def top_companies(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k companies with the most revenue; ties by name in code-point order."""
    top = _company_revenue(fact).orderBy(*_revenue_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*_revenue_order()))
    return top.select(rank.cast("int").alias("rank"), "company", "revenue_total", "trips")


def company_concentration(fact: DataFrame) -> DataFrame:
    """Rank, revenue share and cumulative share of every company."""
    ranked = positions(_company_revenue(fact), _revenue_order(), name="rank", weight="revenue_total")
    total = F.col("group_weight")
    return ranked.select(
        F.col("rank").cast("int"), "company", "revenue_total",
        share(F.col("revenue_total"), total).alias("share"),
        F.when(F.col("revenue_total").isNotNull(), share(F.col("running_weight"), total)).alias(
            "cumulative_share"
        ),
    )


def company_scorecard(fact: DataFrame) -> DataFrame:
    """Per-company trips, revenue, ticket, tip rate and speed, mean and time-weighted."""
    g = fact.groupBy(company_label().alias("company")).agg(
        trips(),
        F.sum("trip_total").alias("_rev"),
        F.sum("tips").alias("_tips"),
        F.sum("speed_mph").alias("_speed"),
        F.count("speed_mph").alias("_n_speed"),
        F.sum("trip_miles").alias("_miles"),
        F.sum("trip_seconds").alias("_secs"),
    )
    return g.select(
        "company", "trips", F.col("_rev").cast(MONEY).alias("revenue_total"),
        _ticket().alias("revenue_per_trip"),
        share(F.col("_tips"), F.col("_rev")).alias("tip_rate"),
        mean(F.col("_speed"), F.col("_n_speed"), 4, value_scale=3).alias("avg_speed_mph"),
        _weighted_speed().alias("weighted_speed_mph"),
        ratio(F.col("_rev"), F.col("_miles"), 4, num_scale=2, den_scale=3).alias("revenue_per_mile"),
    )


def hour_profile(fact: DataFrame) -> DataFrame:
    """Hour-of-day profile over all days, computed from trips, not from hourly averages."""
    g = fact.groupBy(F.col("trip_hour").alias("hour")).agg(
        trips(),
        F.sum("trip_total").alias("_rev"),
        F.sum("trip_seconds").alias("_secs"),
        F.count("trip_seconds").alias("_n_secs"),
        F.sum("speed_mph").alias("_speed"),
        F.count("speed_mph").alias("_n_speed"),
        F.sum("trip_miles").alias("_miles"),
    )
    return g.select(
        F.col("hour").cast("tinyint"), "trips", F.col("_rev").cast(MONEY).alias("revenue_total"),
        mean(F.col("_secs"), F.col("_n_secs"), 4).alias("avg_trip_seconds"),
        mean(F.col("_speed"), F.col("_n_speed"), 4, value_scale=3).alias("avg_speed_mph"),
        _weighted_speed().alias("weighted_speed_mph"),
    )


def iso_weekday(c: Column) -> Column:
    """ISO day of week: 1 = Monday to 7 = Sunday."""
    return (F.weekday(c) + 1).cast("int")


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Revenue and trips per ISO weekday over the daily rows."""
    g = daily.groupBy(iso_weekday(F.col("dt")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("trips").alias("trips"), F.sum("revenue_total").alias("_rev")
    )
    return g.select(
        "weekday", "days", F.col("trips").cast("long"), F.col("_rev").cast(MONEY).alias("revenue_total"),
        ratio(F.col("_rev"), F.col("days"), 4, num_scale=2).alias("avg_daily_revenue"),
    )


def _zone_totals(zone: DataFrame) -> DataFrame:
    return zone.groupBy("zone_type", "community_area").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("revenue_total").cast(MONEY).alias("revenue_total")
    )


def top_zones(zone: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k busiest areas per zone role by trips; ties by area ascending.

    row_number() <= k per role plans as a partial group limit before the shuffle.
    """
    w = Window.partitionBy("zone_type").orderBy(F.col("trips").desc(), F.col("community_area").asc())
    ranked = _zone_totals(zone).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "zone_type", F.col("rank").cast("int"), "community_area", "trips", "revenue_total"
    )


def zone_ticket(zone: DataFrame) -> DataFrame:
    """Ticket per zone role and area over the whole period, as a ratio of sums."""
    return _zone_totals(zone).select(
        "zone_type", "community_area", "trips", "revenue_total",
        ratio(F.col("revenue_total"), F.col("trips"), 4, num_scale=2).alias("ticket"),
    )


def geo_demand(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup and per dropoff centroid point."""
    def point(role: str) -> Column:
        return F.struct(
            F.lit(role).alias("zone_type"),
            F.col(f"{role}_centroid_latitude").alias("latitude"),
            F.col(f"{role}_centroid_longitude").alias("longitude"),
        )

    pts = fact.select("trip_total", F.explode(F.array(point("pickup"), point("dropoff"))).alias("p"))
    pts = pts.select("trip_total", "p.*").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return pts.groupBy("zone_type", "latitude", "longitude").agg(
        trips(), money_sum("trip_total", "revenue_total")
    )


def _with_threshold(fact: DataFrame, p99: DataFrame) -> DataFrame:
    """Fact rows with their day's p99_exact; the per-day table has one row per calendar day."""
    th = F.broadcast(p99.where(F.col("p99_exact").isNotNull()).select(
        F.col("dt").alias("trip_date"), "p99_exact"
    ))
    return fact.where(F.col("trip_total").isNotNull()).join(th, "trip_date")


def premium_trips(fact: DataFrame, p99: DataFrame) -> DataFrame:
    """Trips whose total is strictly above their day's true 99th percentile."""
    rows = _with_threshold(fact, p99).where(F.col("trip_total") > F.col("p99_exact"))
    return rows.select(
        "trip_id", "trip_date", "company", "payment_type", "trip_total", "p99_exact",
        (F.col("trip_total") - F.col("p99_exact")).cast(MONEY).alias("excess"),
    )


def premium_summary(fact: DataFrame, p99: DataFrame) -> DataFrame:
    """Per day: trips above the day's p99 and their share of the day's revenue."""
    rows = _with_threshold(fact, p99)
    above = F.col("trip_total") > F.col("p99_exact")
    g = rows.groupBy(F.col("trip_date").alias("dt"), "p99_exact").agg(
        F.count(F.when(above, 1)).alias("premium_trips"),
        F.sum(F.when(above, F.col("trip_total"))).alias("_prem"),
        F.sum("trip_total").alias("_rev"),
    )
    prem = F.coalesce(F.col("_prem"), F.lit(0))
    return g.select(
        "dt", "p99_exact", "premium_trips", prem.cast(MONEY).alias("premium_revenue"),
        share(prem, F.col("_rev")).alias("premium_share"),
    )


def _period_change(daily: DataFrame, period: Column, name: str, prev_of: Column) -> DataFrame:
    g = daily.groupBy(period.alias(name)).agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("revenue_total").cast(MONEY).alias("revenue_total")
    )
    prev = g.select(
        prev_of.alias(name), F.col("trips").alias("prev_trips"), F.col("revenue_total").alias("prev_revenue")
    )
    j = g.join(prev, name, "left")
    return j.select(
        name, "trips", "revenue_total", "prev_trips", "prev_revenue",
        ratio(F.col("trips") - F.col("prev_trips"), F.col("prev_trips"), 6).alias("trips_change"),
        ratio(F.col("revenue_total") - F.col("prev_revenue"), F.col("prev_revenue"), 6,
              num_scale=2, den_scale=2).alias("revenue_change"),
    )


def month_over_month(daily: DataFrame) -> DataFrame:
    """Each calendar month against the month before; NULL when that month has no rows."""
    return _period_change(daily, F.trunc("dt", "month"), "month", F.add_months(F.col("month"), 1))


def week_over_week(daily: DataFrame) -> DataFrame:
    """Each Monday-to-Sunday week against the week before."""
    return _period_change(daily, F.trunc("dt", "week"), "week_start", F.date_add(F.col("week_start"), 7))


def weekday_hour_demand(fact: DataFrame) -> DataFrame:
    """Heat map by ISO weekday and hour, with trips per such day."""
    g = fact.groupBy(iso_weekday(F.col("trip_date")).alias("weekday"), F.col("trip_hour").alias("hour")).agg(
        trips(), money_sum("trip_total", "revenue_total")
    )
    days = (
        fact.select("trip_date").distinct()
        .groupBy(iso_weekday(F.col("trip_date")).alias("weekday")).agg(F.count(F.lit(1)).alias("_days"))
    )
    # At most seven rows, one per weekday.
    return g.join(F.broadcast(days), "weekday").select(
        "weekday", F.col("hour").cast("tinyint"), "trips", "revenue_total",
        ratio(F.col("trips"), F.col("_days"), 4).alias("avg_trips_per_day"),
    )


def zone_flows(fact: DataFrame) -> DataFrame:
    """Origin-destination matrix of community areas: trips, revenue and ticket per pair."""
    rows = fact.where(F.col("pickup_community_area").isNotNull() & F.col("dropoff_community_area").isNotNull())
    g = rows.groupBy(
        F.col("pickup_community_area").alias("pickup_area"), F.col("dropoff_community_area").alias("dropoff_area")
    ).agg(trips(), F.sum("trip_total").alias("_rev"))
    return g.select("pickup_area", "dropoff_area", "trips", F.col("_rev").cast(MONEY).alias("revenue_total"),
                    _ticket().alias("ticket"))


def company_monthly_share(fact: DataFrame) -> DataFrame:
    """Each company's share of its month's revenue."""
    month = F.trunc("trip_date", "month")
    g = fact.groupBy(month.alias("month"), company_label().alias("company")).agg(
        trips(), F.sum("trip_total").alias("_rev")
    )
    totals = g.groupBy("month").agg(F.sum("_rev").alias("_month_rev"))
    # One row per calendar month.
    return g.join(F.broadcast(totals), "month").select(
        "month", "company", "trips", F.col("_rev").cast(MONEY).alias("revenue_total"),
        share(F.col("_rev"), F.col("_month_rev")).alias("share"),
    )


def tip_behaviour(fact: DataFrame) -> DataFrame:
    """Tips, tip rate and share of trips that tipped, per payment type."""
    g = fact.groupBy(payment_label().alias("payment_type")).agg(
        trips(), F.sum("tips").alias("_tips"), F.sum("trip_total").alias("_rev"),
        F.count(F.when(F.col("tips") > 0, 1)).alias("_tipped"),
    )
    return g.select(
        "payment_type", "trips", F.col("_tips").cast(MONEY).alias("tips_total"),
        F.col("_rev").cast(MONEY).alias("revenue_total"),
        share(F.col("_tips"), F.col("_rev")).alias("tip_rate"),
        ratio(F.col("_tipped"), F.col("trips"), 6).alias("tipped_share"),
    )


def company_daily_kpis(fact: DataFrame) -> DataFrame:
    """Trips, revenue, tips and ticket per company and day."""
    g = fact.groupBy(F.col("trip_date").alias("dt"), company_label().alias("company")).agg(
        trips(), F.sum("trip_total").alias("_rev"), F.sum("tips").alias("_tips")
    )
    return g.select("dt", "company", "trips", F.col("_rev").cast(MONEY).alias("revenue_total"),
                    F.col("_tips").cast(MONEY).alias("tips_total"), _ticket().alias("revenue_per_trip"))


PARTS = ["fare", "tips", "tolls", "extras"]


def revenue_components(fact: DataFrame) -> DataFrame:
    """Per day: component sums and trips whose total disagrees with fare + tips + tolls + extras."""
    amounts = [*PARTS, "trip_total"]
    complete = F.lit(True)
    for c in amounts:
        complete = complete & F.col(c).isNotNull()
    parts_sum = F.col("fare") + F.col("tips") + F.col("tolls") + F.col("extras")
    return fact.groupBy(F.col("trip_date").alias("dt")).agg(
        money_sum("fare", "fare_total"), money_sum("tips", "tips_total"), money_sum("tolls", "tolls_total"),
        money_sum("extras", "extras_total"), money_sum("trip_total", "revenue_total"),
        F.count(F.when(complete & (F.col("trip_total") != parts_sum), 1)).alias("mismatched_trips"),
        F.count(F.when(~complete, 1)).alias("incomplete_trips"),
    )


def kpi_reconciliation(
    daily: DataFrame, hourly: DataFrame, payment: DataFrame, zone: DataFrame, fact: DataFrame
) -> DataFrame:
    """Per day and check: a figure of the daily table or the fact against the sum of another KPI table."""
    h = hourly.groupBy("dt").agg(F.sum("trips").alias("h_trips"), F.sum("revenue_total").alias("h_rev"))
    p = payment.groupBy("dt").agg(F.sum("trips").alias("p_trips"), F.sum("revenue_total").alias("p_rev"))
    z = zone.groupBy("dt").agg(
        F.sum(F.when(F.col("zone_type") == "pickup", F.col("trips"))).alias("z_pick"),
        F.sum(F.when(F.col("zone_type") == "dropoff", F.col("trips"))).alias("z_drop"),
    )
    f = fact.groupBy(F.col("trip_date").alias("dt")).agg(
        F.count("pickup_community_area").alias("f_pick"), F.count("dropoff_community_area").alias("f_drop")
    )
    j = daily.select("dt", "trips", "revenue_total")
    for other in (h, p, z, f):
        j = j.join(other, "dt", "left")
    checks = [
        ("hourly_trips", "trips", "h_trips"), ("hourly_revenue", "revenue_total", "h_rev"),
        ("payment_trips", "trips", "p_trips"), ("payment_revenue", "revenue_total", "p_rev"),
        ("pickup_trips", "f_pick", "z_pick"), ("dropoff_trips", "f_drop", "z_drop"),
    ]
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(e).cast(MONEY).alias("expected"),
                 F.col(a).cast(MONEY).alias("actual"))
        for n, e, a in checks
    ])).alias("c")
    out = j.select("dt", rows).select("dt", "c.*")
    return out.withColumn("ok", F.col("expected").eqNullSafe(F.col("actual")))


def revenue_restatements(stored: DataFrame, records: DataFrame) -> DataFrame:
    """How each load run changed the trips and revenue of each day.

    Staging before the first run is `stored`; each run then replaces trips with its latest
    records. A trip's versions form a chain: each takes its predecessor out of one day and
    adds itself to another. The changes summed over the runs give each day's figures, so
    the records are read once, not once per run. Only changed days have a row.
    """
    keyed = records.where(has_key(F.col("trip_id")))
    typed = keyed.select(*schemas.RECORD_ORDER, *[typed_field(f).alias(f) for f in ("trip_id", "trip_start_timestamp", "trip_total")])
    last = latest_per_key(typed, schemas.RECORD_ORDER, key=("trip_id", "run_id"), fields=["trip_id", "run_id", "trip_start_timestamp", "trip_total"])
    first = stored.select("trip_id", F.lit(None).cast("long").alias("run_id"), "trip_start_timestamp", "trip_total")
    version = F.struct(F.to_date("trip_start_timestamp").alias("dt"), F.col("trip_total").alias("total"))
    chain = Window.partitionBy("trip_id").orderBy(F.col("run_id").asc_nulls_first())
    versions = last.unionByName(first).select("trip_id", "run_id", version.alias("new")).withColumn("old", F.lag("new").over(chain))
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))
    moves = versions.select("run_id", F.explode(sides).alias("m")).select("run_id", "m.sign", "m.v.dt", "m.v.total").where("dt is not null")
    changes = moves.groupBy("run_id", "dt").agg(
        F.sum("sign").alias("trips_change"),
        F.coalesce(F.sum(F.col("total") * F.col("sign")), F.lit(0)).cast("decimal(38,2)").alias("revenue_change"),
        F.sum(F.when(F.col("total").isNotNull(), F.col("sign")).otherwise(0)).alias("totals_change"),
    )
    # One row per run and day from here on.
    so_far = Window.partitionBy("dt").orderBy(F.col("run_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = changes.withColumns({c: F.sum(f"{c}_change").over(so_far) for c in ("trips", "revenue", "totals")})
    had_totals, has_totals = F.col("totals") - F.col("totals_change") > 0, F.col("totals") > 0
    changed = (F.col("trips_change") != 0) | (F.col("revenue_change") != 0) | (had_totals != has_totals)
    return days.where(F.col("run_id").isNotNull() & changed).select(
        "run_id", "dt", F.col("trips").cast("long").alias("trips"),
        F.when(has_totals, F.col("revenue")).cast(MONEY).alias("revenue_total"),
        F.col("trips_change").cast("long").alias("trips_change"),
        F.col("revenue_change").cast(MONEY).alias("revenue_change"),
    )
