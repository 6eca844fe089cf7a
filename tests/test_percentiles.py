"""The daily percentile jobs and the bucket numbering against brute-force definitions."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tripyard.operators import kpis, reports


def _fact(spark, totals_by_day):
    rows = []
    for day, totals in totals_by_day.items():
        for i, t in enumerate(totals):
            rows.append((f"{day}-{i:05d}", day, None if t is None else D(t)))
    return spark.createDataFrame(rows, "trip_id string, trip_date date, trip_total decimal(10,2)")


@pytest.mark.parametrize("n,gated,exact", [(1, None, 1), (99, None, 99), (100, 100, 99), (250, 250, 248),
                                           (1000, 1000, 990)])
def test_gated_max_and_true_p99(spark, n, gated, exact):
    day = dt.date(2024, 1, 1)
    fact = _fact(spark, {day: [str(v) for v in range(1, n + 1)]})
    p99 = reports.daily_p99(fact).first()
    assert p99.p99_exact == D(exact) and p99.totals == n
    full = fact.withColumns({"tips": F.lit(None).cast("decimal(10,2)"), "trip_miles": F.lit(None).cast("decimal(10,3)"),
                             "trip_seconds": F.lit(None).cast("int"), "speed_mph": F.lit(None).cast("decimal(10,3)")})
    daily = kpis.daily_kpis(full, F.current_timestamp()).first()
    assert daily.p99_trip_total == (None if gated is None else D(gated))


def test_p99_with_repeats_nulls_and_empty_days(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    totals = ["5.00"] * 150 + ["7.50"] * 40 + [None] * 10 + ["-3.00"] * 5
    fact = _fact(spark, {d1: totals, d2: [None, None]})
    got = {r.dt: (r.totals, r.p99_exact) for r in reports.daily_p99(fact).collect()}
    values = sorted(D(t) for t in totals if t is not None)
    k = math.ceil(0.99 * len(values))
    assert got[d1] == (len(values), values[k - 1])
    assert got[d2] == (0, None)


def test_approx_p99_rank_within_one_percent(spark):
    import random
    rnd = random.Random(3)
    days = {dt.date(2024, 1, d): [f"{rnd.randint(0, 500000) / 100:.2f}" for _ in range(rnd.randint(50, 3000))]
            for d in range(1, 6)}
    fact = _fact(spark, days)
    for r in reports.daily_p99_approx(fact).collect():
        values = sorted(D(t) for t in days[r.dt])
        n = len(values)
        target = math.ceil(0.99 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.p99_approx]
        assert ranks, "the estimate must be an actual total"
        assert min(abs(x - target) for x in ranks) <= 0.01 * n


def test_ntile_matches_sql_ntile(spark):
    d1 = dt.date(2024, 1, 1)
    fact = _fact(spark, {d1: [f"{(i * 37) % 101}.00" for i in range(257)], dt.date(2024, 1, 2): ["1.00"] * 7})
    got = {r.trip_id: r.bucket for r in kpis.ntile_buckets(fact).collect()}
    fact.createOrReplaceTempView("ntile_input")
    exp = spark.sql("SELECT trip_id, ntile(100) OVER (PARTITION BY trip_date ORDER BY trip_total, trip_id) AS b "
                    "FROM ntile_input WHERE trip_total IS NOT NULL").collect()
    assert got == {r.trip_id: r.b for r in exp}


def test_exact_percentile_by_any_grouping(spark):
    import random

    rnd = random.Random(11)
    rows = [(rnd.choice(["x", "y", None]), D(f"{rnd.randint(-100, 900) / 10:.2f}") if rnd.random() > 0.1 else None)
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "grp string, trip_total decimal(10,2)")
    got = {r.grp: (r.totals, r.p90) for r in reports.exact_percentile(df, ["grp"], percent=90, name="p90").collect()}
    for g in ["x", "y", None]:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        assert got[g] == (len(vals), vals[math.ceil(0.9 * len(vals)) - 1])
    whole = reports.exact_percentile(df, [], percent=50, name="median").first()
    vals = sorted(v for _, v in rows if v is not None)
    assert whole.median == vals[math.ceil(0.5 * len(vals)) - 1]


def test_metrics_for_any_grouping_reconcile_with_headline(spark, data_root):
    from tripyard.plans.inputs import TripTables

    fact = TripTables(spark, f"{data_root}/sf0.001").fact()
    by_hour = reports.metrics(fact, ["trip_hour"])
    total = by_hour.agg(F.sum("trips").alias("t"), F.sum("revenue_total").alias("r")).first()
    head = reports.headline_metrics(fact).first()
    assert total.t == head.trips and total.r == head.revenue_total
    overall = reports.metrics(fact).first()
    assert overall.weighted_speed_mph == head.weighted_speed_mph and overall.tip_rate == head.tip_rate
