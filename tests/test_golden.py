"""Hand-worked edge cases: dirty records typed, staged and aggregated into the KPI tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.builders import empty_staging, records
from tripyard.operators import fact as fact_ops
from tripyard.operators import kpis, merge, reports, staging

LOAD_TIME = dt.datetime(2024, 1, 3, 7, 0, 0)

# Seven landed records, made up for the test, in arrival order; the last replaces the first,
# company included.
GOLDEN = [
    {"trip_id": "a", "trip_start_timestamp": "2024-01-01T08:00:00.000", "trip_seconds": "600", "trip_miles": "2.5",
     "pickup_community_area": "8", "dropoff_community_area": "32", "payment_type": "Cash", "company": "A",
     "tips": "0", "trip_total": "10"},
    {"trip_id": "b", "trip_start_timestamp": "2024-01-01T08:15:00Z", "trip_seconds": "1800", "trip_miles": "15",
     "pickup_community_area": "76", "dropoff_community_area": "8", "payment_type": "Credit Card", "company": "A",
     "tips": "8", "trip_total": "50", "extra_fields": '{"extra_field": {"x": 1}}'},
    {"trip_id": "c", "trip_start_timestamp": "2024-01-01T23:45:00-06:00", "trip_seconds": "0", "trip_miles": "1",
     "pickup_community_area": "8", "company": "B", "tips": "1"},
    {"trip_id": "d", "trip_start_timestamp": "2024-01-02T00:00:00.000", "trip_seconds": "abc", "trip_miles": "3",
     "dropoff_community_area": "8", "payment_type": "Unknown", "tips": "0", "trip_total": "0"},
    {"trip_id": "e", "trip_start_timestamp": "2024-01-02T00:00:00.000", "trip_seconds": "900.0", "trip_miles": "NaN",
     "pickup_community_area": "32", "dropoff_community_area": "32", "company": "B", "trip_total": "0"},
    {"trip_id": "f", "trip_start_timestamp": "junk", "trip_seconds": "300", "trip_miles": "1", "payment_type": "Cash",
     "trip_total": "5"},
    {"trip_id": "a", "trip_start_timestamp": "2024-01-01T08:00:00.000", "trip_seconds": "600", "trip_miles": "2.5",
     "pickup_community_area": "8", "dropoff_community_area": "32", "payment_type": "Cash", "tips": "2",
     "trip_total": "12"},
]


@pytest.fixture(scope="module")
def golden_fact(spark):
    staged, aside = staging.stage_records(records(spark, GOLDEN), F.lit(LOAD_TIME))
    assert staged.count() == 6 and aside.count() == 0
    merged = merge.upsert(empty_staging(spark), records(spark, GOLDEN), F.lit(LOAD_TIME))
    assert merged.count() == 6
    return fact_ops.build_fact(merged)


def test_fact_rows_and_speeds(golden_fact):
    rows = {r.trip_id: r for r in golden_fact.collect()}
    assert sorted(rows) == ["a", "b", "c", "d", "e"]
    assert rows["a"].speed_mph == D("15.000") and rows["b"].speed_mph == D("30.000")
    assert all(rows[k].speed_mph is None for k in "cde")
    assert rows["a"].company is None and rows["a"].trip_total == D("12.00")
    assert rows["c"].trip_start_timestamp == dt.datetime(2024, 1, 1, 23, 45)
    assert rows["e"].trip_seconds == 900 and rows["e"].trip_miles is None
    assert rows["d"].trip_seconds is None


def _tuples(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily(golden_fact):
    got = _tuples(kpis.daily_kpis(golden_fact, F.lit(LOAD_TIME)).drop("refreshed_at"))
    assert got == [
        (dt.date(2024, 1, 1), 3, D("62.00"), D("20.6667"), D("11.00"), D("0.177419"), D("6.1667"),
         D("800.0000"), D("22.5000"), None),
        (dt.date(2024, 1, 2), 2, D("0.00"), D("0.0000"), D("0.00"), None, D("3.0000"), D("900.0000"), None, None),
    ]


def test_hourly(golden_fact):
    assert _tuples(kpis.hourly_kpis(golden_fact)) == [
        (dt.date(2024, 1, 1), 8, 2, D("62.00"), D("1200.0000"), D("22.5000")),
        (dt.date(2024, 1, 1), 23, 1, None, D("0.0000"), None),
        (dt.date(2024, 1, 2), 0, 2, D("0.00"), D("900.0000"), None),
    ]


def test_payment(golden_fact):
    assert _tuples(kpis.payment_kpis(golden_fact)) == [
        (dt.date(2024, 1, 1), "Cash", 1, D("12.00")),
        (dt.date(2024, 1, 1), "Credit Card", 1, D("50.00")),
        (dt.date(2024, 1, 1), "Unknown", 1, None),
        (dt.date(2024, 1, 2), "Unknown", 2, D("0.00")),
    ]


def test_zone(golden_fact):
    assert _tuples(kpis.zone_kpis(golden_fact)) == sorted([
        (dt.date(2024, 1, 1), "pickup", 8, 2, D("12.00")),
        (dt.date(2024, 1, 1), "pickup", 76, 1, D("50.00")),
        (dt.date(2024, 1, 1), "dropoff", 8, 1, D("50.00")),
        (dt.date(2024, 1, 1), "dropoff", 32, 1, D("12.00")),
        (dt.date(2024, 1, 2), "pickup", 32, 1, D("0.00")),
        (dt.date(2024, 1, 2), "dropoff", 8, 1, D("0.00")),
        (dt.date(2024, 1, 2), "dropoff", 32, 1, D("0.00")),
    ])


def test_weighted_speed_differs_from_mean(golden_fact):
    day1 = golden_fact.where(F.col("trip_date") == dt.date(2024, 1, 1))
    row = reports.hour_profile(day1.where(F.col("trip_hour") == 8)).first()
    # 17.5 miles over 2400 seconds, against a mean of the two per-trip speeds.
    assert row.weighted_speed_mph == D("26.2500") and row.avg_speed_mph == D("22.5000")
    head = reports.headline_metrics(day1).first()
    # 18.5 miles over 2400 seconds, the zero-second trip's mile included.
    assert head.weighted_speed_mph == D("27.7500")
