"""Trip versions over load runs and trips under way per hour, on made-up trips and on the odd tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import empty_staging, records
from tests.compare import rows_of
from tripyard import schemas
from tripyard.operators import history, merge, occupancy
from tripyard.plans import jobs, nightly
from tripyard.sources.tables import read_table

DAY = dt.datetime(2024, 1, 5)
FACT = "trip_start_timestamp timestamp_ntz, trip_seconds int"


def _record(run, trip, total):
    return {"run_id": run, "trip_id": trip, "trip_start_timestamp": "2024-01-05T08:00:00", "trip_total": total}


# Made up for the test: a replay with equal values, a return to earlier ones, two records in one run, a NULL.
LANDED = [
    _record(1, "a", "10"), _record(2, "a", "10.00"), _record(3, "a", "12"), _record(4, "a", "10"),
    _record(2, "b", "5") | {"page_offset": 0}, _record(2, "b", "6") | {"page_offset": 1000}, _record(4, "b", None), _record(3, None, "1"),
]


def test_history_has_one_row_per_change(spark, tmp_path):
    landed, tables = records(spark, LANDED), jobs.Tables(str(tmp_path / "h"))
    shown = lambda df: sorted((r["trip_id"], r["version"], r["from_run"], r["replaced_by_run"], r["trip_total"]) for r in df.collect())
    whole = nightly.keep_history(spark, landed, tables, empty_staging(spark))
    want = [
        ("a", 1, 1, 3, Decimal(10)), ("a", 2, 3, 4, Decimal(12)), ("a", 3, 4, None, Decimal(10)),
        ("b", 1, 2, 4, Decimal(6)), ("b", 2, 4, None, None),
    ]
    assert shown(whole) == want and whole.columns == history.HISTORY_COLUMNS
    assert shown(nightly.keep_history(spark, landed.where("run_id = 4"), tables, empty_staging(spark))) == want
    step = jobs.Tables(str(tmp_path / "runs"))
    for run in (1, 2, 3, 4):
        last = nightly.keep_history(spark, landed.where(F.col("run_id") == run), step, empty_staging(spark))
    assert shown(last) == want


def test_history_repeats_staging_as_it_stood(spark, data_root):
    landed, stored = (read_table(spark, f"{data_root}/odd", name) for name in ("trip_records", "stg_snapshot"))
    versions = history.add_runs(history.first_versions(stored), landed).cache()
    runs = sorted(r[0] for r in landed.select("run_id").distinct().collect())
    for run in (runs[0] - 1, runs[len(runs) // 2], runs[-1]):
        then = merge.upsert(stored, landed.where(F.col("run_id") <= run), F.lit(DAY)).select(*schemas.SOURCE_FIELDS)
        assert rows_of(history.staging_as_of(versions, run).collect()) == rows_of(then.collect())


def _by_moments(trips):
    """Peak and average per hour from walking through every second in which something changes."""
    trips = [(s, s + dt.timedelta(seconds=n)) for s, n in trips if s and n and n > 0]
    peak, time = Counter(), Counter()
    for start, end in trips:
        hour = start.replace(minute=0, second=0, microsecond=0)
        while hour < end:
            later = hour + dt.timedelta(hours=1)
            time[hour] += (min(end, later) - max(start, hour)) // dt.timedelta(microseconds=1)
            for moment in {max(start, hour), hour}:
                peak[hour] = max(peak[hour], sum(a <= moment < b for a, b in trips))
            hour = later
    places = lambda t: (Decimal(t) / 3_600_000_000).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return sorted((h.date(), h.hour, peak[h], places(time[h])) for h in time)


@pytest.mark.parametrize("seed", [1, 2])
def test_trips_under_way_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    trips = [(DAY + dt.timedelta(seconds=rng.randrange(0, 200_000, 300)), rng.choice([0, 60, 300, 900, 3600, 7200, None, -5])) for _ in range(200)]
    trips += [(DAY - dt.timedelta(days=9), 3 * 86_400 + 1), (None, 60), (dt.datetime(1969, 12, 31, 23, 30, 0, 500_000), 3600)]
    got = occupancy.trips_under_way(spark.createDataFrame(trips, FACT))
    assert sorted(map(tuple, got.collect())) == _by_moments(trips)


def test_a_trip_that_ends_as_the_next_starts_does_not_overlap(spark):
    trips = [(DAY + dt.timedelta(hours=7, minutes=30), 1800), (DAY + dt.timedelta(hours=8), 1800)]
    got = occupancy.trips_under_way(spark.createDataFrame(trips, FACT)).orderBy("hour").collect()
    assert [tuple(r) for r in got] == [(DAY.date(), 7, 1, Decimal("0.5000")), (DAY.date(), 8, 1, Decimal("0.5000"))]
    assert occupancy.trips_under_way(spark.createDataFrame([], FACT)).count() == 0
