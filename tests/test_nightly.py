"""The nightly run, reloads and refreshes over one shared store, on made-up trips and on the odd tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.builders import empty_staging, records
from tests.compare import rows_of
from tripyard import schemas
from tripyard.operators import fact as fact_ops
from tripyard.operators import kpis, merge, reports
from tripyard.operators import state as state_ops
from tripyard.plans import jobs, nightly
from tripyard.sinks import snapshots
from tripyard.sinks.keyed_table import KeyedTable

NOW = dt.datetime(2024, 2, 1, 6)
LATER = dt.datetime(2024, 2, 2, 6)
LINE_SCHEMA = "line_id long, run_id long, since_date string, page_offset long, line_no int, line string"


def _trip(trip_id, start, total, **more):
    return {"trip_id": trip_id, "trip_start_timestamp": start, "trip_total": total, **more}


# Made up for the test. The pages' runs have far higher numbers than the archive's.
PAGES = [
    _trip("both", "2024-01-05T08:00:00", "10", run_id=900), _trip("page", "2024-01-05T09:00:00", "20", run_id=901),
    _trip("old", "2023-12-31T09:00:00", "5", run_id=902), _trip(None, "2024-01-05T09:00:00", "7", run_id=903),
]
LINES = [_trip("both", "2024-01-06T08:00:00", 11.50), _trip("line", "2024-01-06T10:00:00", 4), _trip("", "2024-01-06T10:00:00", 4)]


def _inputs(spark):
    lines = [(i, 1, "2024-01-01", 0, i, json.dumps(x)) for i, x in enumerate(LINES)] + [(9, 1, "2024-01-01", 0, 9, "{broken")]
    state = spark.createDataFrame([("pages", dt.datetime(2024, 1, 1), None, None, None)], schemas.STATE_SCHEMA)
    return ("pages", records(spark, PAGES)), ("lines", spark.createDataFrame(lines, LINE_SCHEMA)), state


def _run(spark, root, now=NOW):
    pages, lines, state = _inputs(spark)
    tables = jobs.Tables(str(root))
    nightly.nightly_run(spark, pages, lines, tables, F.lit(now), empty_staging(spark), state)
    return tables


def _tables(spark, tables):
    """Every table without the columns that hold load times."""
    found = {**jobs.stored_tables(spark, tables)}
    return {n: rows_of(df.drop("ingested_at", "refreshed_at", "last_run_at").collect()) for n, df in found.items()}


def test_nightly_run_loads_both_datasets_into_one_staging(spark, tmp_path):
    tables = _run(spark, tmp_path / "a")
    daily = {r["dt"].isoformat(): (r["trips"], str(r["revenue_total"])) for r in snapshots.read(spark, tables.path("daily_kpis")).collect()}
    assert daily == {"2024-01-05": (1, "20.00"), "2024-01-06": (2, "15.50")}  # the archive's row of "both" wins
    state = {r["dataset"]: r["last_watermark_ts"] for r in snapshots.read(spark, tables.state).collect()}
    assert state == {"pages": dt.datetime(2024, 1, 5, 9), "lines": dt.datetime(2024, 1, 6, 10)}
    assert sorted(r["reason"] for r in snapshots.read(spark, tables.path("quarantine")).collect()) == ["invalid_json", "missing_key"]
    assert [r["reason"] for r in snapshots.read(spark, tables.path("set_aside")).collect()] == ["missing_key"]
    counts = {r["table_name"]: r["row_count"] for r in snapshots.read(spark, tables.path("table_counts")).collect()}
    assert counts["fact_trips"] == 3 and counts["daily_kpis"] == 2
    before = _tables(spark, tables)
    _run(spark, tmp_path / "a", LATER)
    assert _tables(spark, tables) == before


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    """The tables of a run that nothing stops."""
    return _tables(spark, _run(spark, tmp_path_factory.mktemp("clean")))


@pytest.mark.parametrize("stop_at", [5, 7, 10])
def test_a_stopped_nightly_run_is_run_again(spark, tmp_path, monkeypatch, clean, stop_at):
    """The run stops before a watermark's commit or between the KPI tables, as if the cluster had gone."""
    written, write = [], snapshots.write

    def failing(*args, **kwargs):
        written.append(args)
        if len(written) == stop_at:
            raise RuntimeError("stopped")
        return write(*args, **kwargs)

    monkeypatch.setattr(snapshots, "write", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        _run(spark, tmp_path / "again")
    monkeypatch.setattr(snapshots, "write", write)
    assert _tables(spark, _run(spark, tmp_path / "again")) == clean


def test_reload_takes_the_latest_of_all_records(spark, tmp_path):
    rows = [
        _trip("moved", "2024-01-10T08:00:00", "1"), _trip("moved", "2024-03-01T08:00:00", "2"),  # its newest version starts later
        _trip("late", "2024-01-11T08:00:00", "3"), _trip("other", "2024-02-10T08:00:00", "4"), _trip(None, "2024-01-11T08:00:00", "5"),
    ]
    january, february = (dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    got = {}
    for name, periods in {"one": [january], "two": [january, february], "swapped": [february, january, january]}.items():
        tables = jobs.Tables(str(tmp_path / name))
        for period in periods:
            staging = nightly.reload_period(spark, records(spark, rows), tables, *period, F.lit(NOW), empty_staging(spark))
        got[name] = {r["trip_id"]: int(r["trip_total"]) for r in staging.collect()}
    assert got == {"one": {"moved": 2, "late": 3}, "two": {"moved": 2, "late": 3, "other": 4}, "swapped": {"moved": 2, "late": 3, "other": 4}}


def test_refresh_replaces_only_touched_days(spark, tmp_path):
    """A trip leaves its day, which then has none; a day that no load touches keeps its refresh time."""
    tables = jobs.Tables(str(tmp_path / "kpi"))
    first = [_trip("a", "2024-01-05T08:00:00", "1", payment_type="Cash"), _trip("b", "2024-01-06T08:00:00", "2", payment_type="Cash"),
             _trip("c", "2024-01-07T08:00:00", "3", payment_type="Cash"), _trip("d", "2024-01-07T09:00:00", "3", payment_type="Mobile")]
    second = [_trip("a", "2024-01-08T08:00:00", "1", run_id=10), _trip("d", "2024-01-07T09:00:00", "9", run_id=11, payment_type="Cash")]
    jobs.merge_into_staging(spark, records(spark, first), tables, F.lit(NOW))
    nightly.refresh_kpis(spark, tables, F.lit(NOW))
    jobs.merge_into_staging(spark, records(spark, second), tables, F.lit(LATER))
    days = {r["dt"].day for r in nightly.refresh_kpis(spark, tables, F.lit(LATER)).collect()}
    assert days == {5, 7, 8}
    stored = jobs.stored_tables(spark, tables)
    assert {r["dt"].day: (r["trips"], r["refreshed_at"].day) for r in stored["daily_kpis"].collect()} == {6: (1, 1), 7: (2, 2), 8: (1, 2)}
    assert {(r["dt"].day, r["payment_type"], r["trips"]) for r in stored["payment_kpis"].collect()} == {(6, "Cash", 1), (7, "Cash", 2), (8, "Unknown", 1)}
    assert nightly.refresh_kpis(spark, tables, F.lit(LATER)).count() == 0


def test_refreshed_tables_equal_a_full_build(spark, tmp_path, data_root):
    from tripyard.plans.inputs import TripTables

    t, tables = TripTables(spark, f"{data_root}/odd"), jobs.Tables(str(tmp_path / "odd"))
    half = F.col("run_id") % 2 == 0
    for part in (half, ~half):
        jobs.merge_into_staging(spark, t.records.where(part), tables, t.clock(), t.snapshot, new_load=False)
        nightly.refresh_kpis(spark, tables, t.clock(), t.snapshot)
    fact = fact_ops.build_fact(merge.upsert(t.snapshot, t.records, t.clock()))
    expected = {"daily_kpis": kpis.daily_kpis(fact, t.clock()), "hourly_kpis": kpis.hourly_kpis(fact), "payment_kpis": kpis.payment_kpis(fact), "zone_kpis": kpis.zone_kpis(fact)}
    got = jobs.stored_tables(spark, tables)
    for name, df in expected.items():
        assert rows_of(got[name].drop("refreshed_at").collect()) == rows_of(df.drop("refreshed_at").collect()), name


def test_versions_of_changed_trips_when_tables_are_joined_by_shuffles(spark, tmp_path):
    """Tables too large to be sent to every task: the trips a load changed, as they are now and were before."""
    kept = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in kept}
    table = KeyedTable(str(tmp_path / "trips"), "trip_id", T.StructType.fromDDL("trip_id string, total int"))
    for total, n in ((1, 40), (2, 20), (3, 5)):
        table.add_delta(spark.range(n).select(F.col("id").cast("string").alias("trip_id"), F.lit(total).alias("total")))
    try:
        for k, v in kept.items():
            spark.conf.set(k, v)
        new = table.read(spark, keys=table.changed_keys(spark, 2_000_000, 3_000_000), since=2_000_000)
        old = table.read(spark, upto=2_000_000, keys=new.select("trip_id"))
        totals = sorted(r["total"] for r in new.select("total").unionByName(old.select("total")).distinct().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert totals == [2, 3]


def test_run_history_by_hand(spark):
    """Run 2 stops before its commit, run 3 fetches only an older start, run 4 nothing."""
    day = lambda d, h=0, m=0: dt.datetime(2024, 1, d, h, m)
    runs = spark.createDataFrame([(1, day(3, 6)), (2, None), (3, day(5, 6)), (4, day(1))], "run_id long, finished_at timestamp_ntz")
    starts = [(1, day(2)), (1, dt.datetime(2023, 10, 1)), (1, None), (2, day(4)), (3, day(1)), (3, day(2, 0, 1)), (9, day(9))]
    got = state_ops.run_history(runs, {"x": spark.createDataFrame(starts, "run_id long, start timestamp_ntz")}).orderBy("run_id").collect()
    assert [tuple(r) for r in got] == [
        ("x", 1, 3, 1, day(2), 30 * 60), ("x", 2, 1, 1, day(2), None), ("x", 3, 2, 1, day(2, 0, 1), 78 * 60 - 1), ("x", 4, 0, 0, day(2, 0, 1), -24 * 60 - 1),
    ]


def test_restatements_by_hand(spark):
    """A new total, a move to another day, a replay without change and a total that becomes NULL."""
    stored = merge.upsert(empty_staging(spark), records(spark, [_trip("a", "2024-01-05T08:00:00", "1"), _trip("b", "2024-01-05T08:00:00", "2")]), F.lit(NOW))
    later = [_trip("a", "2024-01-05T08:00:00", "4"), _trip("a", "2024-01-05T08:00:00", "4"), _trip("b", "2024-01-06T08:00:00", "2"), _trip("b", "2024-01-06T08:00:00", None)]
    got = reports.revenue_restatements(stored, records(spark, later)).orderBy("run_id", "dt").collect()
    plain = [(r[0], r[1].day, r[2], None if r[3] is None else int(r[3]), r[4], int(r[5])) for r in got]
    assert plain == [(1, 5, 2, 6, 0, 3), (3, 5, 1, 4, -1, -2), (3, 6, 1, 2, 1, 2), (4, 6, 1, None, 0, -2)]


def test_described_tables_count_every_written_row(spark, tmp_path):
    tables = jobs.Tables(str(tmp_path / "setup"))
    jobs.set_up_tables(spark, tables)
    assert {r["row_count"] for r in jobs.describe_tables(spark, tables).collect()} == {0}
    jobs.merge_into_staging(spark, records(spark, PAGES), tables, F.lit(NOW))
    jobs.set_up_tables(spark, tables)
    rows = jobs.describe_tables(spark, tables).collect()
    assert {r["table_name"]: r["row_count"] for r in rows} == {**dict.fromkeys(jobs.table_schemas(spark), 0), "stg_trips": 3}
    assert [(r["column_name"], r["data_type"]) for r in sorted(rows, key=lambda r: r["position"]) if r["table_name"] == "hourly_kpis"][:3] == [("dt", "date"), ("hour", "tinyint"), ("trips", "bigint")]
