"""Watermark rules and the writing jobs: bounds, ties, idle runs, crash recovery, replays."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import records
from tripyard import schemas
from tripyard.operators import state as state_ops
from tripyard.plans import jobs
from tripyard.sinks import landing, snapshots

DS = "m7tq-4rcz"


def _state(spark, wm=None, last_run=None, status=None):
    return spark.createDataFrame([(DS, wm, last_run, status, None)], schemas.STATE_SCHEMA)


def _starts(spark, *times):
    return spark.createDataFrame([(t,) for t in times], "start timestamp_ntz")


def test_first_run_bound_counts_back_sixty_days(spark):
    maxima = state_ops.source_max({DS: _starts(spark, dt.datetime(2024, 3, 31, 12, 0), None)})
    b = state_ops.start_bounds(_state(spark), maxima).first()
    assert b.start_bound == dt.datetime(2024, 1, 31, 12, 0) and b.from_watermark is False


def test_empty_source_without_watermark_fails(spark):
    maxima = state_ops.source_max({DS: _starts(spark, None)})
    with pytest.raises(Exception, match="no typed start"):
        state_ops.start_bounds(_state(spark), maxima).collect()


def test_idle_run_changes_nothing(spark):
    st = _state(spark, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3, 6), "ok")
    after = state_ops.advance(st, DS, _starts(spark, None), F.lit(dt.datetime(2024, 2, 1)))
    assert after.collect() == st.collect()


def test_watermark_never_moves_back(spark):
    st = _state(spark, dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 10, 6), "ok")
    after = state_ops.advance(st, DS, _starts(spark, dt.datetime(2024, 1, 5)), F.lit(dt.datetime(2024, 1, 11, 6))).first()
    assert after.last_watermark_ts == dt.datetime(2024, 1, 9) and after.last_run_at == dt.datetime(2024, 1, 11, 6)


def test_register_is_idempotent(spark):
    st = _state(spark, dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 10, 6), "ok")
    once = state_ops.register(st, [DS, "new-one", "New-One "])
    twice = state_ops.register(once, [DS, "new-one", "New-One "])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 3


# Landed records made up for the test, around a committed watermark of 2024-01-02 00:00.
LANDED = [
    {"trip_id": "t1", "trip_start_timestamp": "2024-01-02T00:00:00", "trip_total": "5"},   # equal to the watermark
    {"trip_id": "t2", "trip_start_timestamp": "2024-01-02T00:15:00", "trip_total": "6"},
    {"trip_id": "t3", "trip_start_timestamp": "2024-01-01T10:00:00", "trip_total": "7"},   # late
    {"trip_id": "t2", "trip_start_timestamp": "2024-01-04T09:00:00", "trip_total": "8"},   # moved trip
    {"trip_id": None, "trip_start_timestamp": "2024-01-05T09:00:00", "trip_total": "9"},   # no key
]


def _run(spark, root, stop_before_state=False, overlap=None):
    recs = records(spark, LANDED)
    st = _state(spark, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 6), "ok")
    return jobs.incremental_load(
        spark, recs, jobs.Tables(root), DS, F.lit(dt.datetime(2024, 1, 6, 6)),
        initial_staging=spark.createDataFrame([], schemas.STAGING_SCHEMA), initial_state=st,
        stop_before_state=stop_before_state, overlap=overlap,
    )


def _values(df):
    return sorted(tuple(r) for r in df.drop("ingested_at").collect())


def test_incremental_load_tie_late_and_move(spark, tmp_path):
    out = _run(spark, str(tmp_path / "a"))
    rows = {r.trip_id: r for r in out.collect()}
    assert sorted(rows) == ["t2"]
    assert rows["t2"].trip_start_timestamp == dt.datetime(2024, 1, 4, 9)
    st = snapshots.read(spark, str(tmp_path / "a" / "ingestion_state")).first()
    assert st.last_watermark_ts == dt.datetime(2024, 1, 5, 9) and st.status == "ok"


def test_overlap_takes_rows_at_the_watermark(spark, tmp_path):
    out = _run(spark, str(tmp_path / "o"), overlap="24 HOURS")
    assert sorted(r.trip_id for r in out.collect()) == ["t1", "t2", "t3"]


def test_crash_before_state_then_rerun_equals_clean_run(spark, tmp_path):
    clean = _run(spark, str(tmp_path / "clean"))
    crashed_root = str(tmp_path / "crash")
    _run(spark, crashed_root, stop_before_state=True)
    assert snapshots.read(spark, f"{crashed_root}/ingestion_state") is None
    rerun = _run(spark, crashed_root)
    assert _values(rerun) == _values(clean)
    a = snapshots.read(spark, f"{crashed_root}/ingestion_state").collect()
    b = snapshots.read(spark, str(tmp_path / "clean" / "ingestion_state")).collect()
    assert a == b


def test_replay_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "replay")
    first = _run(spark, root)
    again = _run(spark, root)
    assert _values(first) == _values(again)


def test_landing_a_run_again_replaces_it_and_keeps_the_others(spark, tmp_path):
    recs = records(spark, LANDED)
    root = str(tmp_path / "land")
    jobs.raw_landing(spark, recs.where("run_id = 1"), root)
    jobs.raw_landing(spark, recs.where("run_id > 1").unionAll(recs.where("run_id = 3")), root)
    counts = jobs.raw_landing(spark, recs.where("run_id = 2").withColumn("extra_fields", F.lit('{"a":\n1}')), root)
    assert sorted(tuple(r) for r in counts.collect()) == [(1, 1), (2, 1), (3, 2), (4, 1), (5, 1)]
    lines = landing.landed_lines(spark, root).where("run_id = 2").collect()
    assert lines[0].value == '{"trip_id":"t2","trip_start_timestamp":"2024-01-02T00:15:00","trip_total":"6","a": 1}'


def test_set_up_a_load_and_a_stream_share_one_staging_table(spark, tmp_path, data_root):
    from tripyard.plans.inputs import TripTables
    from tripyard.streaming import staging_stream
    from tripyard.streaming.sources import table_stream

    t = TripTables(spark, f"{data_root}/odd")
    tables = jobs.Tables(str(tmp_path / "shared"))
    jobs.set_up_tables(spark, tables)
    newest = t.records.where("run_id % 2 = 0")
    jobs.merge_into_staging(spark, newest, tables, t.clock())
    t.records.repartition(3, "page_id").write.parquet(str(tmp_path / "in" / "trip_records.parquet"))
    for checkpoint in ("one", "two"):  # a stream with a new checkpoint reads everything again
        stream = table_stream(spark, str(tmp_path / "in"), "trip_records.parquet", max_files_per_trigger=1)
        staging_stream.stream_records_into_staging(spark, stream, tables, str(tmp_path / checkpoint))
    got = jobs.current_staging(spark, tables).drop("ingested_at")
    assert _values(got) == _values(t.staged().drop("ingested_at"))


def test_a_report_reads_only_the_columns_it_needs(spark, data_root):
    from tripyard.plans import queries

    plan = queries.payment_kpis(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    read = [set(re.findall(r"(\w+)#", scan)) for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)]
    needed = {"trip_id", "trip_start_timestamp", "payment_type", "trip_total"}
    assert len(read) == 2 and all(needed <= r <= needed | set(schemas.RECORD_ORDER) for r in read)


def test_schema_evolution_adds_only_missing_columns(spark, tmp_path, data_root):
    from tripyard.plans.inputs import TripTables

    fact = TripTables(spark, f"{data_root}/sf0.001").fact()
    root = str(tmp_path / "fact")
    snapshots.write(fact.drop("speed_mph", "trip_hour"), root, 1)
    evolved = jobs.ensure_fact_schema(spark, root)
    assert evolved.columns == schemas.FACT_COLUMNS
    assert sorted(map(tuple, evolved.collect())) == sorted(map(tuple, fact.collect()))
    n = len(snapshots.committed(spark, root))
    jobs.ensure_fact_schema(spark, root)
    assert len(snapshots.committed(spark, root)) == n


def test_set_up_tables_is_idempotent(spark, tmp_path):
    t = jobs.Tables(str(tmp_path / "setup"))
    first = jobs.set_up_tables(spark, t)
    again = jobs.set_up_tables(spark, t)
    assert first == again
    assert jobs.current_staging(spark, t).columns == schemas.STAGING_COLUMNS


def test_upsert_job_keeps_previous_snapshot_readable(spark, tmp_path):
    t = jobs.Tables(str(tmp_path / "up"))
    recs = records(spark, LANDED)
    written, sent = jobs.upsert_job(spark, recs, t, F.lit(dt.datetime(2024, 1, 6)),
                                    initial_staging=spark.createDataFrame([], schemas.STAGING_SCHEMA))
    assert sent == 4 and written.count() == 3
    # A merge that fails while writing leaves the committed snapshot in place.
    bad = recs.withColumn("trip_total", F.raise_error(F.lit("write failed")))
    with pytest.raises(Exception):
        jobs.upsert_job(spark, bad, t, F.lit(dt.datetime(2024, 1, 7)))
    assert sorted(tuple(r) for r in jobs.current_staging(spark, t).collect()) == sorted(
        tuple(r) for r in written.collect())


def test_staging_can_carry_fingerprints(spark):
    from tripyard.operators import staging

    staged, _ = staging.stage_records(records(spark, LANDED), F.lit(dt.datetime(2024, 1, 6)), fill_hash=True)
    hashes = [r.source_hash for r in staged.collect()]
    assert all(h is not None and len(h) == 32 for h in hashes)


def test_snapshots_are_compressed_densely(spark, tmp_path):
    folder = snapshots.write(spark.range(3), str(tmp_path), 1)
    assert {"".join(f.suffixes) for f in Path(folder).glob("*.parquet")} == {".zstd.parquet"}
    assert spark.read.parquet(folder).count() == 3
