"""Streaming staging equals the batch merge, across several micro-batches and a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tripyard.plans import jobs
from tripyard.plans.inputs import TripTables
from tripyard.streaming import monitors, staging_stream
from tripyard.streaming.sources import table_stream


def _split_by_run(recs_path, folder, parts=4, first=None):
    """Write the landed pages as flat Parquet files, one per range of runs, in run order.

    Returns the file paths; only the first `first` chunks are written when given.
    """
    import os

    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(recs_path)
    runs = sorted(set(table.column("run_id").to_pylist()))
    step = max(1, len(runs) // parts)
    chunks = [runs[i:i + step] for i in range(0, len(runs), step)]
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{folder}/f{i:03d}.parquet"
        paths.append((path, table.filter(pc.is_in(table.column("run_id"), value_set=pa.array(chunk)))))
    return paths


def _write(path_and_table):
    import pyarrow.parquet as pq

    path, table = path_and_table
    pq.write_table(table, path)


@pytest.mark.parametrize("compact_every", [8, 2])
def test_stream_in_batches_with_restart_equals_batch_upsert(spark, data_root, tmp_path, monkeypatch, compact_every):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", compact_every)
    t = TripTables(spark, f"{data_root}/odd")
    staging_dir = str(tmp_path / "incoming")
    files = _split_by_run(f"{data_root}/odd/trip_records.parquet", staging_dir)
    n = len(files)
    tables = jobs.Tables(str(tmp_path / "tables"))
    ck = str(tmp_path / "ck")
    # The first run sees only the first half of the files; the restart picks up the rest.
    for f in files[: n // 2]:
        _write(f)
    stream = table_stream(spark, staging_dir, max_files_per_trigger=1)
    staging_stream.stream_records_into_staging(spark, stream, tables, ck, initial_staging=t.snapshot)
    for f in files[n // 2:]:
        _write(f)
    stream = table_stream(spark, staging_dir, max_files_per_trigger=1)
    staging_stream.stream_records_into_staging(spark, stream, tables, ck, initial_staging=t.snapshot)
    got = staging_stream.current_staging(spark, tables, t.snapshot).drop("ingested_at")
    expected = t.merged().drop("ingested_at")
    assert rows_of(got.collect()) == rows_of(expected.collect())
    # A further run over unchanged files processes nothing.
    before = sorted(p.name for p in (tmp_path / "tables" / "stg_trips").rglob("*"))
    staging_stream.stream_records_into_staging(spark, table_stream(spark, staging_dir), tables, ck,
                                               initial_staging=t.snapshot)
    assert sorted(p.name for p in (tmp_path / "tables" / "stg_trips").rglob("*")) == before


def test_streaming_kpis_and_monitor_in_batches(spark, data_root, tmp_path):
    from tripyard.operators import kpis

    t = TripTables(spark, f"{data_root}/odd")
    files = str(tmp_path / "files")
    for f in _split_by_run(f"{data_root}/odd/trip_records.parquet", files, parts=3):
        _write(f)
    tables = jobs.Tables(str(tmp_path / "kpi"))
    stream = table_stream(spark, files, max_files_per_trigger=1)
    staging_stream.stream_daily_kpis(spark, stream, tables, str(tmp_path / "ck"), t.snapshot, t.clock())
    got = staging_stream.current_daily_kpis(spark, tables).drop("refreshed_at")
    expected = kpis.daily_kpis(t.fact(), t.clock()).drop("refreshed_at")
    assert rows_of(got.collect()) == rows_of(expected.collect())
    root = str(tmp_path / "mon")
    monitors.monitor_runs(table_stream(spark, files, max_files_per_trigger=1), root, f"{root}/ck")
    summary = {r.run_id: r for r in monitors.run_summary(spark, root).collect()}
    distinct = t.records.dropDuplicates(["page_id", "row_in_page"])
    for r in distinct.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect():
        assert summary[r.run_id].records == r.n


def test_streamed_kpis_count_what_other_loads_merged(spark, data_root, tmp_path):
    """A batch load between two runs of the stream, and a new checkpoint that reads everything again."""
    from tripyard.operators import kpis

    t = TripTables(spark, f"{data_root}/odd")
    files = str(tmp_path / "files")
    first, *rest = _split_by_run(f"{data_root}/odd/trip_records.parquet", files, parts=3)
    _write(first)
    tables = jobs.Tables(str(tmp_path / "kpi"))
    staging_stream.stream_daily_kpis(spark, table_stream(spark, files), tables, str(tmp_path / "one"), t.snapshot, t.clock())
    jobs.merge_into_staging(spark, t.records, tables, t.clock(), t.snapshot)
    _write(rest[0])
    staging_stream.stream_daily_kpis(spark, table_stream(spark, files), tables, str(tmp_path / "two"), t.snapshot, t.clock())
    got = staging_stream.current_daily_kpis(spark, tables).drop("refreshed_at")
    assert rows_of(got.collect()) == rows_of(kpis.daily_kpis(t.fact(), t.clock()).drop("refreshed_at").collect())


def test_monitor_counts_every_record_whatever_the_order_of_files(spark, data_root, tmp_path):
    t = TripTables(spark, f"{data_root}/odd")
    files = _split_by_run(f"{data_root}/odd/trip_records.parquet", str(tmp_path / "late"), parts=3)
    names = [path for path, _ in files]
    for path, (_, table) in zip(reversed(names), files):  # the newest runs come first
        _write((path, table))
    root = str(tmp_path / "mon")
    monitors.monitor_runs(table_stream(spark, str(tmp_path / "late"), max_files_per_trigger=1), root, f"{root}/ck")
    got = monitors.run_summary(spark, root)
    distinct = t.records.dropDuplicates(["page_id", "row_in_page"]).groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))
    assert rows_of(got.select("run_id", "records").collect()) == rows_of(distinct.collect())
