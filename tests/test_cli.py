"""The command-line entry lists the queries and writes a result as Parquet."""

from __future__ import annotations

from tripyard.__main__ import available, main


def test_lists_every_query():
    names = available()
    assert "daily_kpis" in names and "streaming_load" in names and len(names) > 60


def test_writes_result(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    main(["payment_kpis", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0
