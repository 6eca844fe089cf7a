"""Invariants over whole tables and random inputs: ordered batches, unique keys, reconciliation, watermarks."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import empty_staging, records
from tests.compare import rows_of
from tripyard.plans import queries
from tripyard.plans.inputs import TripTables
from tripyard.operators import merge

CLOCK = dt.datetime(2024, 2, 1)

record = st.fixed_dictionaries({
    "trip_id": st.sampled_from(["a", "b", "c", "d", "", None]),
    "trip_start_timestamp": st.sampled_from(["2024-01-01T08:00:00", "2024-01-02 09:30", "junk", None]),
    "trip_total": st.sampled_from(["10", "12.50", "-3", "NaN", None]),
    "company": st.sampled_from(["A", " a ", None]),
})


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(first=st.lists(record, max_size=6), second=st.lists(record, max_size=6))
def test_two_ordered_batches_equal_one_merge(spark, first, second):
    a = records(spark, first)
    b = records(spark, [dict(r, run_id=100 + i, page_id=100 + i) for i, r in enumerate(second)])
    clock = F.lit(CLOCK)
    stepwise = merge.upsert(merge.upsert(empty_staging(spark), a, clock), b, clock)
    at_once = merge.upsert(empty_staging(spark), a.unionByName(b), clock)
    assert rows_of(stepwise.collect()) == rows_of(at_once.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keys_unique_and_kpis_reconcile(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    t = TripTables(spark, folder)
    for df in (t.merged(), t.fact()):
        assert df.groupBy("trip_id").count().where("count > 1").count() == 0
    checks = queries.kpi_reconciliation(spark, folder)
    assert checks.where(~F.col("ok")).count() == 0


def test_watermark_never_falls(spark, data_root):
    hist = queries.streaming_watermark(spark, f"{data_root}/sf0.01")
    w = Window.orderBy("run_id")
    drops = hist.withColumn("prev", F.lag("watermark_after").over(w)).where(F.col("watermark_after") < F.col("prev"))
    assert drops.count() == 0
