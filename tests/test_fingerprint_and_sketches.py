"""Row fingerprints against Python's own JSON and MD5, and the distinct-trip sketch against exact counts."""

from __future__ import annotations

import hashlib
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.coercion import has_key, wall_clock
from tripyard.functions.fingerprint import source_hash
from tripyard.plans import queries


def _expected_hash(row) -> str:
    obj = {}
    for f in schemas.SOURCE_FIELDS:
        v = row[f]
        if isinstance(v, Decimal):
            obj[f] = f"@@{v}@@"
        elif hasattr(v, "strftime"):
            obj[f] = v.strftime("%Y-%m-%d %H:%M:%S") + (f".{v.microsecond:06d}" if v.microsecond else "")
        else:
            obj[f] = v
    text = json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    text = text.replace('"@@', "").replace('@@"', "")
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_fingerprint_matches_python_json(spark, data_root):
    staged = queries.stage_trips(spark, f"{data_root}/odd")
    got = staged.select("*", source_hash().alias("h")).collect()
    assert got
    for r in got:
        assert r.h == _expected_hash(r), r.trip_id


def test_fingerprint_of_awkward_text(spark):
    # Made-up values for the test: quotes, backslashes, control characters and accents.
    vals = ['He said "hi"', "back\\slash", "tab\there\nnew", "bell\x07", "Café Zoë"]
    rows = [tuple([f"id{i}"] + [None] * 7 + [v] + [None] * 9) for i, v in enumerate(vals)]
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.STAGING_SCHEMA.fields[:18])
    df = spark.createDataFrame(rows, ddl)
    for r in df.select("*", source_hash().alias("h")).collect():
        assert r.h == _expected_hash(r)


def test_approx_distinct_within_five_percent(spark, data_root):
    recs = spark.read.parquet(f"{data_root}/sf0.01/trip_records.parquet")
    got = {r.dt: (r.records, r.approx_trips) for r in queries.approx_distinct_trips(spark, f"{data_root}/sf0.01").collect()}
    rows = recs.select("trip_id", F.to_date(wall_clock(F.col("trip_start_timestamp"))).alias("dt")).where(
        F.col("dt").isNotNull() & has_key(F.col("trip_id")))
    exact = {r.dt: (r.n, r.d) for r in rows.groupBy("dt").agg(F.count(F.lit(1)).alias("n"),
                                                              F.count_distinct("trip_id").alias("d")).collect()}
    assert set(got) == set(exact)
    for day, (n, d) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - d) <= 0.05 * d
