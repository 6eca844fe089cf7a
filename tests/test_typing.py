"""Typing rules for source text: strict timestamps, whole integers, half-up decimals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tripyard.functions.coercion import exact_decimal, wall_clock, whole_int
from tripyard.operators.fact import speed_mph
from tripyard.sources.json_lines import parse_lines


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "s string").select(expr(F.col("s")).alias("v")).first().v


@pytest.mark.parametrize("text,expected", [
    ("2024-03-10T02:30:00.000", dt.datetime(2024, 3, 10, 2, 30)),
    ("2026-03-05T08:15:00-06:00", dt.datetime(2026, 3, 5, 8, 15)),
    ("2026-03-05T08:15:00Z", dt.datetime(2026, 3, 5, 8, 15)),
    ("2026-03-05 08:15", dt.datetime(2026, 3, 5, 8, 15)),
    ("2026-03-05T08:15:00.250", dt.datetime(2026, 3, 5, 8, 15, 0, 250000)),
    ("2024", None), ("2024-1-5", None), ("2026-3-5 8:15", None), ("2024-02-30T00:00:00", None),
    ("2026-03-05T24:00:00", None), ("N/A", None), ("", None), (None, None), ("20260305T081500", None),
    ("2026-03-05T08:15:00\n", None),
])
def test_wall_clock(spark, text, expected):
    assert _one(spark, wall_clock, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("12", 12), ("12.0", 12), ("1e3", 1000), ("12.5", None), ("", None), ("abc", None), ("NaN", None),
    ("2147483647", 2147483647), ("2147483648", None), ("-7", -7),
    ("1e-19", None), ("125e-1", None), ("120e-1", 12), ("0e-5", 0), ("10000000000000000001e-19", None), ("12.0000000000000000001", None), ("12.00000000000000000000", 12),
])
def test_whole_int(spark, text, expected):
    assert _one(spark, whole_int, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1.005", D("1.01")), ("-1.005", D("-1.01")), ("1,200", None), ("123456789.5", None), ("NaN", None),
    ("", None), ("1e3", D("1000.00")), ("99999999.99", D("99999999.99")),
])
def test_money(spark, text, expected):
    assert _one(spark, lambda c: exact_decimal(c, 10, 2), text) == expected


def test_speed_overflow_gives_null(spark):
    df = spark.createDataFrame([(D("3000.000"), 1), (D("2.500"), 600), (D("1.000"), 0), (None, 60)],
                               "m decimal(10,3), s int")
    got = [r.v for r in df.select(speed_mph(F.col("m"), F.col("s")).alias("v")).collect()]
    assert got == [None, D("15.000"), None, None]


@pytest.mark.parametrize("line,fare", [
    ('{"fare": 1.50, "company": "a: 7, \\"b"}', "1.50"), ('{"fare":1.0E+2}', "1.0E+2"), ('{"fare":"-3"}', "-3"), ('{"fare":-0.10}', "-0.10"),
    ('{"fare":null}', None), ('{"fare":1.50,"x":{"y":[1]}}', "1.50"), ('{"fare":12.50,"z":"X [Y]"}', "12.50"), ('{"fare":{"a": 1.5}}', '{"a":1.5}'),
    ('{"x":[{"y":2}],"fare":123456789012345678901.0}', "123456789012345678901.0"),
])
def test_numbers_keep_their_text(spark, line, fare):
    row = parse_lines(spark.createDataFrame([(1, line)], "line_id int, line string")).first()
    assert row.valid and row.fare == fare
    assert row.company == ('a: 7, "b' if "company" in line else None)


@pytest.mark.parametrize("line", ['{"fare":1} junk', '{"fare":1}{"fare":2}', '{"fare":1},', "{'fare':1}", '{"fare":1', "[1]", '{"trip_id":"e","w":1} tail', "", None])
def test_only_one_whole_object_is_valid(spark, line):
    row = parse_lines(spark.createDataFrame([(1, line)], "line_id int, line string")).first()
    assert row.valid is False
