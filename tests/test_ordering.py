"""Distributed positions and running totals agree with a plain window over the same rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripyard.operators.ordering import positions


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    return [(rnd.choice(["a", "b", "c", None]), rnd.randint(-50, 50), i, rnd.choice([None, rnd.randint(0, 9)]))
            for i in range(n)]


def test_positions_match_row_number(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, id int, w int").repartition(5)
    got = positions(df, ["v", "id"], groups=["g"], weight="w")
    w = Window.partitionBy("g").orderBy("v", "id")
    whole = Window.partitionBy("g")
    expected = df.select(
        "g", "id", F.row_number().over(w).alias("position"), F.count(F.lit(1)).over(whole).alias("group_rows"),
        F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_weight"),
        F.sum("w").over(whole).alias("group_weight"),
    )
    cols = ["g", "id", "position", "group_rows", "running_weight", "group_weight"]
    a = Counter(tuple(r) for r in got.select(*cols).collect())
    b = Counter(tuple(r) for r in expected.select(*cols).collect())
    assert a == b


def test_positions_without_groups_and_running_max(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, id int, w int").repartition(4)
    got = positions(df, ["id"], weight="w", combine="max")
    w = Window.orderBy("id")
    expected = df.select("id", F.row_number().over(w).alias("position"),
                         F.max("w").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_weight"))
    a = Counter(tuple(r) for r in got.select("id", "position", "running_weight").collect())
    b = Counter(tuple(r) for r in expected.collect())
    assert a == b
