"""Positions and running sums in a total order, computed without one-task windows.

A window ordered over a whole table (or a whole day) runs in a single task. Here
the rows are range-partitioned and sorted by the order, each partition numbers
its rows locally, and a small table of per-partition counts turns local numbers
into global ones. The numbered rows are checkpointed (to the session's
checkpoint folder), so the counts and the final rows come from one sort. That table has at most one row per (partition, group), because
groups are leading sort keys and so occupy contiguous ranges: its size is bounded
by the partition count plus the group count, which is why it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition row number here


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def positions(
    df: DataFrame,
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
    name: str = "position",
    weight: str | None = None,
    combine: str = "sum",
) -> DataFrame:
    """Add `name`, the 1-based position of each row in `order` within its group.

    Also adds `group_rows` (rows of the group). With `weight`, also adds
    `running_weight` (the `combine` of `weight`, "sum" or "max", over rows up to
    and including this one) and `group_weight` (over the whole group). The order
    should be total (end with a unique column) for positions to be deterministic.
    """
    agg = {"sum": F.sum, "max": F.max}[combine]
    keys = _cols(list(groups)) + _cols(order)
    ranked = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    ranked = ranked.withColumn("_mid", mid).withColumns(
        {
            "_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_loc": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    # Both the per-partition counts and the numbered rows read this once-sorted copy.
    ranked = ranked.checkpoint(eager=True)
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_loc").alias("_first")]
    if weight:
        in_part = Window.partitionBy("_pid", *groups).orderBy("_loc").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ranked = ranked.withColumn("_wrun", agg(weight).over(in_part))
        aggs.append(agg(weight).alias("_w"))
    stats = ranked.groupBy("_pid", *groups).agg(*aggs)
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    stats = stats.withColumns(
        {
            "_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)),
            "group_rows": F.sum("_n").over(whole),
        }
    )
    keep = ["_pid", *groups, "_before", "_first", "group_rows"]
    if weight:
        before = agg("_w").over(earlier)
        stats = stats.withColumns(
            {
                "_wbefore": F.coalesce(before, F.lit(0)) if combine == "sum" else before,
                "group_weight": agg("_w").over(whole),
            }
        )
        keep += ["_wbefore", "group_weight"]
    # Group keys may be NULL, so they are matched null-safely.
    renamed = stats.select(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(keep)])
    cond = ranked["_pid"] == renamed["_s0"]
    for i, g in enumerate(groups, start=1):
        cond = cond & ranked[g].eqNullSafe(renamed[f"_s{i}"])
    extra = {keep[i]: F.col(f"_s{i}") for i in range(len(groups) + 1, len(keep))}
    out = ranked.join(F.broadcast(renamed), cond).withColumns(extra)
    out = out.drop(*[f"_s{i}" for i in range(len(keep))])
    out = out.withColumn(name, (F.col("_before") + F.col("_loc") - F.col("_first") + 1).cast("long"))
    if weight:
        run = F.col("_wbefore") + F.col("_wrun") if combine == "sum" else F.greatest("_wbefore", "_wrun")
        out = out.withColumn("running_weight", run)
    drop = ["_mid", "_pid", "_loc", "_before", "_first", "_wrun", "_wbefore"]
    return out.drop(*[c for c in drop if c in out.columns])
