"""Mixing sources to target weights by Pareto order sampling.

Each source gets a number of words in proportion to its weight, at most
`max_copies` times what it holds; what a full source cannot take is shared by the
others. A source's copies of each document are then its certain whole copies plus,
for the remaining part of a copy, a sample: every document gets a random number u
and the rank (u / (1 - u)) / (p / (1 - p)), where p is its chance of inclusion,
and the lowest ranks are taken until the source's words are reached. Where a long
document would overshoot, further passes fill the gap with the next that fit. The
last pass also takes a document that overshoots, if that ends nearer to the target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import stored
from tripyard.operators.ordering import positions

PASSES = 4
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 when it is NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float, max_copies: int) -> list[float]:
    """Share `total` by weight, none above max_copies x its size; the excess goes to the others by weight."""
    targets = [0.0] * len(sizes)
    open_, left = [i for i, s in enumerate(sizes) if s > 0], float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > max_copies * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(max_copies * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def mix(
    docs: DataFrame,
    weight_of: Callable[[int], float] = lambda rank: (5.0, 2.0, 1.0)[rank % 3],
    share: float = 1.5,
    max_copies: int = 2,
    keep: Sequence[str] = ("doc_id",),
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document: `keep`, source, size, source_size, target, copies.

    `weight_of` gets a source's place in code-point order (a NULL source comes
    last). The mix holds `share` times all words. A document without words gets
    its source's certain copies. The random numbers follow from doc_id and text
    length, so a rerun takes the same documents; rows that tie are interchangeable.
    The per-source table has a row for each source name and passes the driver.
    """
    keep = list(keep)
    chance = F.xxhash64(F.col("doc_id").cast("string"), F.length("text"), F.lit(seed))
    rows = stored(
        docs.select(
            *keep,
            F.col("source").alias("_source"),
            word_count(F.col("text")).alias("_size"),
            ((F.shiftrightunsigned(chance, 11).cast("double") + 0.5) / F.lit(float(1 << 53))).alias("_u"),
        ),
        "mix-sizes",
    )
    found = rows.groupBy("_source").agg(F.sum("_size").alias("n")).collect()
    found.sort(key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes = [r["n"] for r in found]
    targets = target_sizes(sizes, [weight_of(i) for i in range(len(found))], share * sum(sizes), max_copies)
    plan = docs.sparkSession.createDataFrame(
        [(r[0], n, t) for r, n, t in zip(found, sizes, targets, strict=True)],
        "_name string, source_size long, target double",
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = rows.join(F.broadcast(plan), F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")
    rows = rows.withColumn("_whole", F.floor(rate).cast("int")).withColumn("_p", rate - F.col("_whole"))
    odds = lambda p: p / (1 - p)
    rows = rows.withColumn("_rank", F.when(F.col("_p") > 0, odds(F.col("_u")) / odds(F.col("_p"))))
    gaps = {r[0]: t - int(t / n) * n if n else 0.0 for r, n, t in zip(found, sizes, targets, strict=True)}
    decided = [rows.where(F.col("_rank").isNull()).withColumn("_drawn", F.lit(0))]
    pool = rows.where(F.col("_rank").isNotNull())
    for step in range(PASSES):
        gap = docs.sparkSession.createDataFrame(list(gaps.items()), "_name string, _gap double")
        pool = pool.join(F.broadcast(gap), F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")
        last = step == PASSES - 1
        most = F.col("_gap") * (2 if last else 1)  # a document of more than twice the gap would end further from the target
        too_long = pool.where(F.col("_size") > most).drop("_gap")
        ranked = positions(pool.where(F.col("_size") <= most), ["_rank", "_u", *keep], ["_source"], weight="_size")
        fits = F.col("running_weight") <= F.col("_gap")
        if last:  # the document on the edge is taken when that brings its source nearer to its target
            fits = F.col("running_weight") - F.col("_gap") <= F.col("_size") / 2
        ranked = ranked.withColumn("_drawn", fits.cast("int")).select(*rows.columns, "_gap", "_drawn")
        taken = ranked.where("_drawn = 1").drop("_gap")
        decided.append(taken)
        pool = ranked.where("_drawn = 0").drop("_gap", "_drawn").unionByName(too_long)
        if not last:
            for r in taken.groupBy("_source").agg(F.sum("_size")).collect():
                gaps[r[0]] -= r[1]
    decided.append(pool.withColumn("_drawn", F.lit(0)))
    return reduce(DataFrame.unionByName, decided).select(
        *keep,
        F.col("_source").alias("source"),
        F.col("_size").alias("size"),
        "source_size",
        "target",
        (F.col("_whole") + F.col("_drawn")).alias("copies"),
    )
