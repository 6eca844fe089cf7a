"""Approximate nearest neighbours with multiprobe p-stable hashing.

A table hashes a vector by a few random projections cut into slots of equal width.
A query visits its own bucket and then those next to it, in the order of how
likely they hold a neighbour: the closer a projection lies to a slot's border, the
sooner the bucket behind it. Candidates of all tables are ranked by their exact
distance. How many buckets to visit is measured, not guessed: for a bounded number
of queries the true neighbours are found by comparing with every row, and the
number of probes grows until enough of them would be met.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import stored, total
from tripyard.llm.vectors import by_length, is_usable
from tripyard.session import ship_package

TABLES = 4
BUCKET_ROWS = 1024  # vectors per bucket aimed at
GROUP_ROWS = 20_000  # vectors, and queries, compared in one step at most (about)
WIDTH = 1.2  # slot width in standard deviations of a projection


@dataclass
class Hashes:
    """Projections (table x projection x dimension), their offsets and the slot width."""

    directions: np.ndarray
    offsets: np.ndarray
    width: float

    def slots(self, x: np.ndarray) -> np.ndarray:
        """Position in slots: vectors x tables x projections."""
        return (np.einsum("nd,tkd->ntk", x, self.directions) + self.offsets) / self.width

    def buckets(self, x: np.ndarray) -> np.ndarray:
        return bucket_ids(np.floor(self.slots(x)).astype(np.int64))

    def probes(self, x: np.ndarray, n: int) -> np.ndarray:
        """The n likeliest buckets of each query: queries x tables x n."""
        at = self.slots(x)
        home = np.floor(at)
        part = at - home
        steps = np.array(list(product((-1, 0, 1), repeat=at.shape[2])))
        cost = np.where(steps == -1, part[:, :, None] ** 2, np.where(steps == 1, (1 - part[:, :, None]) ** 2, 0.0)).sum(axis=3)
        first = np.argsort(cost, axis=2, kind="stable")[:, :, :n]
        return bucket_ids((home[:, :, None] + steps[first]).astype(np.int64))


def bucket_ids(slots: np.ndarray) -> np.ndarray:
    """One number per list of slots."""
    out = np.zeros(slots.shape[:-1], np.int64)
    for i in range(slots.shape[-1]):
        out = out * 1_000_003 + slots[..., i]
    return out


def nearest(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest rows of x per query by exact distance, ties to the smaller id; a query's own row is left out."""
    out = []
    norms = (x**2).sum(axis=1)
    for at in range(0, len(queries), 256):
        q = queries[at : at + 256]
        rough = norms - 2 * q @ x.T + (q**2).sum(axis=1)[:, None]
        for i in range(len(q)):
            d = np.where(ids == query_ids[at + i], np.inf, rough[i])
            edge = np.partition(d, k - 1)[k - 1] if len(d) > k else np.inf
            near = np.flatnonzero((d <= edge + 1e-9 * (1 + abs(edge))) & (d < np.inf)) if edge < np.inf else np.flatnonzero(d < np.inf)
            score = np.sqrt(((x[near] - q[i]) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k]
            out.append(pd.DataFrame({"query_id": query_ids[at + i], "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


FOUND = "query_id long, vec_id long, score double"


def _top(found: DataFrame, k: int) -> DataFrame:
    """The k best distinct neighbours of each query, as an array in order."""
    pairs = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return pairs.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))


def search(vectors: DataFrame, is_query, k: int = 10, recall: float = 0.96, sample_rows: int = 20_000, trial_queries: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest other rows of every row for which `is_query` holds.

    vectors has vec_id and embedding. Unusable vectors, NULL ids and vectors of another
    length than most (of equally frequent lengths the smallest counts) take no part. Rows
    that repeat an id and vector count once. A query whose buckets hold fewer than k
    candidates is compared with all buckets of a table. `sample_rows` bounds the rows
    that give the slot width, `trial_queries` the queries that give the number of probes.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def clean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at, x in by_length(frame["embedding"]):
                yield pd.DataFrame({"vec_id": frame["vec_id"].to_numpy()[at], "is_query": frame["is_query"].to_numpy()[at], "x": list(x)})

    rows = vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"), "embedding").where(is_usable(F.col("embedding")))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("embedding") == (length["length"] if length else 0))
    rows = stored(rows.distinct().mapInPandas(clean, "vec_id long, is_query boolean, x array<double>"), "search-vectors")
    n, n_queries = total(rows, F.count("*"), F.sum(F.col("is_query").cast("long")))
    result = "query_id long, rank int, vec_id long, score double"
    if not n_queries:
        return spark.createDataFrame([], result)
    chance = F.shiftrightunsigned(F.xxhash64("vec_id"), 11)
    first = rows.where(chance <= rows.agg(F.min(chance)).first()[0])  # never empty, whatever the share
    sample = np.stack(rows.where(chance < int(2**53 * min(1.0, sample_rows / n))).unionAll(first).select("x").toPandas()["x"].to_numpy())
    projections = int(np.clip(round(np.log(max(n, 2) / BUCKET_ROWS) / np.log(3)), 1, 7))
    rng = np.random.default_rng(11)
    directions = rng.standard_normal((TABLES, projections, sample.shape[1]))
    width = WIDTH * max(float(np.einsum("nd,tkd->ntk", sample, directions).std()), 1e-12)
    hashes = Hashes(directions, rng.uniform(0, width, (TABLES, projections)), width)

    # True neighbours of a few queries, found by comparing them with every row.
    trial = rows.where("is_query").where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) <= int(1e6 * min(1.0, trial_queries / n_queries))).toPandas()
    probes = 3**projections
    if len(trial):
        tried, tried_ids = np.stack(trial["x"].to_numpy()), trial["vec_id"].to_numpy()

        def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    yield nearest(tried, tried_ids, np.stack(frame["x"].to_numpy()), frame["vec_id"].to_numpy(), k)

        best = _top(rows.mapInPandas(scan, FOUND), k).select("query_id", F.explode("best").alias("b")).select("query_id", F.col("b.vec_id").alias("vec_id"))
        truth = best.join(rows.select("vec_id", "x"), "vec_id").toPandas()
        if len(truth):
            query = pd.Series(range(len(trial)), trial["vec_id"]).groupby(level=0).first()[truth["query_id"]].to_numpy()
            hit = hashes.probes(tried, probes)[query] == hashes.buckets(np.stack(truth["x"].to_numpy()))[:, :, None]
            met = np.maximum.accumulate(hit, axis=2).any(axis=1).mean(axis=0)
            probes = int(np.argmax(met >= recall)) + 1 if (met >= recall).any() else probes

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            x, asks = np.stack(frame["x"].to_numpy()), frame["is_query"].to_numpy(bool)
            row, table = [v.ravel() for v in np.indices((len(x), TABLES))]
            yield pd.DataFrame({"place": table, "bucket": hashes.buckets(x).ravel(), "asks": False, "vec_id": frame["vec_id"].to_numpy()[row], "x": list(x[row])})
            if asks.any():
                q, ids = x[asks], frame["vec_id"].to_numpy()[asks]
                visited = hashes.probes(q, probes)
                row, table, _ = [v.ravel() for v in np.indices(visited.shape)]
                yield pd.DataFrame({"place": table, "bucket": visited.ravel(), "asks": True, "vec_id": ids[row], "x": list(q[row])})

    entries = stored(rows.mapInPandas(spread, "place int, bucket long, asks boolean, vec_id long, x array<double>"), "search-buckets")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        asks = frame["asks"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, ids = np.stack(frame["x"].to_numpy()), frame["vec_id"].to_numpy()
        return nearest(x[asks], ids[asks], x[~asks], ids[~asks], k)

    def compared(entries: DataFrame) -> DataFrame:
        """Large buckets are split: rows into parts, queries into parts, every part of one meets every part of the other."""
        sizes = entries.groupBy("place", "bucket").agg(F.sum((~F.col("asks")).cast("long")).alias("r"), F.sum(F.col("asks").cast("long")).alias("q"))
        parts = sizes.where("r > 0 and q > 0").select("place", "bucket", F.ceil(F.col("r") / GROUP_ROWS).alias("r"), F.ceil(F.col("q") / GROUP_ROWS).alias("q"))
        own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("asks"), F.col("q")).otherwise(F.col("r")))
        met = entries.join(parts, ["place", "bucket"]).withColumn("own", own)
        met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("asks"), F.col("r")).otherwise(F.col("q")) - 1)))
        met = met.withColumns({"row_part": F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")), "query_part": F.when(F.col("asks"), F.col("own")).otherwise(F.col("other"))})
        return met.groupBy("place", "bucket", "row_part", "query_part").applyInPandas(compare, FOUND)

    best = stored(_top(compared(entries), k), "search-found")
    short = rows.where("is_query").join(best.where(F.size("best") == k), F.col("vec_id") == F.col("query_id"), "left_anti")
    if n > k and not short.isEmpty():
        buckets = entries.where("place = 0 and not asks").select("place", "bucket").distinct()
        everywhere = short.withColumn("place", F.lit(0)).join(buckets, "place").select("place", "bucket", F.lit(True).alias("asks"), "vec_id", "x")
        again = _top(compared(entries.where("place = 0 and not asks").unionByName(everywhere)), k)
        best = best.join(again, "query_id", "left_anti").unionByName(again)
    ranked = best.select("query_id", F.posexplode("best").alias("i", "b"))
    return ranked.select("query_id", (F.col("i") + 1).cast("int").alias("rank"), F.col("b.vec_id").alias("vec_id"), F.col("b.score").alias("score"))
