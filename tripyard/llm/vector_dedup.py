"""Near-duplicate embeddings: cells from spherical k-means, blocked cosine products inside cells.

Every vector belongs to the cell of its most similar centroid. Vectors that link
can lie in two cells when the border runs between them, so a vector also visits
each earlier cell whose border is within the linking angle: no link is lost. Vectors
without clusters visit most cells, so cells are as large as a few matrix products
can compare, and their number follows the largest label, not the table. Cells
are compared block by block; a block pair returns, per vector, how many others it
links with and links that hold its group together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.tables import discard, stored, total
from tripyard.llm.vectors import by_length, is_usable
from tripyard.session import ship_package

CELL_ROWS = 16_384  # vectors of one label per cell aimed at
BLOCK_ROWS = 32_768  # vectors of a cell that a task compares with as many others, if they are short
BLOCK_VALUES = 1 << 22  # numbers in the vectors of a block, at most
TILE = 2048  # vectors per side of a matrix product
VALUES = 1_000_000  # numbers that a task holds at once, per matrix, while it places vectors in cells


def centroids(sample: np.ndarray, cells: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Unit centroids by spherical k-means over unit vectors."""
    rng = np.random.default_rng(seed)
    c = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        near = (sample @ c.T).argmax(axis=1)
        total = np.zeros_like(c)
        np.add.at(total, near, sample)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        c = np.where(size > 1e-12, total / np.maximum(size, 1e-12), c)
    return c


def cells_of(frame: pd.DataFrame, c: np.ndarray, reach: float) -> Iterator[pd.DataFrame]:
    """The cells that the vectors of a frame (vec_id, embedding, label) belong to or visit, a bounded number at a time."""
    ids, labels, whole = (frame[c].to_numpy() for c in ("vec_id", "label", "embedding"))
    for positions, vectors in by_length(frame["embedding"]):
        width = vectors.shape[1]
        step = max(1, VALUES // max(len(c), width))
        for begin in range(0, len(vectors), step):
            at, x = positions[begin : begin + step], vectors[begin : begin + step]
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            if width == c.shape[1]:
                cosine = x @ c.T
                home = cosine.argmax(axis=1)
                between = np.sqrt(np.maximum(0, 2 - 2 * (c[home] @ c.T)))
                visits = (cosine[np.arange(len(x)), home][:, None] - cosine <= reach * between + 1e-12) & (np.arange(len(c)) < home[:, None])
                visits[np.arange(len(x)), home] = True
                row, cell = np.nonzero(visits)
                own = cell == home[row]
            else:
                row, cell, own = np.arange(len(x)), np.full(len(x), -width), np.ones(len(x), bool)
            most = max(1, VALUES // width)
            for i in range(0, len(row), most):
                some = row[i : i + most]
                from_row = at[some]
                yield pd.DataFrame({"vec_id": ids[from_row], "label": labels[from_row], "cell": cell[i : i + most], "own": own[i : i + most], "embedding": whole[from_row]})


def link_blocks(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the vectors of two blocks (or inside one): vec_id, links, linked.

    `linked` is an id that the vector is connected with; over all rows these hold each
    group together. A vector can have several rows, whose `links` add up.
    """
    block, low, high = frame["block"].to_numpy(), frame["low"].iloc[0], frame["high"].iloc[0]
    ids, x = frame["vec_id"].to_numpy(), np.stack(frame["embedding"].to_numpy()).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
    links, group, joined = np.zeros(len(x), np.int64), ids.copy(), []
    for i in range(0, len(one), TILE):
        for j in range(i if low == high else 0, len(other), TILE):
            a, b = one[i : i + TILE], other[j : j + TILE]
            near = x[a] @ x[b].T >= threshold
            rows = near.any(axis=1)
            a, near = a[rows], near[rows]
            columns = near.any(axis=0)
            b, near = b[columns], near[:, columns]
            near &= ids[a][:, None] != ids[b]
            if not near.any():
                continue
            links[a] += near.sum(axis=1)
            if low != high or i != j:
                links[b] += near.sum(axis=0)
            both = np.union1d(a, b)
            start = before = group[both]
            while True:
                group[a] = np.minimum(group[a], np.where(near, group[b], np.iinfo(np.int64).max).min(axis=1))
                group[b] = np.minimum(group[b], np.where(near, group[a][:, None], np.iinfo(np.int64).max).min(axis=0))
                if (group[both] == before).all():
                    break
                before = group[both]
            left = (start != before) & (start != ids[both])  # groups that are now part of another
            joined.append(pd.DataFrame({"vec_id": ids[both[left]], "links": 0, "linked": start[left]}))
    hit = links > 0
    return pd.concat([pd.DataFrame({"vec_id": ids[hit], "links": links[hit], "linked": group[hit]}), *joined])


def paired_blocks(placed: DataFrame, width: int) -> DataFrame:
    """The vectors of each cell once per pair of blocks to compare, numbered `low` and `high`.

    A cell's own vectors meet each other and all visitors; visitors don't meet. `width` is
    the length of the vectors in cells from 0 on; the others are in cell -length.
    """
    length = F.when(F.col("cell") < 0, -F.col("cell")).otherwise(width)
    most = F.greatest(F.lit(1), F.least(F.lit(BLOCK_ROWS), F.floor(BLOCK_VALUES / length)))
    number = {name: F.ceil(F.count_if(rows) / most).cast("int").alias(name) for name, rows in (("owned", F.col("own")), ("visiting", ~F.col("own")))}
    blocks = placed.groupBy("label", "cell").agg(*number.values()).where("owned > 0")
    mark = F.xxhash64("vec_id")
    block = F.when(F.col("own"), F.pmod(mark, "owned")).otherwise(F.col("owned") + F.pmod(mark, F.greatest("visiting", F.lit(1))))
    last = F.col("owned") - 1 + F.when(F.col("own"), F.col("visiting")).otherwise(0)
    pairs = placed.join(blocks, ["label", "cell"]).withColumn("block", block.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return pairs.select("vec_id", "embedding", "label", "cell", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, sample_rows: int = 20_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of vectors (vec_id, embedding, label).

    Two vectors link when their labels are equal and not NULL, their lengths are equal and
    their cosine is at least `threshold`; unusable vectors link with nothing. Centroids
    have the most frequent length; vectors of another one share a cell with their like. Rows repeated in all three
    columns count once; each still gets its row. The representative kept of a
    component is its smallest vec_id. `sample_rows` bounds the vectors that centroids
    are fitted on; it affects speed only.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    able = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("embedding"))).distinct()
    sizes = able.groupBy("label").count()
    n, largest = total(sizes, F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0)))
    share = min(1.0, sample_rows / max(n, 1))
    chosen = able.where(F.shiftrightunsigned(F.xxhash64("vec_id"), 11) < int(share * 2**53)).select("embedding")
    lengths = by_length(chosen.toPandas()["embedding"])
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    sample = lengths[0][1]
    c = centroids(sample / np.linalg.norm(sample, axis=1, keepdims=True), min(4096, -(-largest // CELL_ROWS)))
    sent = spark.sparkContext.broadcast(c)
    reach = float(np.sqrt(1 - threshold**2)) + 1e-9

    def cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield from cells_of(frame, sent.value, reach)

    given = able.schema["embedding"].dataType.simpleString()
    placed = stored(able.mapInPandas(cells, f"vec_id long, label string, cell int, own boolean, embedding {given}"), "vector-cells")
    found = paired_blocks(placed, c.shape[1]).groupBy("label", "cell", "low", "high").applyInPandas(
        lambda frame: link_blocks(frame, threshold), "vec_id long, links long, linked long"
    )
    found = stored(found, "vector-links")
    discard(placed)
    degrees = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("linked").alias("b")))
    out = rows.select("vec_id").join(degrees, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
