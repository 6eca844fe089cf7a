"""Vector operators against brute-force versions on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.test_text_operators import groups_of
from tripyard.llm import neighbours, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((400, 16))
    for i in range(0, 400, 5):
        x[i] = x[rng.integers(400)] + rng.standard_normal(16) * rng.choice([0, 0.05, 0.3])
    made = [(i, [float(c) for c in v], int(i % 2), "c") for i, v in enumerate(x.astype(np.float32))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    made += [(400 + i, v, 0, None) for i, v in enumerate(odd)]
    return [*made, (406, made[0][1], None, "c")]


def matrix(rows):
    return np.array([r[1] for r in rows[:400]], float)


def test_links_and_groups_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 60)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 20)
    u = matrix(rows)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    link = (u @ u.T >= 0.93) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2) & ~np.eye(400, dtype=bool)
    got = vector_dedup.near_duplicates(spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)).orderBy("vec_id").collect()
    assert len(got) == len(rows) + 1 and [r["vec_id"] for r in got][3:5] == [3, 3]
    got = [*got[:3], *got[4:]]
    assert [r["n_links"] for r in got] == [*link.sum(axis=1), *[0] * 7]
    assert [r["component_id"] for r in got] == [*groups_of(400, lambda a, b: link[a, b]), *range(400, 407)]
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert vector_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbours_reach_the_asked_recall(spark, rows, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 20)
    x = matrix(rows)
    got = neighbours.search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 400, 10):
        own = [r for r in got if r["query_id"] == q]
        d = np.sqrt(((np.vstack([x, x[:1]]) - x[q]) ** 2).sum(axis=1))
        d[q] = np.inf
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(r["score"], r["vec_id"]) for r in own] == sorted((r["score"], r["vec_id"]) for r in own)
        assert all(r["score"] == pytest.approx(d[min(r["vec_id"], 400) if r["vec_id"] != 406 else 400], rel=1e-12) for r in own)
        hits += len({r["vec_id"] if r["vec_id"] < 400 else 400 for r in own} & set(np.lexsort((np.arange(401), d))[:10].tolist()))
    assert hits >= 0.9 * 400
    assert neighbours.search(spark.createDataFrame(rows[:4], SCHEMA), F.col("vec_id") == 0).count() == 3
    assert neighbours.search(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_vectors_of_several_lengths(spark):
    """A longer vector comes first; the others keep their links, and so do vectors of a rare length among themselves."""
    made = [(0, [1.0] * 20, 1, None)] + [(i, [1.0, 2.0, 3.0], 1, None) for i in range(1, 6)] + [(i, [1.0] * 20, 1, None) for i in (6, 7)]
    rows = spark.createDataFrame(made, SCHEMA).coalesce(1)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.near_duplicates(rows).collect()}
    assert got == {0: (2, 0), 6: (2, 0), 7: (2, 0), **{i: (4, 1) for i in range(1, 6)}}
    found = neighbours.search(rows, F.lit(True)).collect()
    assert {r["query_id"] for r in found} == set(range(1, 6)) and len(found) == 20


def test_many_labels_need_no_more_cells(spark, monkeypatch):
    """Vectors without clusters visit most cells, so the cells follow the largest label and not the whole table."""
    placed, store = [], vector_dedup.stored
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 40)
    monkeypatch.setattr(vector_dedup, "stored", lambda df, purpose: placed.append((purpose, df.count())) or store(df, purpose))
    x = np.random.default_rng(8).standard_normal((400, 16))
    made = [(i, [float(c) for c in v], i % 10, None) for i, v in enumerate(x)]
    assert vector_dedup.near_duplicates(spark.createDataFrame(made, SCHEMA)).count() == 400
    assert dict(placed)["vector-cells"] == 400


def test_groups_that_only_a_later_tile_joins(monkeypatch):
    """Links of one block are found in tiles; the rows returned still hold each chain together, and links are counted once."""
    monkeypatch.setattr(vector_dedup, "TILE", 3)
    angles = np.random.default_rng(2).permutation(40) * 0.3
    angles = np.where(angles > 5.5, angles % 5.5 + 0.15, angles)
    x = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    link = (x @ x.T >= 0.93) & ~np.eye(40, dtype=bool)
    for block in (np.zeros(40, int), np.arange(40) % 2):
        frame = pd.DataFrame({"vec_id": np.arange(40), "embedding": list(x), "block": block, "low": 0, "high": block.max()})
        found = vector_dedup.link_blocks(frame, 0.93)
        want = link & ((block[:, None] != block) | (block.max() == 0))
        assert found.groupby("vec_id")["links"].sum().reindex(range(40), fill_value=0).tolist() == want.sum(axis=1).tolist()
        joined = set(zip(found["vec_id"], found["linked"]))
        assert groups_of(40, lambda a, b: (a, b) in joined or (b, a) in joined) == groups_of(40, lambda a, b: want[a, b])
