"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes ratios.

A feature is a hashed run of 3 to 6 characters inside a word. Its value is its
log-count ratio, how much likelier it is in toxic texts than in others, times the
number of the text's distinct words that hold it. A logistic regression weighs
these values. Features that are as common in both kinds have a ratio near zero,
so long texts gather no score from ordinary words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import stored, total
from tripyard.llm.words import WordScores, forget, letters_matrix, mixed, with_text_columns
from tripyard.session import ship_package

GRAMS = (3, 4, 5, 6)
BITS = 20
SAMPLE_ROWS = 12_000  # labelled texts that a model is fitted on
PART = 500_000  # features of the sample that a step of the fit reads together
WORD = 40  # n-grams of a word that are read in one row; longer words take several rows


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, hashed n-gram) of every n-gram; words get an edge mark before and after."""
    more = max(GRAMS) - 1  # a row also holds the letters that its last n-grams run into
    marked = [f"\x02{w}\x03" for w in words]
    runs = [w[i : i + WORD + more] for w in marked for i in range(0, len(w), WORD)]
    owner = np.repeat(np.arange(len(words)), [-(-len(w) // WORD) for w in marked])
    points, lengths = letters_matrix(runs, WORD + more)
    points = points[:, : int(lengths.max(initial=0))].astype(np.uint64)
    rows, grams = [], []
    for k in GRAMS:
        n = points.shape[1] - k + 1
        if n <= 0:
            continue
        h = np.full((len(runs), n), k, np.uint64)
        for i in range(k):
            h = h * np.uint64(0x9E3779B97F4A7C15) + points[:, i : i + n]
        run, _ = real = np.nonzero(np.arange(n) < np.minimum(lengths - k + 1, WORD)[:, None])
        rows.append(owner[run])
        grams.append((mixed(h[real]) >> np.uint64(64 - BITS)).astype(np.int64))
    return (np.concatenate(rows), np.concatenate(grams)) if rows else (np.zeros(0, int), np.zeros(0, int))


@dataclass
class GramModel:
    """A weight per hashed n-gram (its ratio is multiplied in) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, words: list[str]) -> np.ndarray:
        row, gram = word_grams(words)
        return np.bincount(row, self.weights[gram], len(words))[:, None]


def _logistic(ends: np.ndarray, features: np.ndarray, counts: np.ndarray, ratios: np.ndarray, y: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge-penalised logistic regression on sparse rows, by Adam steps.

    Row i holds the features from ends[i - 1] to ends[i], each `counts` times its ratio.
    A step goes through them in parts, so memory stays near that of the rows.
    """
    width, starts = len(ratios), np.concatenate([[0], ends[:-1]])
    cuts = np.unique(np.concatenate([[0], np.searchsorted(ends, np.arange(PART, ends[-1], PART)), [len(ends)]]))
    w, m, v = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    w[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    w[:-1] = 0.1
    for step in range(1, 301):
        g, off = np.zeros(width), 0.0
        for a, b in zip(cuts, cuts[1:]):
            part = slice(starts[a], ends[b - 1])
            used, row = features[part], np.repeat(np.arange(b - a), ends[a:b] - starts[a:b])
            values = counts[part] * ratios[used]
            z = np.bincount(row, values * w[used], b - a) + w[-1]
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[a:b]
            g += np.bincount(used, values * error[row], width)
            off += error.sum()
        g = np.append(g / len(y) + penalty * w[:-1], off / len(y))
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, features: int = 20_000, penalty: float = 1e-5) -> GramModel:
    """Learn from labelled (text, toxic 0 or 1); rows with a NULL in either are skipped.

    `sample_rows` bounds the rows used (about; chosen by a hash of the text), and
    `features` the n-grams kept: those whose ratio is best supported by the counts.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col("text").isNotNull() & F.col("toxic").isNotNull()).select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = stored(rows, "labelled-texts")
    share = min(1.0, sample_rows / max(1, rows.count()))
    rows = rows.where(F.shiftrightunsigned(F.xxhash64("text"), 11) < int(share * 2**53))
    texts_of = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not texts_of.get(1) or not texts_of.get(0):
        return GramModel(np.zeros(1 << BITS), -20.0 if texts_of.get(0) or not texts_of else 20.0)

    def grams(frame: pd.DataFrame) -> Iterator[np.ndarray]:
        return (word_grams(list(set(t.lower().split())))[1] for t in frame["text"])  # one text's at a time

    def presence(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        seen = np.zeros((2, 1 << BITS), np.int64)
        for frame in frames:
            for g, y in zip(grams(frame), frame["toxic"], strict=True):
                seen[int(y > 0), np.unique(g)] += 1
        some = np.flatnonzero(seen.sum(axis=0))
        yield pd.DataFrame({"gram": some, "clean": seen[0, some], "toxic": seen[1, some]})

    n = stored(rows.mapInPandas(presence, "gram long, clean long, toxic long").groupBy("gram").agg(*[(F.sum(c) + 1).alias(c) for c in ("clean", "toxic")]), "gram-counts")
    all_clean, all_toxic = total(n, F.sum("clean"), F.sum("toxic"))
    ratio = F.log(F.col("toxic") / F.lit(float(all_toxic))) - F.log(F.col("clean") / F.lit(float(all_clean)))
    support = F.abs("ratio") / F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    best = n.withColumn("ratio", ratio).withColumn("support", support).where("support > 3").orderBy(F.desc("support"), "gram").limit(features)
    best = best.select("gram", "ratio").toPandas()  # at most `features` rows
    if not len(best):
        return GramModel(np.zeros(1 << BITS), float(np.log(texts_of[1] / texts_of[0])))
    place = np.full(1 << BITS, -1, np.int32)
    place[best["gram"]] = np.arange(len(best))
    sent = labelled.sparkSession.sparkContext.broadcast(place)

    def chosen(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            known = [np.unique(f[f >= 0], return_counts=True) for f in (sent.value[g] for g in grams(frame))]
            yield pd.DataFrame({
                "toxic": frame["toxic"], "size": [len(k[0]) for k in known],
                "features": [k[0].astype("<u4").tobytes() for k in known], "n": [np.minimum(k[1], 65_535).astype("<u2").tobytes() for k in known],
            })

    sample = rows.mapInPandas(chosen, "toxic int, size int, features binary, n binary").toPandas()
    used, counts = np.frombuffer(b"".join(sample.pop("features")), "<u4"), np.frombuffer(b"".join(sample.pop("n")), "<u2")
    ratios = best["ratio"].to_numpy()
    weights, intercept = _logistic(np.cumsum(sample["size"].to_numpy(np.int64)), used, counts, ratios, (sample["toxic"] > 0).to_numpy(float), penalty)
    scale = np.zeros(1 << BITS)
    scale[best["gram"]] = ratios * weights
    return GramModel(scale, intercept)


def score(docs: DataFrame, model: GramModel, keep: list[str]) -> DataFrame:
    """`keep` with score, 0 to 1: how likely the text is toxic. NULL and empty texts get the score of no words."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        words = WordScores(sent.value.score, 1)
        return lambda texts: (1 / (1 + np.exp(-np.clip(words.sums(texts, distinct=True)[:, 0] + sent.value.intercept, -500, 500))),)

    return with_text_columns(docs, keep, "score double", start)
