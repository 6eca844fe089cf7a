"""Language identification with unigram pieces, summed over all segmentations of a word.

For each language the model holds the probability of every piece of a fixed public
vocabulary. A word's probability is the sum, over all ways to cut it into pieces,
of the product of their probabilities; a forward pass over its characters gives
that sum. A text belongs to the language in which its words are likeliest.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.words import WordScores, letters_matrix, mixed, with_text_columns
from tripyard.session import ship_package

TOGETHER = 250_000  # characters, padding included, of words that share a forward pass
PIECE = 16  # longest piece used; the public vocabularies have no longer ones
UNKNOWN = 1e-7  # probability of a character that is no piece
SCALE = 50.0  # per character, keeps products of small probabilities in range

_PLAIN_LETTER = re.compile("[A-Za-z]")


def has_letter(text: str) -> bool:
    return bool(_PLAIN_LETTER.search(text)) or any(map(str.isalpha, text))


def _piece_hashes(points: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the `length` characters that end at each column from length - 1 on."""
    n = points.shape[-1] - length + 1
    h = np.full((*points.shape[:-1], n), length, np.uint64)
    for i in range(length):
        h = h * np.uint64(0x9E3779B97F4A7C15) + points[..., i : i + n] + np.uint64(1)
    return mixed(h)


@dataclass
class PieceModel:
    """languages, and piece hashes (sorted) with one probability per language."""

    languages: list[str]
    hashes: np.ndarray
    probabilities: np.ndarray

    def __post_init__(self):
        self.slots = np.full(1 << 22, -1, np.int32)
        self.slots[(self.hashes >> np.uint64(42)).astype(np.int64)] = np.arange(len(self.hashes))
        hit = self.slots[(self.hashes >> np.uint64(42)).astype(np.int64)] == np.arange(len(self.hashes))
        self.crowded = np.flatnonzero(~hit)  # pieces whose slot another one took

    def _find(self, h: np.ndarray) -> np.ndarray:
        """Row of each hash, or -1."""
        at = self.slots[(h >> np.uint64(42)).astype(np.int64)]
        other = np.nonzero((at >= 0) & (self.hashes[at] != h))
        at[other] = -1
        if len(self.crowded) and len(other[0]):  # a crowded piece lies only in a slot that another one took
            lost, asked = self.hashes[self.crowded], h[other]
            i = np.minimum(np.searchsorted(lost, asked), len(lost) - 1)
            at[other] = np.where(lost[i] == asked, self.crowded[i], -1)
        return at

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        marked = ["▁" + w for w in words]
        out, at = np.zeros((len(words), len(self.languages))), np.argsort([len(w) for w in marked], kind="stable")
        while len(at):  # words of similar length go together; the longest come first
            longest = len(marked[at[-1]])
            now, at = at[-max(1, TOGETHER // longest) :], at[: -max(1, TOGETHER // longest)]
            out[now] = self._forward([marked[i] for i in now], longest)
        return out

    def _forward(self, words: list[str], longest: int) -> np.ndarray:
        """Sums over all segmentations; the last rows suffice for the next, so memory doesn't grow with a word."""
        points, lengths = letters_matrix(words, longest)
        points = points.astype(np.uint64)
        found = [self._find(_piece_hashes(points, k)) for k in range(1, min(PIECE, longest) + 1)]
        held = [k for k, f in enumerate(found, 1) if (f >= 0).any()]
        ways, scale = np.zeros((PIECE + 1, len(words), len(self.languages))), np.zeros((len(words), len(self.languages)))
        ways[0], out = 1.0, np.zeros((len(words), len(self.languages)))
        for end in range(1, longest + 1):
            now = ways[(end - 1) % (PIECE + 1)] * (UNKNOWN * SCALE)
            for k in held:
                if k > end:
                    break
                piece = found[k - 1][:, end - k]
                some = np.flatnonzero(piece >= 0)
                now[some] += ways[(end - k) % (PIECE + 1), some] * self.probabilities[piece[some]] * SCALE**k
            ways[end % (PIECE + 1)] = now
            done = lengths == end
            if done.any():
                out[done] = np.log(now[done]) + scale[done]
            if end % PIECE == 0:  # keeps long products in range
                most = ways.max(axis=0)
                ways /= most
                scale += np.log(most)
        return out - (lengths * np.log(SCALE))[:, None]


def fit(docs: DataFrame, vocabulary_path: str, sample_rows: int = 20_000, smoothing: float = 0.2) -> PieceModel:
    """Learn piece probabilities from rows of docs (text, lang) whose lang is not NULL.

    At most about `sample_rows` rows are used, the same share of every language's
    but at least 500 of each, chosen by a hash of their text. Pieces are counted as
    the vocabulary's own tokenizer cuts the text.
    """
    import sentencepiece

    ship_package(docs.sparkSession)
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return PieceModel([], np.zeros(1, np.uint64), np.zeros((1, 0)))
    share = sample_rows / max(1, sum(counts.values()))
    limit = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, max(share, 500 / n)))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    with open(vocabulary_path, "rb") as f:
        vocabulary = f.read()
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sp = sentencepiece.SentencePieceProcessor(model_proto=sent.value)
        seen: dict[str, Counter] = defaultdict(Counter)
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"], strict=True):
                seen[lang].update(sp.encode(text.lower(), num_threads=1))
        for lang, n in seen.items():
            yield pd.DataFrame({"lang": lang, "piece": list(n), "n": list(n.values())})

    used = rows.select("lang", "text").where(chance < limit[F.col("lang")])
    pieces = used.mapInPandas(count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    sp = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    languages = sorted(counts)
    table = np.zeros((sp.get_piece_size(), len(languages)))
    table[pieces["piece"], pieces["lang"].map(languages.index)] = pieces["n"]
    names = [sp.id_to_piece(i) for i in range(len(table))]
    use = [i for i, p in enumerate(names) if 0 < len(p) <= PIECE and not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i))]
    table = table[use] + smoothing
    hashes = np.zeros(len(use), np.uint64)
    for k in range(1, PIECE + 1):
        at = np.array([j for j, i in enumerate(use) if len(names[i]) == k], int)
        if len(at):
            points, _ = letters_matrix([names[use[j]] for j in at], k)
            hashes[at] = _piece_hashes(points.astype(np.uint64), k)[:, 0]
    order = np.argsort(hashes)
    return PieceModel(languages, hashes[order], (table / table.sum(axis=0))[order])


def predict(docs: DataFrame, model: PieceModel, keep: list[str]) -> DataFrame:
    """`keep` with lang_pred and score (the language's share of the probability of all).

    A text that is NULL or has no letter gets `und` and 0; ties go to the first language by name.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        m = sent.value
        words = WordScores(m.score, len(m.languages))

        def compute(texts: list) -> tuple:
            known = np.array([t is not None and has_letter(t) for t in texts], bool)
            if not m.languages:
                return ["und"] * len(texts), np.zeros(len(texts))
            logs = words.sums(texts)
            best = logs.argmax(axis=1)
            shares = 1 / np.exp(np.clip(logs - logs.max(axis=1, keepdims=True), -700, 0)).sum(axis=1)
            return [m.languages[b] if k else "und" for b, k in zip(best, known, strict=True)], np.where(known, shares, 0.0)

        return compute

    return with_text_columns(docs, keep, "lang_pred string, score double", start)
