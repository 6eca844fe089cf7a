"""Repeated passages inside documents, found with compact windows.

Every sequence of at least `least` words has a min-hash: its five-word shingle with
the smallest hash. All sequences in which one shingle is the smallest form a window
(left end, shingle, right end), a node of the Cartesian tree over the hashes; about
2n / least windows stand for all sequences of a text, so no sequence is listed.
Windows with equal min-hashes under enough hash functions point to passages two
documents may share. Those are compared word by word before they are reported.

A window first meets only the first and the previous document with its min-hash,
which settles large groups of copies with few pairs. What no passage found so far
covers is then compared with every earlier document that has the same two min-hashes
in a sequence of `least` words, so an exact copy of that length is never missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import discard, passes, stored
from tripyard.llm.words import mixed, word_hashes
from tripyard.session import ship_package

HASHES = 4
PASSES = 6  # parts in which pairs are compared; only one part's copies of the texts take up disk at a time
AGREE = 2  # hash functions that must point to the same pair of places
GAP = 5  # words that may differ, be added or be missing at one place inside a passage


def ordered_shingles(words: np.ndarray, n: int = 5) -> np.ndarray:
    """The hash of the n words from each position on."""
    h = np.full(max(0, len(words) - n + 1), n, np.uint64)
    for i in range(n if len(h) else 0):
        h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - n + 1 + i])
    return h


def smallest(h: np.ndarray, length: int) -> np.ndarray:
    """The place of the smallest hash, the leftmost of equal ones, in each run of `length` hashes."""
    low, span = np.arange(len(h)), 1
    while span < length:
        step = min(span, length - span)
        a, b = low[: len(low) - step], low[step:]
        low, span = np.where(h[b] < h[a], b, a), span + step
    return low


def compact_windows(h: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(left, centre, right) of each tree node that spans at least `least` hashes; ties go to the left.

    A node spans that many exactly when it is the smallest of some run of that length,
    and the nearest smaller hash on either side of such a node is such a node too.
    """
    if len(h) < least:
        return (np.zeros(0, np.int64),) * 3
    centre = np.unique(smallest(h, least))
    left, right, stack = np.zeros(len(centre), np.int64), np.full(len(centre), len(h) - 1), []
    values = h[centre].tolist()
    for i, v in enumerate(values):
        while stack and values[stack[-1]] > v:
            right[stack.pop()] = centre[i] - 1
        left[i] = centre[stack[-1]] + 1 if stack else 0
        stack.append(i)
    return left, centre, right


ENTRY = np.dtype([("key", "<u8"), ("doc", "<i8"), ("at", "<i4")])
SEQUENCES = np.dtype([*ENTRY.descr, ("start", "<i4"), ("end", "<i4")])


def window_entries(doc: int, text: str, least: int) -> np.ndarray:
    """The min-hash and place of each window, under every hash function."""
    s, made = ordered_shingles(word_hashes(text)), []
    for f in range(HASHES):
        h = mixed(s + mixed(np.array([f + 1], np.uint64)))
        _, centre, _ = compact_windows(h, least - 4)
        e = np.zeros(len(centre), ENTRY)
        e["key"], e["doc"], e["at"] = h[centre], doc, centre
        made.append(e)
    return np.concatenate(made)


def sequence_entries(doc: int, text: str, least: int) -> np.ndarray:
    """For every two hash functions, the sequences of `least` words by their two min-hashes.

    Neighbouring sequences with the same two shingles are one entry, which spans the
    words from start to end. In text that repeats itself every few words, only the
    first and the last place of a stretch are kept.
    """
    s = ordered_shingles(word_hashes(text))
    if len(s) < least - 4:
        return np.zeros(0, SEQUENCES)
    lows, made = [smallest(mixed(s + mixed(np.array([f + 1], np.uint64))), least - 4) for f in range(HASHES)], []
    for f, g in combinations(range(HASHES), 2):
        a, b = lows[f], lows[g]
        new = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        e = np.zeros(len(new), SEQUENCES)
        e["key"] = mixed(s[a[new]] * np.uint64(31) + mixed(s[b[new]] + np.uint64(f * HASHES + g)))
        e["doc"], e["at"], e["start"], e["end"] = doc, a[new], new, np.append(new[1:], len(a)) - 1 + least
        made.append(e)
    e = np.concatenate(made)
    e = e[np.lexsort((e["at"], e["key"]))]
    first = np.append(True, (e["key"][1:] != e["key"][:-1]) | (e["at"][1:] - e["at"][:-1] >= 5))
    begin, stretch = np.flatnonzero(first), np.cumsum(first) - 1
    e["start"], e["end"] = np.minimum.reduceat(e["start"], begin)[stretch], np.maximum.reduceat(e["end"], begin)[stretch]
    return e[first | np.append(first[1:], True)]


def grouped_by_key(docs: DataFrame, entries: Callable[[int, str, int], np.ndarray], least: int, parts: int):
    """The entries of all documents, packed and grouped so that those of one key are together."""

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                all_ = np.concatenate([entries(d, t, least) for d, t in zip(frame["doc_id"], frame["text"], strict=True)])
                part = (all_["key"] % np.uint64(parts)).astype(np.int64)
                all_ = all_[np.argsort(part, kind="stable")]
                cuts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
                some = np.flatnonzero(np.diff(cuts))
                yield pd.DataFrame({"part": some, "entries": [all_[cuts[p] : cuts[p + 1]].tobytes() for p in some]})

    return docs.mapInPandas(packed, "part int, entries binary").groupBy("part")


def extended(x: np.ndarray, y: np.ndarray, percent: int) -> list[tuple[int, int, int]]:
    """(words of x, words of y, equal words) of the longest common start, and of the longest that is `percent` equal.

    Up to GAP words of either side may differ, be missing or be added at one place.
    """
    i = j = equal = 0
    whole = good = (0, 0, 0)
    while True:
        n = 64
        while n:  # equal words from here on, in growing steps
            u, v = x[i : i + n], y[j : j + n]
            m = min(len(u), len(v))
            differ = np.flatnonzero(u[:m] != v[:m])
            run = int(differ[0]) if len(differ) else m
            i, j, equal = i + run, j + run, equal + run
            n = 0 if run < n else 2 * n
        whole = (i, j, equal)
        if equal * 100 >= max(i, j) * percent:
            good = whole
        u, v = x[i : i + GAP + 2].tolist(), y[j : j + GAP + 2].tolist()
        # Off the diagonal one equal word may be chance, so two are asked for.
        again = [
            (max(p, q), p != q, p, q)
            for p in range(min(len(u), GAP + 1))
            for q in range(min(len(v), GAP + 1))
            if u[p] == v[q] and (p == q or u[p + 1 : p + 2] == v[q + 1 : q + 2] != [])
        ]
        if not again:
            return [whole, good]
        *_, p, q = min(again)
        i, j = i + p, j + q


def shared_run(x: np.ndarray, y: np.ndarray, at_x: int, at_y: int, percent: int) -> tuple[int, int, int, int, float]:
    """(start in x, end in x, start in y, end in y, share of equal words) of the passage around two matching places."""
    for back, ahead in zip(extended(x[:at_x][::-1], y[:at_y][::-1], percent), extended(x[at_x:], y[at_y:], percent), strict=True):
        share = (back[2] + ahead[2]) / max(back[0] + ahead[0], back[1] + ahead[1])
        if share * 100 >= percent:
            break
    return at_x - back[0], at_x + ahead[0], at_y - back[1], at_y + ahead[1], share


def repeated_passages(docs: DataFrame, least: int = 50, percent: int = 75) -> DataFrame:
    """Passages of at least `least` words that an earlier document also has.

    Returns doc_id, start_word, end_word (exclusive), match_doc_id, match_start_word and
    similarity (share of equal words in the longer side, at least percent / 100). "Earlier" is the smaller
    doc_id. Documents with a NULL or repeated doc_id: NULLs are left out, of repeated
    ids the row with the smallest text counts. Case is ignored. Clean documents have no row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = max(256, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        """Each window is paired with the first and with the previous document that has its min-hash."""
        e = np.frombuffer(b"".join(frame["entries"]), ENTRY)
        e = e[np.lexsort((e["at"], e["doc"], e["key"]))]
        new = np.append(True, e["key"][1:] != e["key"][:-1])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        doc_start = np.append(True, new[1:] | (e["doc"][1:] != e["doc"][:-1]))
        before = np.flatnonzero(doc_start)[np.cumsum(doc_start) - 1] - 1
        out = []
        for other in (first, np.maximum(before, first)):
            some = e["doc"][other] < e["doc"]
            out.append(pd.DataFrame({"a": e["doc"][other][some], "b": e["doc"][some], "at_a": e["at"][other][some], "at_b": e["at"][some]}))
        return pd.concat(out).drop_duplicates()

    def repeated(frame: pd.DataFrame) -> pd.DataFrame:
        """Entries whose key more than one document has."""
        e = np.frombuffer(b"".join(frame["entries"]), SEQUENCES)
        e = e[np.lexsort((e["doc"], e["key"]))]
        begin = np.flatnonzero(np.append(True, e["key"][1:] != e["key"][:-1]))
        size = np.diff(np.append(begin, len(e)))
        e = e[np.repeat(e["doc"][begin] != e["doc"][begin + size - 1], size)]
        return pd.DataFrame({"key": e["key"].astype("<i8"), **{c: e[c] for c in ("doc", "at", "start", "end")}})

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "words": [word_hashes(t).tobytes() for t in frame["text"]]})

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = set()
            for a, b, places, x, y in frame[["a", "b", "places", "x", "y"]].itertuples(index=False):
                x, y, seen = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), []
                for at_y, at_x in sorted((p["at_b"], p["at_a"]) for p in places):
                    if at_y >= len(y) or at_x >= len(x) or x[at_x] != y[at_y]:
                        continue
                    shift = at_y - at_x  # the same places may also match in another alignment
                    if any(s <= at_x < e and start <= at_y < end and min(start - s, end - e) <= shift <= max(start - s, end - e) for s, e, start, end in seen):
                        continue
                    s, e, start, end, share = shared_run(x, y, at_x, at_y, percent)
                    seen.append((s, e, start, end))
                    if end - start >= least and share * 100 >= percent:
                        rows.add((b, start, end, a, s, share))
            yield pd.DataFrame(list(rows), columns=["doc_id", "start_word", "end_word", "match_doc_id", "match_start_word", "similarity"])

    def verified(met: DataFrame, agree: int) -> DataFrame:
        """The passages around the places (a, at_a) and (b, at_b) that documents may share."""
        near = met.groupBy("a", "b").agg(F.collect_set(F.struct("at_b", "at_a")).alias("places"))
        near = stored(near.where(F.size("places") >= agree), "passage-pairs")
        involved = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        texts = docs.join(involved, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
        words = stored(texts.mapInPandas(hashed, "doc_id long, words binary"), "passage-words")
        left = words.select(F.col("doc_id").alias("a"), F.col("words").alias("x"))
        right = words.select(F.col("doc_id").alias("b"), F.col("words").alias("y"))
        passage = "doc_id long, start_word int, end_word int, match_doc_id long, match_start_word int, similarity double"
        rows = [stored(part.join(left, "a").join(right, "b").mapInPandas(verify, passage), "passages") for part in passes(near, "a", PASSES)]
        discard(near, words)
        return reduce(DataFrame.unionByName, rows)

    met = grouped_by_key(docs, window_entries, least, parts).applyInPandas(meet, "a long, b long, at_a int, at_b int")
    found = verified(met, AGREE)
    sequences = stored(grouped_by_key(docs, sequence_entries, least, parts).applyInPandas(repeated, "key long, doc long, at int, start int, end int"), "passage-sequences")
    covered = (F.col("doc") == F.col("doc_id")) & (F.col("start") >= F.col("start_word")) & (F.col("end") <= F.col("end_word"))
    left_over = sequences.join(found.select("doc_id", "start_word", "end_word").distinct(), covered, "left_anti")
    earlier = sequences.select("key", F.col("doc").alias("a"), F.col("at").alias("at_a"))
    rest = left_over.select("key", F.col("doc").alias("b"), F.col("at").alias("at_b")).join(earlier, "key").where("a < b")
    found = found.unionByName(verified(rest, 1))  # two hash functions agree on each place already
    discard(sequences)
    # One row per passage: its earliest match.
    best = F.min(F.struct("match_doc_id", "match_start_word", "similarity")).alias("m")
    return found.groupBy("doc_id", "start_word", "end_word").agg(best).select("doc_id", "start_word", "end_word", "m.*")
