"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets form one class; classes are compared. Two sets
with similarity t differ in few shingles, at most a known number D for their sizes.
Shingles are hashed into segments, whose number depends on the size band. A
differing shingle spoils one segment of each set, so two similar sets share a
segment among the D + 1 that come first in any fixed order. The order is chosen by
cost: segments with shingles that are rare among all documents come first. Very small sets, where D is at
most 1, are indexed whole with their one-deletion neighbourhoods instead.

Sets that share a segment are candidates. Each is first compared with the first and
the previous set of every list it is in, which joins most groups of copies at once: with one
of them at first, with the others where that leaves them in different groups. Then
every pair that still lies in different groups is compared. No candidate is left out. A comparison begins with
short sketches of the sets, which never differ in more places than the sets do; only
the texts of pairs that may still be similar are read again and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.tables import discard, stored
from tripyard.llm.words import mixed, shingles, word_hashes
from tripyard.session import ship_package

SMALL = 6  # sets below this size are indexed with one-deletion neighbourhoods
BAND = 24  # sets below this size have a segment per shingle; above, bands double in size
COUNTERS = 1 << 20  # shingles are counted by their hash in this many counters
BLOCK = 1 << 12  # counters that are summed together
_ODD = np.uint64(0xD6E8FEB86659FD93)


def band_of(size: int) -> tuple[int, int]:
    """(number, smallest size) of the band that a set of this size belongs to."""
    if size < SMALL:
        return 0, 1
    if size < BAND:
        return 1, SMALL
    n = (size // BAND).bit_length()
    return n + 1, BAND << (n - 1)


def fingerprint(sets: np.ndarray) -> int:
    """A 64-bit number for a set of shingle hashes."""
    return int(mixed(np.array([np.add.reduce(mixed(sets * _ODD)) + np.uint64(len(sets))], np.uint64)).view(np.int64)[0])


def _signatures(s: np.ndarray, band: int, low: int, differ: int, levels: np.ndarray) -> np.ndarray:
    """What a set is indexed under in one band, when similar sets differ from it in at most `differ` shingles."""
    tag = mixed(np.array([band], np.uint64))
    if band == 0:
        whole = np.add.reduce(mixed(s))
        return mixed(np.append(whole - mixed(s), whole)[0 if len(s) > 1 else 1 :] + tag)
    if band == 1:
        segment = np.arange(len(s))
        order = np.arange(len(s))
    else:
        segment = mixed(s + tag) % np.uint64(6 * low)
        order = np.argsort(segment, kind="stable")
        segment = segment[order]
    first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
    content = mixed(np.add.reduceat(mixed(s[order]), first) + tag + segment[first].astype(np.uint64) * np.uint64(band > 1))
    size = np.diff(np.append(first, len(s)))
    # A segment is at least as rare as its rarest shingle.
    level = np.minimum.reduceat(levels[(s[order] % np.uint64(COUNTERS)).astype(np.int64)], first)
    return content[np.lexsort((content, size == 1, level))[: differ + 1]]


def signatures(s: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set: any other set at least `percent` similar shares one of them.

    A set of a size similar sets of the band below can have is indexed there too.
    """
    n = len(s)
    band, low = band_of(n)
    most = lambda other: (n + other) * (100 - percent) // (100 + percent)
    out = [_signatures(s, band, low, most(n * 100 // percent), levels)]
    if band and n * percent <= (low - 1) * 100:
        below, start = band_of(low - 1)
        out.append(_signatures(s, below, start, most(low - 1), levels))
    return np.concatenate(out)


def sketch(s: np.ndarray) -> bytes:
    """Whether each of a number of buckets holds an odd number of the set's shingles, as bits.

    There are at least two bits per shingle, always a power of two of them.
    """
    bits = max(64, 1 << (2 * len(s) - 1).bit_length())
    odd = np.bincount((mixed(s) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """A lower bound for the number of shingles that only one of two sets has, from their sketches."""
    bits = 8 * min(len(x), len(y))
    folded = 0
    for one in (x, y):
        value = int.from_bytes(one, "little")
        for at in range(0, 8 * len(one), bits):
            folded ^= (value >> at) & ((1 << bits) - 1)
    return folded.bit_count()


def shingle_levels(docs: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles of each counter are among all documents: four times the binary logarithm of their number."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(COUNTERS, np.uint32)
        for frame in frames:
            for at in range(0, len(frame), 1000):
                found = [shingles(word_hashes(t), words) for t in frame["text"].iloc[at : at + 1000]]
                n += np.bincount((np.concatenate(found) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
        if n.any():
            yield pd.DataFrame({"block": np.arange(COUNTERS // BLOCK), "n": [b.tobytes() for b in n.reshape(-1, BLOCK)]})

    def summed(frame: pd.DataFrame) -> pd.DataFrame:
        n = np.zeros(BLOCK, np.int64)
        for one in frame["n"]:
            n += np.frombuffer(one, np.uint32)
        return pd.DataFrame({"block": frame["block"].iloc[:1], "levels": [(4 * np.log2(n + 1)).astype(np.uint8).tobytes()]})

    counts = docs.select("text").mapInPandas(counted, "block int, n binary")
    out = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint8)
    for row in counts.groupBy("block").applyInPandas(summed, "block int, levels binary").collect():
        out[row["block"]] = np.frombuffer(row["levels"], np.uint8)
    return out.ravel()


def similar_sets(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of docs (doc_id, text).

    Documents link when 100 * |intersection| >= percent * |union| of their sets of
    distinct shingles of `words` words. A shorter text is one shingle; a text
    without words, or NULL, has none and links with nothing. component_id is the
    smallest doc_id reachable by links. A NULL doc_id keeps its row and gets the
    component of its copies, or NULL.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = spark.sparkContext.broadcast(shingle_levels(docs, words))
    parts = max(256, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for frame in frames:
            marks, sizes, sketches, keys, owners = [], [], [], [], []
            for text in frame["text"]:
                s = shingles(word_hashes(text), words)
                sizes.append(len(s))
                marks.append(fingerprint(s) if len(s) else None)
                sketches.append(sketch(s) if len(s) and marks[-1] not in seen else None)
                if len(s) and marks[-1] not in seen:
                    seen.add(marks[-1])
                    keys.append(signatures(s, levels.value, percent))
                    owners.append(np.full(len(keys[-1]), marks[-1], np.int64))
            ids = [None if pd.isna(i) else int(i) for i in frame["doc_id"]]
            # The documents themselves, spread over the parts; without NULLs, which would turn long ids into floats.
            for at in range(0, len(ids), 64):
                rows = [{"doc_id": d or 0, "named": d is not None, "node": m or 0, "n_shingles": n, "sketch": k} for d, m, n, k in list(zip(ids, marks, sizes, sketches, strict=True))[at : at + 64]]
                yield pd.DataFrame({"part": [abs(hash((ids[at], at))) % parts], "keys": [b""], "owners": [b""], "docs": [rows]})
            if keys:
                k, o = np.concatenate(keys), np.concatenate(owners)
                part = (k % np.uint64(parts)).astype(np.int64)
                k = (k // np.uint64(parts)).astype(np.uint32)  # a part holds few enough for 32 bits
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                some = np.flatnonzero(np.diff(cuts))
                yield pd.DataFrame({
                    "part": some,
                    "keys": [k[order[cuts[p] : cuts[p + 1]]].tobytes() for p in some],
                    "owners": [o[order[cuts[p] : cuts[p + 1]]].tobytes() for p in some],
                    "docs": None,
                })

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        """Distinct lists of sets that share a signature, and the documents sent along."""
        k = np.frombuffer(b"".join(frame["keys"]), np.uint32)
        o = np.frombuffer(b"".join(frame["owners"]), np.int64)
        order = np.lexsort((o, k))
        k, o = k[order], o[order]
        if len(k):
            new = np.append(True, (k[1:] != k[:-1]) | (o[1:] != o[:-1]))
            k, o = k[new], o[new]
        first = np.flatnonzero(np.append(True, k[1:] != k[:-1])) if len(k) else np.zeros(0, int)
        last = np.append(first[1:], len(k)) if len(k) else first
        lists = {o[a:b].tobytes() for a, b in zip(first[last - first > 1], last[last - first > 1], strict=True)}
        rows = [(np.frombuffer(x, np.int64), None) for x in lists] + [(None, list(d)) for d in frame["docs"] if d is not None]
        return pd.DataFrame({"nodes": pd.Series([r[0] for r in rows], dtype=object), "docs": pd.Series([r[1] for r in rows], dtype=object)})

    docs_type = "docs array<struct<doc_id:long,named:boolean,node:long,n_shingles:long,sketch:binary>>"
    indexed = docs.mapInPandas(index, f"part int, keys binary, owners binary, {docs_type}")
    found = stored(indexed.groupBy("part").applyInPandas(meet, f"nodes array<long>, {docs_type}"), "shingle-index")
    members = found.where("docs is not null").select(F.explode("docs").alias("d")).select(
        F.when(F.col("d.named"), F.col("d.doc_id")).alias("doc_id"), F.when(F.col("d.n_shingles") > 0, F.col("d.node")).alias("node"), "d.n_shingles", "d.sketch"
    )
    lists = stored(found.where("nodes is not null").select("nodes").distinct(), "shared-segments")
    involved = lists.select(F.explode("nodes").alias("node")).distinct()
    shown = members.where("node is not null and doc_id is not null").join(involved, "node", "left_semi").groupBy("node")
    sets = stored(shown.agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"), F.max("sketch").alias("sketch")), "candidate-sets")
    members = stored(members.drop("sketch"), "set-members")
    discard(found)

    def possible(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            apart = np.array([least_difference(x, y) for x, y in zip(frame["a_sketch"], frame["b_sketch"], strict=True)], np.int64)
            yield frame.loc[apart * (100 + percent) <= (frame["a_size"] + frame["b_size"]) * (100 - percent), ["a", "b", "a_doc", "b_doc"]]

    def similar(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The pairs (a, b) that are similar, from the texts of each a followed by those of its partners."""
        current, first = None, None
        for frame in frames:
            keep = []
            for a, node, text in zip(frame["a"], frame["node"], frame["text"], strict=True):
                s = shingles(word_hashes(text), words)
                if not len(s) or fingerprint(s) != node:  # another text under the same doc_id
                    continue
                if node == a:
                    current, first = a, s
                elif current == a:
                    both = np.sort(np.concatenate([first, s]))
                    same = int((both[1:] == both[:-1]).sum())
                    if 100 * same >= percent * (len(both) - same):
                        keep.append((a, node))
            yield pd.DataFrame(keep, columns=["a", "b"], dtype=np.int64)

    def possible_pairs(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that may be similar by size and sketch, with a document of each."""
        a, b = (sets.select(F.col("node").alias(c), *[F.col(x).alias(f"{c}_{y}") for x, y in (("doc_id", "doc"), ("size", "size"), ("sketch", "sketch"))]) for c in ("a", "b"))
        fits = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent
        return stored(pairs.join(a, "a").join(b, "b").where(fits).mapInPandas(possible, "a long, b long, a_doc long, b_doc long"), "possible-pairs")

    def verified(near: DataFrame) -> DataFrame:
        """Those of the possible pairs whose texts are similar.

        Texts compress, hashes don't: a set travels as its text and is hashed again where
        it is compared. A text goes to each of its partners `a`, and that of `a` once to
        every thousand or so of them.
        """
        shares = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("a")) / 1000)
        near = near.withColumn("share", F.pmod(F.xxhash64("b"), shares))
        firsts = near.select(F.col("a_doc").alias("doc_id"), "a", "share", F.col("a").alias("node")).distinct()
        sent = near.select(F.col("b_doc").alias("doc_id"), "a", "share", F.col("b").alias("node")).unionByName(firsts)
        sent = stored(sent, "texts-to-send")
        texts = docs.join(sent, "doc_id").select("a", "share", "node", "text")
        together = texts.repartition("a", "share").sortWithinPartitions("a", "share", F.col("node") != F.col("a"))
        alike = stored(together.mapInPandas(similar, "a long, b long"), "similar-pairs")
        discard(sent)
        return alike

    def still_apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """The pairs whose sets lie in different groups."""
        for c in ("a", "b"):
            pairs = pairs.join(groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group")), c, "left")
        return pairs.where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).drop("a_group", "b_group")

    partners = lists.select("nodes", F.posexplode("nodes").alias("at", "b")).where("at > 0")
    partners = partners.select(F.explode(F.array(F.col("nodes")[0], F.expr("nodes[at - 1]"))).alias("a"), "b")
    near = possible_pairs(partners.distinct())
    # One partner each joins most groups; only pairs that are still apart need more texts.
    links = verified(near.groupBy("b", "b_doc").agg(F.min(F.struct("a", "a_doc")).alias("first")).select("first.*", "b", "b_doc"))
    links = links.unionByName(verified(still_apart(near, connected_components(links))))
    groups = connected_components(links)
    listed = lists.select(F.xxhash64("nodes").alias("list"), F.explode("nodes").alias("node"))
    listed = listed.join(groups, "node", "left").groupBy("list", F.coalesce("component", "node").alias("component"))
    # Sets are paired group by group, so those that are together already make no pairs.
    split = listed.agg(F.collect_list("node").alias("nodes")).groupBy("list").agg(F.collect_list("nodes").alias("m")).where(F.size("m") > 1)
    open_ = split.select("m", F.posexplode("m").alias("at", "x")).select("x", F.explode(F.expr("slice(m, at + 2, size(m))")).alias("y"))
    open_ = open_.select(F.explode("x").alias("x"), "y").select("x", F.explode("y").alias("y"))
    rest = open_.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    links = links.unionByName(verified(possible_pairs(rest)))
    groups = connected_components(links)
    placed = members.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = placed.where("node is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    out = placed.join(smallest, "group", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
