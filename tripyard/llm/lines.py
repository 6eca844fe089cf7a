"""Removing lines that repeat or nearly repeat earlier lines, by an exact set-similarity join.

A line's set holds its distinct words. Two sets with Jaccard similarity t share a
word among the first |x| - ceil(t |x|) + 1 of each when both are ordered the same
way; rare words come first, so few lines share one. Of the smaller set even fewer
words need to be looked at, and only sets of neighbouring size bands meet. At the first word they share,
enough words must be left in both to reach t, which covers length and position.
Each set also has a bitmap in which every word flips one bit: two bitmaps that
differ in more bits than the sets may differ in words rule the pair out. The pairs
left are verified word by word. Only DataFrame functions are used.

A large group of near copies would give all its pairs. So every set is first compared
with the most similar of the earliest ones that have a min-hash in common with it. Sets found to repeat
an earlier one are settled, and the join leaves out pairs of two settled sets.

Word frequencies are counted in a fixed number of hash buckets, which bounds what
the driver holds; two words in one bucket only change the order.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import discard, passes, stored

RARITY_BITS = 16
PASSES = 6  # parts in which sets are joined by their first words; only one takes up disk at a time
FLIP = 0x1B873593A5A5A5A5  # bits that give the words' hashes another order


def _spaced(text: Column, others: str = "\t\v\f\r") -> Column:
    """text with blanks for other white space; splitting at one fixed character is much faster than by a pattern."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), others, text)


def _line_words(line: Column) -> Column:
    """Hashes of the distinct words of a line whose white space is blanks."""
    words = F.array_remove(F.split(F.lower(line), " "), "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _bucket(word: Column) -> Column:
    return word.bitwiseAND(F.lit((1 << RARITY_BITS) - 1)).cast("int")


def _rarity_order(docs: DataFrame) -> Column:
    """The place of each hash bucket when buckets are ordered by how often their words occur, as one constant array."""
    words = docs.select(F.explode(F.split(F.lower(_spaced(F.col("text"), "\n\t\v\f\r")), " ")).alias("w")).where("w != ''")
    often = {r["b"]: r["count"] for r in words.groupBy(_bucket(F.xxhash64("w")).alias("b")).count().collect()}
    place = [0] * (1 << RARITY_BITS)
    for i, b in enumerate(sorted(range(len(place)), key=lambda b: often.get(b, 0))):
        place[b] = i
    return F.split(F.lit(",".join(map(str, place))), ",").cast("array<int>")


def _lines(docs: DataFrame, order: Column) -> DataFrame:
    """docs without text, and (line_no, hashes, words, key) of lines with at least one word.

    `words` is sorted, rare words first: the place of a word's bucket replaces the
    bucket's number in the hash, so words stay distinct. `key` stands for the set.
    """
    half = 1 << (RARITY_BITS - 1)
    place = lambda w: (F.element_at(order, _bucket(w) + 1) - half).cast("long")
    number = lambda w: F.shiftleft(place(w), 64 - RARITY_BITS).bitwiseOR(F.shiftrightunsigned(w, RARITY_BITS))
    lines = docs.select("*", F.posexplode(F.split(_spaced(F.col("text")), "\n")).alias("line_no", "line")).drop("text")
    # Exploding a list of one set or none computes it once; a filter on its size would compute it again.
    not_blank = F.filter(F.array(_line_words(F.col("line"))), lambda words: F.size(words) > 0)
    hashed = lines.select("*", F.explode(not_blank).alias("hashes")).drop("line")
    ranked = F.sort_array(F.transform("hashes", number))
    return hashed.select("*", F.explode(F.array(ranked)).alias("words")).withColumn("key", F.xxhash64("words"))


def _bitmap(half: int) -> Column:
    """One half of 128 bits, of which every word flips one."""
    own = F.filter("words", lambda w: w.bitwiseAND(F.lit(64)) == half * 64)
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(own, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w)))


def _differ(a: str, b: str) -> Column:
    """In how many bits the bitmaps of two sets differ; the sets differ in as many words at least."""
    return F.bit_count(F.col(f"{a}.bits_a").bitwiseXOR(F.col(f"{b}.bits_a"))) + F.bit_count(F.col(f"{a}.bits_b").bitwiseXOR(F.col(f"{b}.bits_b")))


def _may_reach(a: str, b: str, percent: int) -> Column:
    """Whether the bitmaps of two sets leave room for the similarity."""
    both = F.col(f"{a}.size") + F.col(f"{b}.size")
    return (both - _differ(a, b)) * (100 + percent) >= both * 2 * percent


def _leader_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y) of keys: every set y with the likeliest of the earliest sets x that have one of its min-hashes.

    They settle most members of a large group of near copies with one pair each.
    """
    rows = sets.select(F.struct("first", "key", "size", "bits_a", "bits_b").alias("b"), F.explode("smallest").alias("m"))
    leaders = rows.groupBy("m").agg(F.min("b").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = rows.join(leaders, "m").where((F.col("a.key") != F.col("b.key")) & _may_reach("a", "b", percent))
    likeliest = F.min(F.struct(_differ("a", "b").alias("differ"), F.col("a.first").alias("first"), F.col("a.key").alias("x")))
    return met.groupBy(F.col("b.key").alias("y")).agg(likeliest.alias("a")).select("a.x", "y")


def _candidates(heads: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y) of keys of sets that may be `percent` similar, at least one of them `open`, by one word of each per row.

    x is the smaller set. Its size is at least `percent` of the other's, so it lies in the same size band or the one below.
    """
    band = F.floor(F.log("size") / math.log(100.1 / percent)).cast("int")
    heads = heads.select("w", "key", "size", "at", "bits_a", "bits_b", "open", band.alias("band"))
    small = heads.where(F.col("at") * (100 + percent) <= F.col("size") * (100 - percent))
    small = small.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    near = small.alias("a").join(
        heads.alias("b"),
        (F.col("a.w") == F.col("b.w"))
        & (F.col("a.band") == F.col("b.band"))
        & ((F.col("a.size") < F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.key") < F.col("b.key"))))
        & _may_reach("a", "b", percent)
        & (F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at")) * (100 + percent) >= (F.col("a.size") + F.col("b.size")) * percent)
        & (F.col("a.open") | F.col("b.open")),
    )
    return near.select(F.col("a.key").alias("x"), F.col("b.key").alias("y")).distinct()


def repeated_lines(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, mark, gone) for documents with lines to remove; mark is the text's hash, gone lists line numbers from 0.

    A line goes when an earlier line, by doc_id and line number, is at least
    `percent` similar. Lines without words stay. Rows that repeat both doc_id and
    text count as one document. A NULL doc_id comes first.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("mark")).where(F.col("text").isNotNull())
    order = _rarity_order(docs)
    size = F.size("words")
    found = _lines(docs, order).select(
        "key",
        F.struct("doc_id", "line_no", "mark").alias("place"),
        size.alias("size"),
        _bitmap(0).alias("bits_a"),
        _bitmap(1).alias("bits_b"),
        F.array(F.array_min("hashes"), F.array_max("hashes"), F.array_min(F.transform("hashes", lambda h: h.bitwiseXOR(F.lit(FLIP))))).alias("smallest"),
        # Half of a word's bits are enough to find sets that may share it, and keep the order.
        F.transform(F.slice("words", 1, size - F.ceil(size * percent / 100).cast("int") + 1), lambda w: F.shiftright(w, 32).cast("int")).alias("prefix"),
    )
    found = stored(found, "line-sets")
    same = [F.any_value(c).alias(c) for c in ("size", "bits_a", "bits_b", "smallest", "prefix")]  # equal in all rows of a key
    sets = stored(found.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("last"), *same), "distinct-line-sets")
    places = stored(found.select("key", "place"), "all-line-places")
    discard(found)
    ends = stored(sets.select("key", "first", "last"), "ends-of-line-sets")
    firsts = ends.select("key", "first")

    def later_of(pairs: DataFrame) -> DataFrame:
        """Keys of the later set of each pair that is similar; words are read again from the first place of each set."""
        asked = pairs.select(F.explode(F.array("x", "y")).alias("key")).distinct().join(firsts, "key")
        asked = asked.groupBy(F.col("first.doc_id").alias("d"), F.col("first.mark").alias("m")).agg(F.collect_set("first.line_no").alias("nos"))
        asked = stored(asked, "line-places")
        texts = docs.join(asked, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("mark") == F.col("m")))
        picked = F.filter(F.split("text", "\n"), lambda line, i: F.array_contains("nos", i))
        words = _lines(texts.select(F.array_join(picked, "\n").alias("text")), order).select("key", "words")
        words = stored(words.dropDuplicates(["key"]).join(firsts, "key"), "line-words")
        side = lambda key, name: words.select(F.col("key").alias(key), F.struct("words", "first").alias(name))
        both = pairs.join(side("x", "u"), "x").join(side("y", "v"), "y")
        shared = F.size(F.array_intersect("u.words", "v.words"))
        alike = both.where(shared * 100 >= (F.size("u.words") + F.size("v.words") - shared) * percent)
        later = alike.select(F.when(F.col("u.first") < F.col("v.first"), F.col("y")).otherwise(F.col("x")).alias("key"))
        later = stored(later.distinct(), "later-lines")
        discard(pairs, asked, words)
        return later

    settled = later_of(stored(_leader_pairs(sets, percent), "line-pairs"))
    marked = sets.join(settled.withColumn("settled", F.lit(True)), "key", "left").withColumn("open", F.col("settled").isNull())
    marked = stored(marked.select("key", "size", "bits_a", "bits_b", "open", "prefix"), "open-line-sets")
    discard(sets)
    heads = marked.select("key", "size", "bits_a", "bits_b", "open", F.posexplode("prefix").alias("at", "w"))
    parts = [stored(_candidates(part, percent), "line-pairs") for part in passes(heads, "w", PASSES)]
    pairs = stored(reduce(DataFrame.unionByName, parts).distinct(), "line-pairs")
    discard(marked, *parts)
    rest = later_of(pairs)
    later = settled.unionByName(rest).distinct().withColumn("later", F.lit(True))

    decided = ends.join(later, "key", "left").where((F.col("first") != F.col("last")) | F.col("later"))
    gone = places.join(decided, "key").where(F.col("later") | (F.col("place") != F.col("first")))
    gone = stored(gone.groupBy("place.doc_id", "place.mark").agg(F.collect_set("place.line_no").alias("gone")), "repeated-lines")
    discard(places, ends, settled, rest)
    return gone


def remove_repeated_lines(docs: DataFrame, percent: int = 75) -> DataFrame:
    """docs with the repeated lines taken out of `text`; all rows and other columns stay.

    Adds no column. A text whose lines all repeat earlier ones becomes empty; NULL stays NULL.
    """
    gone = repeated_lines(docs, percent)
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # keeps the columns' names apart from those of `gone`
    match = F.col("row.doc_id").cast("long").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("mark"))
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return rows.join(gone, match, "left").select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
