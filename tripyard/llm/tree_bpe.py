"""Byte-level BPE by ranks, encoded as a tree: halves of a text first, then their joins.

An encoded stretch of text is a list of matches of the split pattern with the ids of
each. Two neighbours are joined by splitting and encoding a window around the border
anew. The window grows until the matches outside are proven to stay: to its left, a
match that ends before the stretch does and had three characters in view is never
changed by later text; to its right, two scans that start a match at one place go on
alike. A match that is itself long (text without spaces) is encoded as a tree too. There
the window grows until the tokens at both of its edges form valid pairs with their
neighbours, which makes the whole row of tokens the one that BPE gives. So a join costs
its window, whatever the length of its sides. Decoding puts the bytes of tokens together.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tripyard.session import ship_package

# The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
IN_VIEW = 3  # characters after its start that decide a match, besides those it holds

LEAF_CHARS = 2048  # texts up to this length are split at once
LEAF_BYTES = 1024  # matches up to this length are encoded at once
MEMORY = 300_000  # matches whose ids a worker remembers, twice

Stretch = tuple[list[str], list[bytes]]  # matches in order, and the ids of each as 32-bit integers


class TreeEncoder:
    """Encodes texts as the ranks prescribe, each match of the split pattern by itself."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.bpe = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(pattern).findall
        self.bytes_of = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            self.bytes_of[i] = token
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _tokens(self, data: bytes) -> list[int]:
        """The ids of one match, or of a part of one."""
        if len(data) <= LEAF_BYTES:
            return self.bpe._encode_single_piece(data)
        half = len(data) // 2
        return self._join_tokens(self._tokens(data[:half]), self._tokens(data[half:]))

    def _valid_pair(self, a: int, b: int) -> bool:
        return self.bpe._encode_single_piece(self.bytes_of[a] + self.bytes_of[b]) == [a, b]

    def _join_tokens(self, left: list[int], right: list[int]) -> list[int]:
        take = 4
        while True:
            window = self.bpe._encode_single_piece(self.decode(left[-take:] + right[:take]))
            before, after = left[:-take], right[take:]
            if (not before or self._valid_pair(before[-1], window[0])) and (not after or self._valid_pair(window[-1], after[0])):
                return before + window + after
            take *= 2

    def _ids(self, match: str) -> bytes:
        """The ids of one match; those met lately are remembered in two generations."""
        ids = self.old.get(match) or array("I", self._tokens(match.encode())).tobytes()
        if len(match) <= 64:
            if len(self.new) >= MEMORY:
                self.old, self.new = self.new, {}
            self.new[match] = ids
        return ids

    def _encoded(self, matches: list[str]) -> list[bytes]:
        get, ids = self.new.get, self._ids
        return [get(m) or ids(m) for m in matches]

    def stretch(self, text: str) -> Stretch:
        """A text's matches with their ids: both halves of it, joined."""
        if len(text) <= LEAF_CHARS:
            matches = self.split(text)
            return matches, self._encoded(matches)
        half = len(text) // 2
        return self.join(self.stretch(text[:half]), self.stretch(text[half:]))

    def join(self, left: Stretch, right: Stretch) -> Stretch:
        """The stretch of both texts together. Reuses the lists of `left`."""
        take = 2
        while left[0] and right[0]:
            before, after = "".join(left[0][-take:]), right[0][:take]
            window = before + "".join(after)
            all_left, all_right = take >= len(left[0]), take >= len(right[0])
            borders = {at: i for i, at in enumerate(accumulate(map(len, after), initial=len(before)))}
            matches, start = self.split(window), 0
            for i, match in enumerate(matches if all_left or len(before) >= IN_VIEW - 1 else ()):
                end = start + len(match)
                proven = all_right or (end < len(window) and start + IN_VIEW <= len(window))
                if proven and end in borders:
                    for mine, middle, others in zip(left, (matches[: i + 1], self._encoded(matches[: i + 1])), right, strict=True):
                        mine[-take:] = middle
                        mine += others[borders[end] :]
                    return left
                start = end
            take *= 2
        return left if left[0] else right

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(self.stretch(text)[1])

    def decode(self, ids) -> bytes:
        """The bytes of ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


_ENCODERS: dict[int, TreeEncoder] = {}


def _worker_encoder(rank_file: bytes) -> TreeEncoder:
    key = hash(rank_file)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TreeEncoder(rank_file)
    return _ENCODERS[key]


def map_encoded(docs: DataFrame, rank_path: str, columns: list[str], schema: str, row: Callable[[TreeEncoder, bytes], tuple]) -> DataFrame:
    """`columns` of every row with what `row` returns for the ids of its `text` (NULL counts as empty).

    Rows are encoded where they are read, so nothing is shuffled, and a lost
    executor's rows are simply encoded again. `schema` lists the values of `row`.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(rank_path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    out = docs.select(*columns).schema
    for field in spark.createDataFrame([], schema).schema:
        out = out.add(field)
    arrow, n = to_arrow_schema(out), len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                made = [row(encoder, encoder.encode(text or "")) for text in part.column(n).to_pylist()]
                old = [part.column(i).cast(arrow.field(i).type) for i in range(n)]
                new = [pa.array(v, arrow.field(n + i).type) for i, v in enumerate(zip(*made, strict=True))]
                yield pa.RecordBatch.from_arrays(old + new, schema=arrow)

    return docs.select(*columns, docs["text"].alias("_text_to_encode")).mapInArrow(run, out)


def encode_documents(docs: DataFrame, rank_path: str, columns: list[str]) -> DataFrame:
    """`columns` of each document with `n_tokens` and `ids` (array). NULL and empty texts have no ids."""
    return map_encoded(docs, rank_path, columns, "n_tokens long, ids array<int>", lambda _, ids: (len(ids) // 4, array("i", ids)))
