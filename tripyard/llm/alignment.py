"""Which tokens of two tokenizers cover the same bytes, and how often they meet over a corpus.

Each text is encoded twice, by byte-level ranks (A) and by a sentence-piece model (B).
Places where tokens of both end cut it into groups; tokens whose bytes overlap are
linked. Most groups are one token on each side with the same bytes. A fixed array gives
each A id its B id of the same bytes, so the documents with such a link are counted in
one vector as long as A's vocabulary per task. Only the other pairs go through a
shuffle, and each block of documents asks for the count of a pair once.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripyard.llm.tables import stored
from tripyard.llm.tree_bpe import PATTERN
from tripyard.session import ship_package

BLOCK_CHARS = 4_000_000  # a block ends with the document that reaches this many characters

FIGURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
LINKS = "regular array<int>, regular_n array<int>, other array<int>, other_n array<int>"
BLOCK = "block long, asked array<long>, asked_documents array<int>, same_documents array<long>"


class TokenPairs:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, rank_file: bytes, piece_model: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.n_a, self.n_b = max(ranks.values()) + 1, self.b.get_piece_size()
        self.b_bytes = [self._piece_bytes(i) for i in range(self.n_b)]
        self.a_length, self.b_length = np.zeros(self.n_a, np.int64), np.array([len(x) for x in self.b_bytes])
        by_bytes = {x: i for i, x in reversed(list(enumerate(self.b_bytes))) if not self.b.is_byte(i)}
        self.same = np.full(self.n_a, -1)
        for token, i in ranks.items():
            self.a_length[i] = len(token)
            self.same[i] = by_bytes.get(token, -1)
        # Every id with what follows it in the text form of the groups.
        self.spelled = [f"{i}{mark}".encode() for i in range(self.n_a) for mark in ",|"]
        self.spelled += [f"{i}{mark}".encode() for i in range(self.n_b) for mark in ",;"]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both for a text behind a space; none when B changes the text."""
        if not text:
            return [], []
        b = self.b.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return [], []
        return self.a.encode_ordinary(" " + text), b


def _per_document(at: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Sum of `marks` between each two of the positions `at`."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[at])


def align(pairs: TokenPairs, texts: list[str | None]) -> dict:
    """Counts, digests and links of a block of documents."""
    encoded = [pairs.encode(t) for t in texts]
    a, b = (np.concatenate([np.array(x[side], np.int64) for x in encoded]) for side in (0, 1))
    at_a = np.cumsum([0, *(len(x) for x, _ in encoded)])
    at_b = np.cumsum([0, *(len(x) for _, x in encoded)])
    # Both sides of a document have the same bytes, so places are comparable over the whole block.
    end_a, end_b = np.cumsum(pairs.a_length[a]), np.cumsum(pairs.b_length[b])
    last = np.searchsorted(end_b, end_a)
    cut_a = end_b[last] == end_a
    cut_b = end_a[np.searchsorted(end_a, end_b)] == end_b
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + cut_a
    codes[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * (pairs.n_a + b) + cut_b
    digests = []
    for x, y in zip(at_a + at_b, (at_a + at_b)[1:]):
        spelled = b"".join(map(pairs.spelled.__getitem__, codes[x:y].tolist()))[:-1]
        digests.append(hashlib.sha256(spelled).hexdigest() if spelled else "")
    first = np.searchsorted(end_b, end_a - pairs.a_length[a], "right")
    n_links = last - first + 1
    left = np.repeat(np.arange(len(a)), n_links)
    right = np.arange(len(left)) - np.repeat(np.cumsum(n_links) - n_links, n_links) + np.repeat(first, n_links)
    document = np.repeat(np.repeat(np.arange(len(texts)), np.diff(at_a)), n_links)
    link_a, link_b = a[left], b[right]
    same = pairs.same[link_a] == link_b
    size = pairs.n_a * pairs.n_b
    regular, regular_n = np.unique(document[same] * pairs.n_a + link_a[same], return_counts=True)
    other, other_n = np.unique(document[~same] * size + link_a[~same] * pairs.n_b + link_b[~same], return_counts=True)
    asked, place, documents = np.unique(other % size, return_inverse=True, return_counts=True)
    bounds = np.arange(len(texts) + 1)
    return {
        "figures": [np.diff(at_a), np.diff(at_b), _per_document(at_a, cut_a), _per_document(at_a, n_links)],
        "digests": digests,
        "regular": (regular % pairs.n_a, regular_n, np.searchsorted(regular, bounds * pairs.n_a)),
        "other": (place, other_n, np.searchsorted(other, bounds * size)),
        "asked": (asked, documents),
    }


_PAIRS: dict[int, TokenPairs] = {}


def _worker_pairs(rank_file: bytes, piece_model: bytes) -> TokenPairs:
    key = hash((rank_file, piece_model))
    if key not in _PAIRS:
        _PAIRS.clear()
        _PAIRS[key] = TokenPairs(rank_file, piece_model)
    return _PAIRS[key]


def _extended(schema: StructType, *more: str) -> StructType:
    out = StructType(list(schema))
    for field in StructType.fromDDL(", ".join(more)):
        out = out.add(field)
    return out


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind.value_type)).cast(kind)


def _aligned_blocks(docs: DataFrame, rank_file: bytes, piece_model: bytes) -> DataFrame:
    """A row per document: its columns but the last, which is the text, with its figures and links.

    The first document of a block also carries the pairs the block asks for. A task's
    last row has no block: it holds the number of its documents per A id that is linked
    to the B id of the same bytes.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((rank_file, piece_model))
    schema = _extended(docs.schema[:-1], FIGURES, LINKS, BLOCK)
    for field in schema:
        field.nullable = True
    arrow, n = to_arrow_schema(schema), len(docs.columns) - 1
    kind = {name: arrow.field(name).type for name in ("other", "asked")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _worker_pairs(*files.value)
        same_documents = np.zeros(pairs.n_a, np.int64)
        block = TaskContext.get().partitionId() << 32

        def made(part: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
            found, size = align(pairs, texts), len(texts)
            ids, counts, bounds = found["regular"]
            np.add.at(same_documents, ids, 1)
            place, other_n, other_bounds = found["other"]
            asked, documents = found["asked"]
            once = np.r_[0, np.full(size, len(asked))]
            old = [part.column(i).cast(arrow.field(i).type) for i in range(n)]
            new = [*map(pa.array, found["figures"]), pa.array(found["digests"], pa.string())]
            new += [_lists(v, b, kind["other"]) for v, b in ((ids, bounds), (counts, bounds), (place, other_bounds), (other_n, other_bounds))]
            new += [pa.array(np.full(size, block)), _lists(asked, once, kind["asked"]), _lists(documents, once, kind["other"]), pa.nulls(size, kind["asked"])]
            return pa.RecordBatch.from_arrays(old + new, schema=arrow)

        for batch in batches:
            start, chars, texts = 0, 0, []
            for i, text in enumerate(batch.column(n)):
                texts.append(text.as_py())
                chars += len(texts[-1] or "")
                if chars >= BLOCK_CHARS or i == batch.num_rows - 1:
                    yield made(batch.slice(start, len(texts)), texts)
                    start, chars, texts, block = i + 1, 0, [], block + 1
        nothing = [pa.nulls(1, f.type) for f in arrow]
        yield pa.RecordBatch.from_arrays([*nothing[:-1], pa.array([same_documents], kind["asked"])], schema=arrow)

    return stored(docs.mapInArrow(run, schema), "aligned-tokens")


def align_tokenizers(docs: DataFrame, rank_path: str, piece_path: str, columns: list[str]) -> DataFrame:
    """`columns` of each document with how its tokens under both tokenizers correspond.

    n_a and n_b count its tokens, n_groups the groups, n_links the linked pairs of
    tokens. A pair of ids counts the documents that hold it linked; count_sum adds that
    up over the document's links, and n_best says how many of them have the highest
    count of their A id. groups_sha256 is the digest of the groups as
    `a1,a2|b1;a3|b2,b3`. A text that is NULL, empty or changed by the piece model has no
    tokens: zeros and an empty digest. A repeated row counts as another document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(rank_path, "rb") as f, open(piece_path, "rb") as g:
        rank_file, piece_model = f.read(), g.read()
    pairs = TokenPairs(rank_file, piece_model)
    plain = docs.select(*[docs[c].alias(f"_kept_{i}") for i, c in enumerate(columns)], docs["text"].alias("_text"))
    rows = _aligned_blocks(plain, rank_file, piece_model)
    asked = rows.where(F.size("asked") > 0).select("block", F.posexplode(F.arrays_zip("asked", "asked_documents")).alias("place", "pair"))
    asked = asked.select("block", "place", F.col("pair.asked").alias("pair"), F.col("pair.asked_documents").alias("n"))
    counts = stored(asked.groupBy("pair").agg(F.sum("n").alias("documents")), "token-pairs")
    # Both vectors are as long as A's vocabulary, whatever the size of the corpus.
    same, best = np.zeros(pairs.n_a, np.int64), np.zeros(pairs.n_a, np.int64)
    per_task = rows.where("block is null").select(F.posexplode("same_documents").alias("a", "n")).where("n > 0")
    for a, n in per_task.groupBy("a").agg(F.sum("n")).collect():
        same[a] = n
    for a, n in counts.groupBy(F.expr(f"pair div {pairs.n_b}")).agg(F.max("documents")).collect():
        best[a] = n
    vectors = spark.sparkContext.broadcast((same, np.maximum(same, best), pairs.n_b))
    answers = asked.join(counts, "pair").select(F.col("block").alias("asked_by"), "place", "pair", "documents")
    schema = _extended(rows.select(*rows.columns[: len(columns)]).schema, FIGURES, "n_best long, count_sum long")
    arrow = to_arrow_schema(schema)

    def finish(documents: pa.Table, answers: pa.Table) -> pa.Table:
        same, best, n_b = vectors.value
        answers = answers.sort_by("place")
        pair, count = (answers[c].to_numpy() for c in ("pair", "documents"))
        sums = np.zeros((2, len(documents)), np.int64)
        for ids, n, counts, highest in (("regular", "regular_n", same, best), ("other", "other_n", count, best[pair // n_b])):
            lists, times = documents[ids].combine_chunks(), documents[n].combine_chunks().flatten().to_numpy()
            at, links = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())], lists.flatten().to_numpy()
            sums[0] += _per_document(at, times * (counts[links] == highest[links]))
            sums[1] += _per_document(at, times * counts[links])
        kept = [documents.column(i) for i in range(1, len(arrow) - 1)]
        return pa.table([*kept, *map(pa.array, sums)], schema=arrow)

    documents = rows.where("block is not null").select("block", *rows.columns[: len(columns) + 5], "regular", "regular_n", "other", "other_n")
    return documents.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(finish, schema).toDF(*columns, *schema.names[len(columns) :])
