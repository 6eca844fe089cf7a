"""Token ids on disk as patched frame-of-reference blocks, readable from any block.

A segment holds the ids of whole documents. Its payload is a run of blocks of
4,096 ids. Each block stores its minimum, the differences to it packed at the bit
width that fits 95 % of them, and the positions and high parts of the rest (the
exceptions). A segment's index lists the byte where each block starts, so a reader
can decode one block alone. Segments are rows of a Parquet table: Spark commits
them as a whole and reads them from any store.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripyard.llm.bpe import encoder, read_tokenizer
from tripyard.llm.tables import stored
from tripyard.session import ship_package

BLOCK = 4096
FITS = 0.95  # share of a block's ids that the packed width must fit
SEGMENT_IDS = 1_000_000

_HEAD = struct.Struct("<IHBH")  # minimum, ids, bit width, exceptions

SEGMENTS = "part int, segment int, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>, block_starts array<long>, payload binary"


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most 4,096 unsigned 32-bit ids."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype(np.uint32)
    width = int(np.partition(rest, k := int(FITS * (len(rest) - 1)))[k]).bit_length()
    odd = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, int)
    size = 2 if width <= 16 else 4
    wide = (rest & np.uint32((1 << width) - 1)).astype(f">u{size}")
    bits = np.unpackbits(wide.view(np.uint8).reshape(-1, size), axis=1)[:, 8 * size - width :]
    return b"".join([
        _HEAD.pack(low, len(ids), width, len(odd)),
        odd.astype("<u2").tobytes(),
        (rest[odd] >> np.uint32(width)).astype("<u4").tobytes() if len(odd) else b"",
        np.packbits(bits).tobytes(),
    ])


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte `start`."""
    low, n, width, n_odd = _HEAD.unpack_from(data, start)
    at = start + _HEAD.size
    odd = np.frombuffer(data, "<u2", n_odd, at)
    high = np.frombuffer(data, "<u4", n_odd, at + 2 * n_odd)
    packed = np.frombuffer(data, np.uint8, (n * width + 7) // 8, at + 6 * n_odd)
    size = 2 if width <= 16 else 4
    bits = np.zeros((n, 8 * size), np.uint8)
    bits[:, 8 * size - width :] = np.unpackbits(packed, count=n * width).reshape(n, width)
    ids = np.packbits(bits, axis=1).view(f">u{size}").ravel().astype(np.uint32)
    ids[odd] |= high << np.uint32(width)
    return ids + np.uint32(low)


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """The blocks of ids, and the byte where each starts."""
    blocks = [pack_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1] if blocks else []
    return b"".join(blocks), [int(x) for x in starts]


def unpack(payload: bytes, block_starts: list[int]) -> np.ndarray:
    return np.concatenate([unpack_block(payload, s) for s in block_starts]) if len(block_starts) else np.zeros(0, np.uint32)


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode `text` of all documents in ascending doc_id order and write the segments; returns them as read back.

    Each document ends with `end_id`. NULL texts count as empty, NULL doc_ids come
    first, documents that share a doc_id follow each other by text. The texts are
    range-partitioned before they are encoded: a task encodes its range and writes
    it in order, so the ids themselves are never shuffled.
    """
    ship_package(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast(read_tokenizer(tokenizer_path))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = StructType.fromDDL(SEGMENTS)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer.value)
        part, number, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, held, n = [], [], 0
        end = np.array([end_id], np.uint32)

        def flush() -> pa.RecordBatch:
            payload, starts = pack(np.concatenate(held))
            lengths = [len(x) for x in held[::2]]
            row = [part, number, first, n, doc_ids, [x + 1 for x in lengths], starts, payload]
            return pa.RecordBatch.from_arrays([pa.array([v], arrow.field(i).type) for i, v in enumerate(row)], schema=arrow)

        for batch in batches:
            ids_column, texts = batch.column("doc_id"), batch.column("text")
            for i in range(batch.num_rows):
                ids = enc.encode(texts[i].as_py() or "")
                doc_ids.append(ids_column[i].as_py())
                held += [ids, end]
                n += len(ids) + 1
                if n >= SEGMENT_IDS:
                    yield flush()
                    number, first = number + 1, first + n
                    doc_ids, held, n = [], [], 0
        if doc_ids:
            yield flush()

    return stored(ordered.mapInArrow(run, schema), "token-files")


def read_documents(segments: DataFrame) -> DataFrame:
    """Per document of written segments: doc_id, start, n_tokens, ids_crc32 (of its ids as little-endian uint32).

    `start` counts the ids of all documents before it. Each part's total is one
    row, so the running sum over parts is a small table, which is broadcast.
    """
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    schema = StructType.fromDDL("part int, doc_id long, local_start long, n_tokens long, ids_crc32 long")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                ids = unpack(s["payload"], s["block_starts"]).astype("<u4")
                ends = np.cumsum(s["lengths"])
                starts = ends - s["lengths"]
                crcs = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                columns = [[s["part"]] * len(ends), s["doc_ids"], starts + s["first_token"], s["lengths"], crcs]
                yield pa.RecordBatch.from_arrays([pa.array(v, arrow.field(i).type) for i, v in enumerate(columns)], schema=arrow)

    rows = segments.select("part", "first_token", "doc_ids", "lengths", "block_starts", "payload").mapInArrow(run, schema)
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("part_start") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32"
    )
