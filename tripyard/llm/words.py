"""Word and shingle hashes of texts, computed with numpy on whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
TOGETHER = 100_000  # words of one or more texts looked up in one step
SCORED = 8_192  # new words scored in one step
_REMEMBERED: dict[object, object] = {}


def remembered(key: object, make: Callable[[], object]) -> object:
    """An object that this Python worker keeps from task to task; only the last one asked for is kept."""
    if key not in _REMEMBERED:
        _REMEMBERED.clear()
        _REMEMBERED[key] = make()
    return _REMEMBERED[key]


def forget() -> None:
    """Free what earlier tasks of this worker left; steps that need much memory of their own begin with it."""
    _REMEMBERED.clear()


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word; words lie between ASCII white space, and A-Z count as lower case."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Eight bytes at a time, read at every word's start and masked to its length.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    length = ends - starts
    h = mixed(length.astype(np.uint64) * _FACTOR)
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    at, left, todo = starts.copy(), length.copy(), np.arange(len(starts))
    while len(todo):
        piece = words[at].copy().view("<u8").ravel()
        short = np.minimum(left, 8).astype(np.uint64)
        piece &= np.uint64(0xFFFFFFFFFFFFFFFF) >> ((np.uint64(8) - short) * np.uint64(8))
        h[todo] = mixed(h[todo] * _FACTOR + piece)
        more = left > 8
        at, left, todo = at[more] + 8, left[more] - 8, todo[more]
    return h


def shingles(words: np.ndarray, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of n consecutive words; of the whole sequence when it is shorter; none without words."""
    if not len(words):
        return words
    n = min(n, len(words))
    h = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        h = mixed(h * _FACTOR + words[i : len(words) - n + 1 + i])
    return np.unique(h)


class WordScores:
    """Sums of per-word score vectors over texts; remembers the vectors of up to `memory` words.

    `score` gets a list of distinct lower-case words and returns one row per word.
    Words lie between white space.
    """

    def __init__(self, score, width: int, memory: int = 400_000):
        self.score, self.memory = score, memory
        self.index: dict[str, int] = {}
        self.table = np.zeros((memory + 1, width), np.float64)

    def sums(self, texts: list[str | None], distinct: bool = False) -> np.ndarray:
        """Per text the sum over its words, or over its distinct words."""
        out = np.zeros((len(texts), self.table.shape[1]))
        words: list[str] = []
        owners: list[tuple[int, int]] = []  # text and number of its words, in the order of `words`
        for i, text in enumerate(texts):
            more = (text or "").lower().split()
            if distinct:
                more = list(set(more))
            for at in range(0, len(more), TOGETHER):
                part = more[at : at + TOGETHER]
                words += part
                owners.append((i, len(part)))
                if len(words) >= TOGETHER:
                    self._add(out, words, owners)
                    words, owners = [], []
        if words:
            self._add(out, words, owners)
        return out

    def _add(self, out: np.ndarray, words: list[str], owners: list[tuple[int, int]]) -> None:
        """Add the vectors of `words` to the rows of `out` that own them."""
        index = self.index
        new = {w for w in words if w not in index}
        if len(index) + len(new) > self.memory:
            index.clear()
            new = set(words)
        new = sorted(new, key=len)  # words scored together are padded to the longest
        for at in range(0, len(new), SCORED):
            part, first = new[at : at + SCORED], len(index)
            self.table[first : first + len(part)] = self.score(part)
            index.update(zip(part, range(first, first + len(part)), strict=True))
        found = self.table[np.fromiter(map(index.__getitem__, words), np.int64, len(words))]
        text, n = np.array(owners).T
        np.add.at(out, text, np.add.reduceat(found, np.cumsum(n) - n))


def letters_matrix(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words as rows of a zero-padded matrix, and the word lengths; longer words are cut."""
    joined = "".join(w[:width].ljust(width, "\0") for w in words)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), width)
    return points, np.fromiter((min(len(w), width) for w in words), np.int64, len(words))


def with_text_columns(docs: DataFrame, keep: list[str], added: str, start: Callable[[], Callable[[list], tuple]]) -> DataFrame:
    """`keep`, unchanged, and the columns `added` ("name type, ..."), computed from column text.

    `start` runs once per task and returns the function that turns a list of texts
    into one list or array per added column.
    """
    schema = docs.select(*keep).schema
    for field in StructType.fromDDL(added):
        schema = schema.add(field)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        compute = start()
        for batch in batches:
            new = compute(batch.column(len(keep)).to_pylist())
            columns = [*batch.columns[: len(keep)], *new]
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
            )

    return docs.select(*keep, F.col("text").alias("text_to_read")).mapInArrow(run, schema)
