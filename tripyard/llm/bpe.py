"""BPE encoding and decoding that encodes text shared by documents once.

A rolling hash over the characters cuts each text where its own content says so,
hence a passage that many documents share yields the same chunks in all of them.
A worker encodes a chunk once and reuses its ids. A cut usually falls inside a
word, so the ids next to it are wrong. Each join is repaired by encoding the last
words before the cut together with the first ones after it. The repair holds when
its ids agree with those of both chunks at its two ends; a text with a join that
doesn't agree is encoded undivided. Inside new chunks the ids of words are reused
in the same way.

The tokenizer file must describe a BPE tokenizer that begins a new piece at every
single space between two words, as byte-level and word-end vocabularies do.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tripyard.llm.words import remembered
from tripyard.session import ship_package

CHUNK_BITS = 10  # a cut every 1,024 characters on average
CHUNK_MEMORY = 12_000_000  # characters of chunks a worker remembers
WORD_MEMORY = 500_000  # words a worker remembers from now, and as many from before
EDGE = 2  # words on each side of a cut that are encoded again

_UNIT = re.compile(r" ?[^ \n]+|[ \n]")
_SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)")
_SPACES = (
    *("  ", "\n\n", " \n", "\n "),
    *"\t\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000",
)
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_MARKS = "!\"#$%&'()*+,-./:;=?@\\^_`{}~"  # closing punctuation; no special token consists of these alone


def _byte_chars() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def content_cuts(text: str, bits: int) -> np.ndarray:
    """Positions where a rolling hash of the 16 characters before ends in `bits` zeros."""
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") * np.uint32(2654435761)
    for step in (1, 2, 4, 8):
        later = h.copy()
        later[step:] += h[:-step] << np.uint32(step)
        h = later
    return np.flatnonzero(h >> np.uint32(32 - bits) == 0)


def units(text: str) -> list[str]:
    """text in pieces that encode alike alone and in place: words with the space before them.

    White space other than single spaces and line breaks stays inside a piece.
    """
    if any(space in text for space in _SPACES):
        return _SINGLE_SPACE.split(text)
    return _UNIT.findall(text)


class WordIds(dict):
    """The ids of words as bytes, computed when first asked for.

    When WORD_MEMORY words are held they become the older half, from which words
    still in use return; the rest is forgotten with the next change.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute = compute
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.compute(word)
        if len(word) <= 64:
            if len(self) >= WORD_MEMORY:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class ChunkEncoder:
    """Encodes and decodes texts exactly as the tokenizer does; remembers chunks and words."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunks: dict[str, tuple | None] = {}
        self.chunk_chars = 0
        self.words = WordIds(self._word)
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.byte_chars = _byte_chars()
        self.plain = False
        for lower, space in ((False, "Ġ"), (True, "")):
            self.lower, self.space = lower, space
            probe = [" Word", "été", " ÄÖ", " Hello", "x", " aller"]
            ends = ["word,", " Hello...", " été!?", " x'", " a\"###", "b)_$"]
            if all(self._letters(w) == self._ids(w) for w in probe) and all(
                self._letters(w.rstrip(_MARKS)) + self._ids(w[len(w.rstrip(_MARKS)) :]) == self._ids(w) for w in ends
            ):
                self.plain = True
                break

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of letters after at most one space, straight from the merge model."""
        letters = word.lstrip(" ")
        space = self.space if len(letters) < len(word) else ""
        if self.lower:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.byte_chars)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(space + letters)]).tobytes()

    def _word(self, word: str) -> bytes:
        if self.plain:
            stem = word.rstrip(_MARKS)
            letters = stem[1:] if stem[:1] == " " else stem
            if letters and (letters.isalpha() if letters.isascii() else _LETTERS.fullmatch(letters)):
                return self.words[stem] + self.words[word[len(stem) :]] if len(stem) < len(word) else self._letters(word)
        return self._ids(word)

    def _chunk(self, chunk: str) -> tuple[str, bytes, bytes, bytes, str] | None:
        """A chunk's first words, the ids of the last of them, the ids of its middle, then the same of its last words.

        None if the chunk has too few words to have a middle.
        """
        if chunk in self.chunks:
            return self.chunks[chunk]
        words = units(chunk)
        known = None
        if len(words) > 2 * EDGE + 1:
            ids = list(map(self.words.__getitem__, words[1:-1]))
            middle = b"".join(ids[EDGE - 1 : 1 - EDGE])
            known = "".join(words[:EDGE]), ids[EDGE - 2], middle, ids[1 - EDGE], "".join(words[-EDGE:])
        if self.chunk_chars > CHUNK_MEMORY:
            self.chunks.clear()
            self.chunk_chars = 0
        self.chunks[chunk] = known
        self.chunk_chars += len(chunk)
        return known

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if len(text) <= 1 << CHUNK_BITS:
            return np.frombuffer(b"".join(map(self.words.__getitem__, units(text))), "<u4")
        out, start = [], 0
        before, edge = "", b""  # text since the last middle, and the ids it must begin with
        for cut in content_cuts(text, CHUNK_BITS).tolist():
            if cut - start < 1 << (CHUNK_BITS - 3):
                continue
            chunk, start = text[start:cut], cut
            known = self._chunk(chunk)
            if known is None:
                before += chunk
                continue
            first, first_ids, middle, last_ids, last = known
            join = self._ids(before + first)
            if not (join.startswith(edge) and join.endswith(first_ids)):
                return np.frombuffer(self._ids(text), "<u4")
            out += (join, middle)
            before, edge = last, last_ids
        rest = b"".join(map(self.words.__getitem__, units(before + text[start:])))
        if not rest.startswith(edge):
            return np.frombuffer(self._ids(text), "<u4")
        return np.frombuffer(b"".join([*out, rest]), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def encoder(tokenizer_json: str) -> ChunkEncoder:
    """This worker's encoder; it outlives a task, and so does what it remembers, until other work needs the memory."""
    return remembered(("encoder", hash(tokenizer_json)), lambda: ChunkEncoder(tokenizer_json))


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content; it is a few megabytes and travels to the executors with the code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def map_texts(
    docs: DataFrame,
    tokenizer_path: str,
    columns: list[str],
    schema: str,
    row: Callable[[ChunkEncoder, str, np.ndarray], tuple],
) -> DataFrame:
    """Encode column `text` of every row (NULL counts as empty), keep `columns`, add what `row` returns.

    `row` gets the encoder, the text and its ids, and returns the values of `schema`,
    a list like "n_tokens long, ids array<int>".
    """
    ship_package(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast(read_tokenizer(tokenizer_path))
    kept = docs.select(*columns, "text") if "text" not in columns else docs.select(*columns)
    added = docs.sparkSession.createDataFrame([], schema).schema
    out = docs.select(*columns).schema
    for f in added:
        out = out.add(f)
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer.value)
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, batch.num_rows, 500):
                made = []
                for text in texts.slice(at, 500).to_pylist():
                    text = text or ""
                    made.append(row(enc, text, enc.encode(text)))
                old = [batch.column(c).slice(at, 500) for c in columns]
                new = [pa.array(v, arrow.field(len(columns) + i).type) for i, v in enumerate(zip(*made, strict=True))]
                yield pa.RecordBatch.from_arrays(
                    [a.cast(arrow.field(i).type) for i, a in enumerate(old)] + new, schema=arrow
                )

    return kept.mapInArrow(run, out)


def encode_documents(docs: DataFrame, tokenizer_path: str, columns: list[str]) -> DataFrame:
    """`columns` of each document with `ids` (array) and `n_tokens`. NULL and empty texts have no ids."""
    return map_texts(docs, tokenizer_path, columns, "n_tokens long, ids array<int>", lambda enc, text, ids: (len(ids), ids.astype("i4")))
