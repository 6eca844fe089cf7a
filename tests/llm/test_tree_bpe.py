"""Tree encoding against the tiktoken library, on made-up texts."""

from __future__ import annotations

import os
import random
from array import array

import pytest

from tripyard.llm import tree_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD_TEXTS = [None, "", " ", "\n\n ", "'", "'re", "x" * 9000, "漢字仮名" * 3000, "<|endoftext|> a", "a  \n b\t\tc ", "'r", "😀é़"]


@pytest.fixture(scope="module")
def encoder():
    with open(RANKS, "rb") as f:
        return tree_bpe.TreeEncoder(f.read())


def ids_of(data: bytes) -> list[int]:
    return array("I", data).tolist()


def test_joined_halves_equal_the_library(encoder, monkeypatch):
    """Leaves of a few characters put a join in every place that could matter."""
    monkeypatch.setattr(tree_bpe, "LEAF_CHARS", 5)
    monkeypatch.setattr(tree_bpe, "LEAF_BYTES", 8)
    rng = random.Random(4)
    pieces = ["'", "'r", "e", "'l", "l", " ", "  ", "\n", "a", "é", "漢", "12", "!", " 's", "\t", "x" * 40, "　", "़", "😀"]
    words = [t.decode("utf-8", "ignore") for t in encoder.bytes_of]
    for n in (3, 9, 40) * 1500:
        text = "".join(rng.choice(pieces) if rng.random() < 0.6 else rng.choice(words) for _ in range(n))
        ids = encoder.encode(text)
        assert ids_of(ids) == encoder.bpe.encode_ordinary(text)
        assert encoder.decode(memoryview(ids).cast("I")) == text.encode()


def test_documents_keep_every_row(spark, encoder):
    """NULL and empty texts have no ids; repeated rows and columns named like the results stay."""
    rows = [(i, t, "c") for i, t in enumerate(ODD_TEXTS)] + [(1, "", "c"), (None, "two words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `_text` string").repartition(3)
    got = tree_bpe.encode_documents(docs, RANKS, ["doc_id", "_text", "text"]).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["ids"] == encoder.bpe.encode_ordinary(r["text"] or "") and r["n_tokens"] == len(r["ids"])
    assert tree_bpe.encode_documents(docs.limit(0), RANKS, ["doc_id"]).count() == 0
