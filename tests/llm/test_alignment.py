"""Token alignment against a brute-force version that walks every pair of tokens, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.test_text_operators import made_up
from tripyard.llm import alignment
from tripyard.llm.bpe import _byte_chars

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "a", "two  spaces", "<|endoftext|> and <s> x", "tab\there", "ﬁ ligature", "漢字 und Größe 😀 naïve", "aaaaaaaaaaaa aaaaaa", "1234567 €"]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    at, out = 0, []
    for t in tokens:
        out.append((at, at + len(t)))
        at += len(t)
    return out


def brute_force(texts: list[str | None]) -> list[tuple]:
    """The same figures from the byte ranges of all pairs of tokens."""
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=PATHS[1])
    byte_of = {c: b for b, c in _byte_chars().items()}
    documents = []
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in byte_level.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            documents.append(([], [], [], []))
            continue
        sa, sb = spans(a_bytes), spans(b_bytes)
        links = [(i, j) for i, (p, q) in zip(a, sa) for j, (r, s) in zip(b, sb) if p < s and r < q]
        groups, low = [], 0
        for end in sorted({q for _, q in sa} & {q for _, q in sb}):
            groups.append("|".join(",".join(str(i) for i, (_, q) in zip(ids, at) if low < q <= end) for ids, at in ((a, sa), (b, sb))))
            low = end
        documents.append((a, b, groups, links))
    count = Counter(pair for d in documents for pair in set(d[3]))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    return [
        (len(a), len(b), len(groups), len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for a, b, groups, links in documents
    ]


@pytest.mark.parametrize("block", [300, 4_000_000])
def test_alignment_equals_brute_force(spark, monkeypatch, block):
    """Small and large blocks; a repeated row counts as another document; a column named like an inner one stays."""
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block)
    texts = TEXTS + made_up(8, 25, 40)
    texts.append(texts[-1])
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, `block` string").repartition(3)
    rows = alignment.align_tokenizers(docs, *PATHS, ["doc_id", "block"]).orderBy("doc_id").collect()
    got = [(r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"]) for r in rows]
    assert got == brute_force(texts)
    assert {r["block"] for r in rows} == {"own"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, *PATHS, ["doc_id"]).count() == 0
