"""Text operators against brute-force versions, the tokenizers library and held-out labels, on small made-up rows."""

from __future__ import annotations

import glob
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripyard.llm import bpe, jaccard_join, language, lines, mixing, passages, token_files, toxicity, words
from tripyard.llm.tables import stored
from tripyard.session import shared_dir

VOCABULARIES = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, source string, _gone string, component string"
ODD_TEXTS = [None, "", "   ", "\n\n", "a", "<|endoftext|> x", "tab\tand  two \n spaces", "日本語 😀 é", "x" * 5000]


def made_up(seed: int, n: int = 60, words: int = 120) -> list[str]:
    """Invented texts; some are copies of earlier ones with a few words changed."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(900)]
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.4:
            w = rng.choice(texts).split(" ")
            for _ in range(rng.choice([0, 1, 2, 4, 8])):
                w[rng.randrange(len(w))] = rng.choice(vocabulary)
        else:
            w = rng.choices(vocabulary, k=rng.choice([1, 3, 7, 12, 30, words, 3 * words]))
            w = [x + "\n" if rng.random() < 0.05 else x for x in w]
        texts.append(" ".join(w))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with odd texts, a repeated row, NULL ids and columns named like the operators' own."""
    rows = [(i, t, f"s{i % 3}", "g", "c") for i, t in enumerate(made_up(1) + ODD_TEXTS)]
    rows += [rows[5], (None, rows[7][1], None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def groups_of(n: int, linked) -> list[int]:
    """Smallest member of each item's group."""
    group = list(range(n))
    for a in range(n):
        for b in range(a):
            if group[a] != group[b] and linked(a, b):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("bits", [bpe.CHUNK_BITS, 5])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(name, bits, monkeypatch):
    """Short chunks give many joins to repair, and a small memory forgets words on the way."""
    monkeypatch.setattr(bpe, "CHUNK_BITS", bits)
    monkeypatch.setattr(bpe, "WORD_MEMORY", 40 * bits)
    encoder = bpe.ChunkEncoder(bpe.read_tokenizer(os.path.join(VOCABULARIES, name)))
    plain = Tokenizer.from_file(os.path.join(VOCABULARIES, name))
    pieces = [*"abAB .,'s\n\t_5!\x1c", " the ", "don't", "<|endoftext|>", "  ", " \n", "漢", "é", "ª", "Σ", "́", "word###", " x'", "\xa0"]
    rng = random.Random(2)
    texts = [t or "" for t in ODD_TEXTS] + made_up(3) + ["".join(rng.choices(pieces, k=k)) for k in (3, 20, 900) * 60]
    for text in texts + texts[:9]:
        want = plain.encode(text, add_special_tokens=False).ids
        got = encoder.encode(text)
        assert got.tolist() == want
        assert encoder.decode(got) == plain.decode(want, skip_special_tokens=False)


def test_encoded_documents_keep_every_row(docs, none):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    rows = bpe.encode_documents(docs, path, ["doc_id", "source"]).collect()
    assert len(rows) == docs.count() and all(r["n_tokens"] == len(r["ids"]) for r in rows)
    assert bpe.encode_documents(none, path, ["doc_id"]).count() == 0


def test_packed_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(1), rng.integers(0, 50_000, 9_000), np.r_[rng.integers(5, 9, 5_000), 2**32 - 1], np.full(4_097, 7)):
        ids = ids.astype(np.uint32)
        payload, starts = token_files.pack(ids)
        assert (token_files.unpack(payload, starts) == ids).all()
        assert (token_files.unpack_block(payload, starts[-1]) == ids[(len(starts) - 1) * token_files.BLOCK :]).all()


def test_token_files_read_back_in_document_order(docs, none):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    unique = docs.where("doc_id is not null").distinct()
    got = token_files.read_documents(token_files.write_tokens(unique, path, 2)).orderBy("doc_id").collect()
    start = 0
    for r, row in zip(unique.orderBy("doc_id").collect(), got, strict=True):
        ids = [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_documents(token_files.write_tokens(docs, path, 2)).count() == docs.count()
    assert token_files.read_documents(token_files.write_tokens(none, path, 2)).count() == 0


def test_targets_stop_at_full_sources():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1], 450, 2) == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert mixing.target_sizes([10, 0, 1000], [5, 2, 1], 300, 2) == [20, 0, 280]
    assert mixing.target_sizes([], [], 0, 2) == []


def test_mix_comes_near_its_targets(docs, none):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2
        assert all(0 <= r["copies"] <= 2 for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    assert mixing.mix(none).count() == 0


@pytest.mark.parametrize(("share", "copies"), [(0.95, 1), (1.9, 2), (0.4, 0)])
def test_mix_takes_a_single_document_when_that_is_nearer(spark, share, copies):
    one = spark.createDataFrame([(1, "w " * 1000, "s")], "doc_id long, text string, source string")
    assert [r["copies"] for r in mixing.mix(one, share=share).collect()] == [copies]


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def test_similar_sets_equal_brute_force(spark, docs, none):
    texts = made_up(4, 150, 40) + ODD_TEXTS + ["a b c d e f g h i", "A B c d e f g h", "a b c d e f g h i j"]
    sets = [shingle_set((t or "").lower()) for t in texts]
    alike = lambda a, b: bool(sets[a]) and bool(sets[b]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    got = jaccard_join.similar_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["n_shingles"] for r in got] == [len(s) for s in sets]
    assert [r["component_id"] for r in got] == groups_of(len(texts), alike)
    assert jaccard_join.similar_sets(docs).count() == docs.count()
    assert jaccard_join.similar_sets(none).count() == 0


def test_large_intermediate_tables_are_removed_once_they_are_read(spark):
    docs = spark.createDataFrame(list(enumerate(made_up(8))), "doc_id long, text string")
    kept = lambda purpose: set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/tripyard/{purpose}/*"))
    read_early = {
        lines.remove_repeated_lines: ["line-sets", "distinct-line-sets", "line-words"],
        jaccard_join.similar_sets: ["shingle-index"],
        passages.repeated_passages: ["passage-pairs", "passage-words", "passage-sequences"],
    }
    for operator, purposes in read_early.items():
        before = {p: kept(p) for p in purposes}
        rows = operator(docs)
        assert {p: kept(p) for p in purposes} == before
        assert rows.count()


def test_shingles_are_counted_in_all_documents(spark):
    common = "this line stands in many of the texts"
    texts = [f"{t} {common}" if i % 40 == 0 else t for i, t in enumerate(made_up(8, 4000, 12))]
    levels = jaccard_join.shingle_levels(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5), 5)
    counters = words.shingles(words.word_hashes(common)) % np.uint64(jaccard_join.COUNTERS)
    # 100 texts have the line; a few copies of them too.
    assert (levels[counters] >= int(4 * np.log2(101))).all()
    assert np.median(levels) < 4


def test_repeated_lines_equal_brute_force(spark, docs, none):
    rng = random.Random(5)
    pool = [t.replace("\n", " ") for t in made_up(6, 80, 14)]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 6))) for _ in range(40)] + ["", None]
    earlier, want = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            s = set(line.lower().split())
            if not s or not any(100 * len(s & e) >= 75 * len(s | e) for e in earlier):
                kept.append(line)
            if s:
                earlier.append(s)
        want.append(None if text is None else "\n".join(kept))
    got = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == want
    short = [(0, "first text\nAll rights reserved.\n\nMenu"), (1, "second text\nall rights reserved.\n\nmenu")]
    got = lines.remove_repeated_lines(spark.createDataFrame(short, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [short[0][1], "second text\n"]
    cleaned = lines.remove_repeated_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert lines.remove_repeated_lines(none).count() == 0


def test_lines_with_other_white_space_and_near_copies_of_all_sizes(spark):
    """A made-up line loses up to a quarter of its words; blanks may be tabs and other white space."""
    texts = ["\t".join(f"w{i}" for i in range(n)) + " \v\f\r" for n in (3, 4, 12, 40, 100)]
    for n in (4, 12, 40, 100):
        texts += [" ".join(f"w{i}" for i in range(n * 3 // 4)).upper(), " ".join(f"w{i}" for i in range(n * 3 // 4 - 1)) + f" other{n}"]
    want, earlier = [], []
    for text in texts:
        s = set(text.lower().split())
        want.append("" if any(100 * len(s & e) >= 75 * len(s | e) for e in earlier) else text)
        earlier.append(s)
    got = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == want


def test_a_set_of_words_is_first_compared_with_one_earlier_set(spark):
    """Each made-up set shares three min-hashes with three different earlier sets."""
    rows = [(0, k, 4, 15, 0, [k]) for k in (1, 2, 3)] + [(n, n, 4, 15, 0, [1, 2, 3]) for n in range(4, 40)]
    sets = spark.createDataFrame(rows, "first long, key long, size int, bits_a long, bits_b long, smallest array<long>")
    pairs = lines._leader_pairs(sets, 75).collect()
    assert sorted(p["y"] for p in pairs) == list(range(4, 40))


def test_descriptions_of_stored_tables_stay_short(spark):
    long = spark.range(1).select(*[(F.col("id") + i).alias(f"{'name' * 500}{i}") for i in range(20)])
    before = spark.conf.get("spark.sql.maxPlanStringLength")
    assert stored(long, "described").count() == 1
    assert spark.conf.get("spark.sql.maxPlanStringLength") == before
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    jobs = spark._jsparkSession.sharedState().statusStore().executionsList()
    kept = [jobs.apply(i).physicalPlanDescription() for i in range(jobs.size())]
    assert all(len(text) <= 20_000 for text in kept if "/described/" in text) and any("/described/" in text for text in kept)


def test_repeated_passages_are_found_and_clean_texts_are_not(spark, docs, none):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    text = lambda n: [word() for _ in range(n)]
    passage = text(70)
    changed = [w if i % 30 else word() for i, w in enumerate(passage)]
    rows = [text(200), text(90) + passage + text(50), text(10) + passage, changed + text(300), text(60) + passage[:30] + text(60)]
    found = passages.repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["match_doc_id"]) for r in found} == {(2, 1), (3, 1)}
    assert next((r["start_word"], r["end_word"], r["match_start_word"]) for r in found if r["doc_id"] == 2) == (10, 80, 90)
    assert passages.repeated_passages(docs).count() > 0
    assert passages.repeated_passages(none).count() == 0


def test_passages_with_added_and_missing_words_are_one(spark):
    rng = random.Random(11)
    text = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    passage = text(98)
    rows = [passage, text(20) + passage[:49] + ["added"] + passage[49:] + text(20), text(5) + passage[:48] + passage[50:]]
    found = passages.repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id long, text string")).collect()
    got = {(r["doc_id"], r["start_word"], r["end_word"], r["match_doc_id"], r["match_start_word"]) for r in found}
    assert {(1, 20, 119, 0, 0), (2, 5, 101, 0, 0)} <= got


def test_passages_are_found_behind_other_uses_of_their_lines(spark):
    rng = random.Random(12)
    text = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    pieces = [text(12) for _ in range(5)]
    passage = [w for p in pieces for w in p]
    alone = lambda: [w for p in pieces for w in text(60) + p] + text(60)
    rows = [alone(), alone(), text(30) + passage + text(30), alone(), alone(), text(70) + passage + text(9)]
    found = passages.repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["start_word"], r["end_word"], r["match_doc_id"]) for r in found} == {(5, 70, 130, 2)}


def test_compact_windows_cover_every_long_run():
    h = np.random.default_rng(3).integers(0, 40, 300).astype(np.uint64)
    left, centre, right = passages.compact_windows(h, 12)
    for i in range(len(h)):
        for j in range(i + 11, min(i + 40, len(h))):
            low = i + int(h[i : j + 1].argmin())
            assert ((left <= i) & (right >= j) & (h[centre] == h[low]) & (i <= centre) & (centre <= j)).any()


def test_language_of_held_out_texts(spark, none):
    # Made-up sentences from a few words of each language.
    words = {"en": "the of and with house water river from people night", "de": "der die und mit haus wasser fluss von leute nacht", "es": "los las y con casa agua de la gente noche"}
    rng = random.Random(8)
    rows = [(lang, " ".join(rng.choices(w.split(), k=12))) for lang, w in words.items() for _ in range(40)]
    model = language.fit(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"), os.path.join(VOCABULARIES, "piece_bpe_32k.model"))
    fresh = [(lang, " ".join(rng.choices(w.split(), k=12)).upper()) for lang, w in words.items() for _ in range(10)]
    asked = spark.createDataFrame([*fresh, ("und", None), ("und", ""), ("und", "12 !"), ("en", "the " * 30_000)], "want string, text string")
    got = language.predict(asked, model, ["want"]).collect()
    assert all(r["want"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in got)
    assert language.predict(none, model, ["doc_id"]).count() == 0


def test_word_probability_sums_all_segmentations():
    pieces = {"▁": 0.1, "a": 0.2, "b": 0.1, "ab": 0.3, "▁a": 0.3}
    points = [np.array([[ord(c) for c in p]], np.uint64) for p in pieces]
    hashes = np.array([language._piece_hashes(x, x.shape[1])[0, 0] for x in points])
    order = np.argsort(hashes)
    model = language.PieceModel(["x"], hashes[order], np.array(list(pieces.values()))[order][:, None])
    want = 0.1 * 0.2 * 0.1 + 0.1 * 0.3 + 0.3 * 0.1
    assert np.exp(model.score(["ab"])[0, 0]) == pytest.approx(want, rel=1e-3)


def test_toxicity_of_held_out_texts(spark, docs, none):
    rng = random.Random(9)
    plain = made_up(10, 400, 30)
    rows = [(t + (" " + rng.choice(["idiot", "moron", "loser"]) if i % 4 == 0 else ""), int(i % 4 == 0)) for i, t in enumerate(plain)]
    model = toxicity.fit(spark.createDataFrame([*rows[:300], (None, 1), ("x", None)], "text string, toxic int"))
    got = toxicity.score(spark.createDataFrame(rows[300:], "text string, toxic int"), model, ["toxic"]).collect()
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in got) >= 95
    assert toxicity.score(docs, model, docs.columns).where((F.col("score") >= 0) & (F.col("score") <= 1)).count() == docs.count()
    assert toxicity.score(none, toxicity.fit(spark.createDataFrame([], "text string, toxic int")), ["doc_id"]).count() == 0


def test_segmentations_of_a_long_word_are_summed_without_cuts():
    """Against the same sum kept in logarithms, for words far beyond a row of the model's matrices."""
    pieces = {"▁": 0.1, "a": 0.2, "b": 0.1, "ab": 0.3, "ba": 0.05, "abababababababab": 0.25}
    points = [np.array([[ord(c) for c in p]], np.uint64) for p in pieces]
    hashes = np.array([language._piece_hashes(x, x.shape[1])[0, 0] for x in points])
    order = np.argsort(hashes)
    model = language.PieceModel(["x"], hashes[order], np.array(list(pieces.values()))[order][:, None])
    words = ["ab" * 700, "abba" * 30 + "c", "b", "漢" * 90]
    for word, got in zip(words, model.score(words)[:, 0], strict=True):
        text, logs = "▁" + word, [0.0]
        for end in range(1, len(text) + 1):
            ways = [logs[end - 1] + np.log(language.UNKNOWN)]
            ways += [logs[end - len(p)] + np.log(q) for p, q in pieces.items() if text[:end].endswith(p)]
            logs.append(float(np.logaddexp.reduce(ways)))
        assert got == pytest.approx(logs[-1], rel=1e-9)


def test_only_letters_count_as_letters():
    assert [language.has_letter(t) for t in ("½ ² Ⅷ", "12_", "x1", "漢", "ª")] == [False, False, True, True, True]


def test_grams_of_long_words_equal_those_of_the_whole_word():
    words = ["abcdefgh" * 20 + "xyz", "q" * 39, "w" * 40 + "v", "no"]
    row, gram = toxicity.word_grams(words)
    for i, word in enumerate(words):
        marked = f"\x02{word}\x03"
        assert (row == i).sum() == sum(max(0, len(marked) - k + 1) for k in toxicity.GRAMS)
    repeated, _ = np.unique(gram[row == 0], return_counts=True)
    assert len(repeated) == len({(k, f"\x02{words[0]}\x03"[a : a + k]) for k in toxicity.GRAMS for a in range(len(words[0]) + 3 - k)})


def test_scoring_frees_what_encoders_remember(spark, monkeypatch):
    """Jobs that follow each other share workers; the memory of one doesn't add to that of the next."""
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda frame, run, schema: run)
    run = words.with_text_columns(docs, ["doc_id"], "held int", lambda: lambda texts: ([len(words._REMEMBERED)] * len(texts),))
    kept = words.remembered("encoder", object)
    assert words.remembered("encoder", object) is kept
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text_to_read": ["some words"]})
    assert next(run(iter([batch])))["held"].to_pylist() == [0]
