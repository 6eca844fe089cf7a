"""The operators over a folder of tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import alignment, bpe, jaccard_join, language, lines, mixing, neighbours, passages, token_files, toxicity, tree_bpe, vector_dedup
from tripyard.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, the digest of its ids and of the text decoded from them."""
    digits: list[str] = []

    def digest(enc, text, ids):
        if not digits:
            digits.extend(map(str, range(len(enc.tokens))))
        spelled = " ".join(map(digits.__getitem__, ids.tolist()))
        decoded = enc.decode(ids).encode("utf-8", "replace")
        return len(ids), hashlib.sha256(spelled.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()

    docs = read_table(spark, folder, "documents")
    return bpe.map_texts(docs, _tokenizer("word_bpe_49k.json"), ["doc_id"], "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, weights 5, 2, 1 repeating over the sources."""
    mixed = mixing.mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the written token files, and their checksum."""
    segments = token_files.write_tokens(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_documents(segments)


def _fold(n: int):
    """Documents fall into n folds by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % n


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learnt from three of four folds."""
    docs = read_table(spark, folder, "documents")
    model = language.fit(docs.where(_fold(4) != 2), _tokenizer("piece_bpe_32k.model"))
    found = language.predict(docs.withColumn("held_out", _fold(4) == 2), model, ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.GramModel:
    """The classifier learnt from the labels of four of five folds.

    The labels are cut to the sample that the fit takes before they meet the texts, so
    they can be sent to every task and no text is shuffled.
    """
    labels = read_table(spark, folder, "labels").where((_fold(5) != 0) & F.col("toxic").isNotNull())
    share = min(1.0, toxicity.SAMPLE_ROWS / max(1, labels.count()))
    drawn = labels.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) < int(share * 2**53)).select("doc_id", "toxic")
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.fit(texts.join(F.broadcast(drawn), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; 0.5 and above counts as toxic."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _fold(5) == 0)
    scored = toxicity.score(docs, toxicity_model(spark, folder), ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to near copies with its label, and the one kept of each group."""
    return vector_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies by five-word shingles."""
    return jaccard_join.similar_sets(read_table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document also has."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones."""
    return lines.remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def tree_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count under the many-language ranks, the digest of its ids and of the bytes decoded from them."""

    def digest(encoder, ids):
        decoded = encoder.decode(memoryview(ids).cast("I"))
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    docs = read_table(spark, folder, "documents")
    return tree_bpe.map_encoded(docs, _tokenizer("byte_bpe_multi_50k.tiktoken"), ["doc_id"], "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's correspondence between the byte-level and the sentence-piece tokens, with corpus-wide counts."""
    docs = read_table(spark, folder, "documents").withColumn("doc_id", F.col("doc_id").cast("long"))
    found = alignment.align_tokenizers(docs, _tokenizer("byte_bpe_50k.tiktoken"), _tokenizer("piece_bpe_32k.model"), ["doc_id"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
