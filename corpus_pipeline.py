"""A corpus from raw documents to token ids: filter, deduplicate, mix, encode.

Each stage takes the documents its predecessor kept and returns documents; the last
returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import bpe, jaccard_join, lines, mixing, toxicity
from tripyard.llm.queries import toxicity_model
from tripyard.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows whose toxicity score is below 0.5; NULL and empty texts get the score of no words."""
    names = [f"column_{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index("text")]))
    scored = toxicity.score(plain, toxicity_model(spark, sf_dir), names)
    return scored.where("score < 0.5").select(*names).toDF(*docs.columns)


def _plain(docs: DataFrame) -> DataFrame:
    """docs with plain names for all columns that the stages don't read, since a name may hold a dot."""
    return docs.toDF(*[c if c in ("doc_id", "text", "source") else f"column_{i}" for i, c in enumerate(docs.columns)])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that repeat earlier lines; every row stays, and n_chars, if there is one, is counted anew."""
    cleaned = lines.remove_repeated_lines(_plain(docs)).toDF(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies.

    Rows are told apart by all their columns, not by doc_id: rows that share an id, or have
    none, are judged by their own text, and of a row stored twice one stays. Rows
    without words are no copies of anything.
    """
    marked = _plain(docs).withColumn("row_mark", F.xxhash64(*_plain(docs).columns))
    groups = jaccard_join.similar_sets(marked.select(F.col("row_mark").alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_mark")).distinct()
    return marked.join(kept, "row_mark", "left_semi").dropDuplicates(["row_mark"]).drop("row_mark").toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows as often as the mix takes them, none to two times; a NULL source counts as one of its own."""
    plain = _plain(docs)
    rows = plain.select(F.struct(*plain.columns).alias("row"), "doc_id", "text", "source", F.xxhash64(*plain.columns).alias("mark"))
    taken = mixing.mix(rows, keep=["mark"]).where("copies > 0").select("mark", "copies").dropDuplicates(["mark"])
    copies = rows.join(taken, "mark").withColumn("copy", F.explode(F.expr("sequence(1, copies)")))
    return copies.select("row.*").toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, n_tokens and ids of each document."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ["doc_id", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; each stage's result is written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
