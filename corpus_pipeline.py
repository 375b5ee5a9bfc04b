"""Cleaning of a text corpus for training: five stages from raw documents to token ids.

Each stage takes (spark, docs, data_dir) and works on every document that the one before it kept. ``run`` writes each
stage's result to the shared checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.llm.byte_pairs import encode_texts, load_ranks
from slatewise.llm.decontamination import find_contamination
from slatewise.llm.lines import free_name, remove_repeated_lines, text_key
from slatewise.llm.similarity import bounded_broadcast, similar_rows
from slatewise.llm.storage import read, stored
from slatewise.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the fitted grammar scores as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read(spark, data_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of line runs out of the texts; a document of which nothing is left goes."""
    cut = remove_repeated_lines(docs)
    removed = F.col(cut.columns[-1])
    kept = cut.where((removed == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        length = F.when(removed > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", length)
    return kept.select(*(F.col(f"`{c}`") for c in docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of similar ones: that with the smallest id.

    Rows count as the same document if id and text are equal; of such rows one stays. Texts without words all stay.
    """
    rows = stored(similar_rows(docs).where("n_shingles > 0").select("key", "first"), "groups")
    copies = bounded_broadcast(stored(rows.where("key <> first.key").select("key").distinct(), "copies"))
    twice = bounded_broadcast(stored(rows.where("key = first.key").groupBy("key").count().where("count > 1").select("key"), "twice"))
    key = free_name(docs, "text_key")
    left = docs.withColumn(key, text_key()).join(copies.withColumnRenamed("key", key), key, "left_anti")
    twice = twice.withColumnRenamed("key", key)
    once = left.join(twice, key, "left_anti").unionByName(left.join(twice, key, "left_semi").dropDuplicates([key]))
    return once.select(*(F.col(f"`{c}`") for c in docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_contamination(docs, read(spark, data_dir, "benchmark"))
    return found.where(F.col(found.columns[-1]).n_hit == 0).select(*(F.col(f"`{c}`") for c in docs.columns))


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document, by the rank file in the folder TOKENIZER_DIR."""
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode_texts(docs.select("doc_id", "text"), ranks).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("ngram_jaccard", without_near_copies),
    ("decontamination", without_benchmark),
    ("byte_pair_encoding", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of all documents that pass every stage."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
