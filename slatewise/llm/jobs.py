"""Jobs of the text operators: each reads its tables under a data folder and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.llm.byte_pairs import decode_ids, encode_texts, load_ranks
from slatewise.llm.decontamination import find_contamination
from slatewise.llm.lines import remove_repeated_lines
from slatewise.llm.matches import labelled
from slatewise.llm.minmax import near_copies
from slatewise.llm.paragraphs import repeated_paragraphs
from slatewise.llm.personal_data import find_personal_data
from slatewise.llm.repetition import repetition_quality
from slatewise.llm.resampling import resample
from slatewise.llm.secrets import find_secrets
from slatewise.llm.similarity import similar_documents
from slatewise.llm.storage import read
from slatewise.llm.substrings import remove_repeated_bytes
from slatewise.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a grammar fitted on the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity(docs, read(spark, data_dir, "labels"))
    return score_toxicity(docs, model).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and the keep verdict of every document."""
    return repetition_quality(read(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that benchmark items cover, and which items those are."""
    docs = read(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = find_contamination(docs, read(spark, data_dir, "benchmark"))
    hits = F.col("contamination")
    return found.select(
        "doc_id",
        hits.n_words.alias("n_words"),
        hits.n_hit.alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        (hits.n_hit > 0).alias("contaminated"),
        hits.spans.alias("spans"),
    )


def byte_pair_encoding(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = load_ranks(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    docs = read(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    decoded = decode_ids(encode_texts(docs, ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return similar_documents(read(spark, data_dir, "documents"))


def line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines removed from every document because they repeat a run of an earlier one, and a digest of what is left."""
    docs = read(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return remove_repeated_lines(docs).select(
        "doc_id", "lines_removed", F.length("text").alias("chars_left"), F.sha2("text", 256).alias("kept_sha256")
    )


def paragraph_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that repeat or nearly repeat an earlier one, with the copy that is kept."""
    return repeated_paragraphs(read(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by format, and the places of all of them."""
    found = find_secrets(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(labelled(["assign", "access", "hex"], by_start=True), 256).alias("base_sha256"),
        labelled(["assign", "access", "hex", "entropy"], by_start=True).alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by format, places of it and of revealing terms, and a digest of the text without."""
    found = find_personal_data(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(labelled(["email", "ip", "card", "phone"], by_start=False), 256).alias("base_sha256"),
        labelled(["email", "ip", "card", "phone", "term"], by_start=False).alias("spans"),
        F.sha2("clean", 256).alias("clean_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that 50-byte strings of earlier documents cover, and a digest of what is left."""
    cut = remove_repeated_bytes(read(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def min_max_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and whether it is the one that is kept."""
    return near_copies(read(spark, data_dir, "documents"))


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of those most like the benchmark."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
