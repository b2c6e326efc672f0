"""Corpus jobs over the stored tables: each takes (spark, base folder) and returns one row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import personal_data, quality, token_files, toxicity
from pickwise.llm.bpe import round_trip
from pickwise.llm.common import read_corpus
from pickwise.llm.contamination import benchmark_leaks
from pickwise.llm.labels import fold, training_sample
from pickwise.llm.near_duplicates import near_duplicates
from pickwise.llm.packing import pack
from pickwise.llm.similar_vectors import similar_vectors
from pickwise.llm.whitening import whiten
from pickwise.session import new_run_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_to_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files and read them back: doc_id, start, n_tokens, ids_crc32."""
    shards = token_files.write_token_files(
        read_corpus(spark, base, "documents"), new_run_dir(spark, "token_files"), _tokenizer("byte_bpe_50k.json"), 2)
    return token_files.token_file_digest(shards)


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return round_trip(read_corpus(spark, base, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_corpus(spark, base, "documents"), width=4, percent=80)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document and its offending sentences; a fifth of the labels is held out."""
    docs, labels = read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels")
    known = labels.filter(fold("doc_id", 5) != 0)
    model = toxicity.fit_toxicity(training_sample(docs, known, "toxic", toxicity.TRAINING_ROWS))
    scored = docs.select("doc_id", toxicity.toxicity("text", model).alias("result"))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "result.score",
                         (F.col("result.score") >= 0.5).cast("int").alias("predicted"), "result.sentences")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out."""
    docs, labels = read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels")
    known = labels.filter(fold("doc_id", 3) != 1)
    model = quality.fit_rules(training_sample(docs, known, "quality", quality.TRAINING_ROWS))
    scored = quality.with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches and all spans."""
    found = personal_data.find_personal_data(read_corpus(spark, base, "documents").select("doc_id", "text"))
    own = F.filter("spans", lambda span: span["kind"] < personal_data.TERM)
    kinds = F.transform("spans", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(own).cast("binary"), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item's shingles they hold."""
    return benchmark_leaks(read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of all stored embeddings by a cosine of 0.9."""
    return similar_vectors(read_corpus(spark, base, "embeddings"), 0.9)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, a row for each piece."""
    return pack(read_corpus(spark, base, "documents"), _tokenizer("word_bpe_49k.json"), end_id=0, most=2048)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first 32 whitened components of all stored embeddings."""
    return whiten(read_corpus(spark, base, "embeddings"), 32)
