"""From raw documents to token ids: a pipeline of five stages over a whole corpus.

Each stage reads the Parquet table that its predecessor wrote. All but the last return
the columns of ``documents``; the last returns the ids of each document that is left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import bpe, personal_data, quality
from pickwise.llm.common import materialise, maybe_broadcast, read_corpus
from pickwise.llm.contamination import benchmark_leaks
from pickwise.llm.labels import training_sample
from pickwise.llm.near_duplicates import near_duplicates
from pickwise.session import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are more likely of bad quality than of good; rules are learned from all labels.

    Each row is judged by its text alone, whatever its id. Without labels all documents stay.
    """
    sample = training_sample(docs, read_corpus(spark, base, "labels"), "quality", quality.TRAINING_ROWS)
    return quality.with_quality(docs, quality.fit_rules(sample), "_quality").filter("_quality >= 0.5").drop("_quality")


def with_own_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` as rows of ``own`` id and ``kept`` (all columns), and the own ids of odd rows that occur repeatedly.

    A row's own id is its doc_id where no other row has that. Rows with a null or repeated doc_id
    get one from a hash of id and text, above all usual ids; then only equal rows share it.
    """
    repeated = materialise(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1 or doc_id is null"))
    repeated = maybe_broadcast(repeated.select(F.col("doc_id").alias("_again"), F.lit(True).alias("_odd")), repeated.count())
    said = F.xxhash64(F.coalesce(F.col("kept.doc_id").cast("string"), F.lit("-")), F.coalesce("kept.text", F.lit("-")))
    made = said.bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    rows = docs.select(F.struct(*docs.columns).alias("kept")).join(repeated, F.col("kept.doc_id").eqNullSafe(F.col("_again")), "left")
    rows = rows.select("kept", F.when(F.col("_odd"), made).otherwise(F.col("kept.doc_id")).alias("own"), "_odd")
    odd = rows.filter("_odd").groupBy("own").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("own")
    return rows.select("own", "kept"), odd


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    gone = materialise(gone.select(F.col("own").alias("_gone")).distinct())
    return rows.join(maybe_broadcast(gone, gone.count()), F.col("own") == F.col("_gone"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-equal ones: that of the smallest id.

    Documents without words are kept. Null and repeated ids are no reason to drop a row: among
    rows with one id, only those with near-equal texts are duplicates.
    """
    rows, odd = with_own_ids(docs)
    groups = near_duplicates(rows.select(F.col("own").alias("doc_id"), "kept.text"), width=5, percent=80)
    left = _without(rows, groups.filter("not kept").select(F.col("doc_id").alias("own")))
    # Equal rows share their own id; of those with words, one stays.
    odd = materialise(odd.join(groups.filter("n_shingles > 0").select(F.col("doc_id").alias("own")), "own", "left_semi"))
    if odd.isEmpty():
        return left.select("kept.*")
    odd = maybe_broadcast(odd.withColumnRenamed("own", "_again"), odd.count())
    again = left.join(odd, F.col("own") == F.col("_again"), "left_semi").groupBy("own").agg(F.first("kept").alias("kept"))
    return left.join(odd, F.col("own") == F.col("_again"), "left_anti").select("kept.*").union(again.select("kept.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain a benchmark item; rows that share a null or repeated id are judged one by one."""
    rows, _ = with_own_ids(docs)
    leaks = benchmark_leaks(rows.select(F.col("own").alias("doc_id"), "kept.text"), read_corpus(spark, base, "benchmark"))
    return _without(rows, leaks.select(F.col("doc_id").alias("own"))).select("kept.*")


def sanitise_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data, and terms that disclose it, inside the texts; null texts become empty."""
    found = personal_data.find_personal_data(docs.select("text", F.struct(*docs.columns).alias("kept")))
    found = found.select("kept", personal_data.sanitised(F.col("text"), F.col("spans"), F.col("sure")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return found.select(*(new.get(name, F.col("kept")[name]).alias(name) for name in docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of each document, with a check that they decode to its text; null texts have none."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    text = F.coalesce("text", F.lit(""))
    ids = docs.select("doc_id", F.xxhash64(text.cast("binary")).alias("said"), bpe.encode("text", path).alias("ids"))
    return ids.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                      (F.xxhash64(bpe.decode("ids", path)) == F.col("said")).alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", sanitise_personal_data),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the stored documents; each result is written below the shared checkpoint folder."""
    folder, docs = new_run_dir(spark, "corpus_pipeline"), read_corpus(spark, base, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
