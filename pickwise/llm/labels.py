"""Labelled documents: folds by document id and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.llm.common import materialise, maybe_broadcast


def fold(doc_id: Column | str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text; null ids are in part 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


# Text that a sample may hold. Single texts of over a hundredth of it are not learned from.
TRAINING_BYTES = 96 << 20


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label as 0.0 or 1.0) of at most ``most`` labelled documents and TRAINING_BYTES, chosen by a hash.

    Rows without an id or a label are left out; an id with repeated labels takes the larger.
    Rows that share an id are samples of their own.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col(label) > 0, 1.0).otherwise(0.0)).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES // 100)
    found = materialise(texts.join(maybe_broadcast(chosen, most), "doc_id").withColumn("_row", F.monotonically_increasing_id()))
    # At most ``most`` rows of numbers are put in order.
    sizes = found.select("_row", F.xxhash64("doc_id", "text").alias("_order"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("_size"))
    sizes = sizes.orderBy("_order", "_row").limit(most)
    so_far = Window.orderBy("_order", "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = sizes.withColumn("_sum", F.sum("_size").over(so_far)).filter(F.col("_sum") <= TRAINING_BYTES).select("_row")
    return found.join(maybe_broadcast(kept, most), "_row", "left_semi").select("text", "label")
