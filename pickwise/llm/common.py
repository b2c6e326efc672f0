"""Helpers shared by the corpus operators: table access, bounded batches, size-checked joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.session import checkpoint_root

# Bytes of text that one Arrow batch may hold on its way to a Python worker.
ARROW_BATCH_BYTES = 8 << 20

# Rows of (long, few longs) below which a side is broadcast; larger sides are shuffled.
BROADCAST_ROWS = 1_000_000


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The corpus table ``name`` below ``base``; Arrow batches are bounded by bytes from here on."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so later passes neither recompute nor change it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def maybe_broadcast(df: DataFrame, rows: int, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if its counted ``rows`` allow one; else as it is, to be shuffled."""
    return F.broadcast(df) if rows <= most else df


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the numbers from 0 as column ``name``, in any order; no row moves to another task."""
    rows = materialise(df.withColumn("_row", F.monotonically_increasing_id()))
    part, within = F.shiftright("_row", 33), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    # One row for each task.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(sizes), part == F.col("_part")).withColumn(name, F.col("_before") + within).drop(
        "_row", "_part", "_before")
