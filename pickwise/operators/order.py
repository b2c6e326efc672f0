"""Distributed dense numbering of rows in a global order.

History ids and selection order numbers are gapless ranks over whole tables.
A window without a partition would pull every row into one task, so rows are
range-partitioned and sorted instead, each row gets its position inside its
partition, and a prefix sum over per-partition row counts (one row per
partition, so small by construction) turns positions into global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "rank",
    start: int = 1,
    size: str | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` - 1 + 1-based rank of each row by ``order``.

    ``order`` must be a total order (ties get arbitrary but distinct ranks).
    ``size`` names a column with the number of ranks that each row takes, at least
    one; ``name`` is then the first of them.
    The sorted rows are checkpointed so the two passes see identical ids.
    """
    checkpoint_root(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    if size is not None:
        ordered = ordered.withColumn("_rank_no", F.explode(F.sequence(F.lit(1), F.col(size))))
    ordered = ordered.withColumn("_row_id", F.monotonically_increasing_id())
    if size is not None:
        ordered = ordered.filter(F.col("_rank_no") == 1).drop("_rank_no")
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright("_row_id", _ROW_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.sum(size or F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: the broadcast side is bounded by the partition count.
    ranked = ordered.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    low_bits = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ranked.withColumn(name, F.col("_offset") + low_bits + F.lit(start)).drop(
        "_row_id", "_part", "_offset"
    )
