"""Connected components of a graph given as a table of edges.

Alternates large-star and small-star steps: every node hands its neighbours to
the smallest node it knows, until each component is a star around its smallest
node. Edges stay distributed; only a count and a checksum reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.common import materialise


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    return down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
        least.select("a", F.col("root").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b: long); component is its smallest node.

    Null ends and self-loops are ignored, repeated edges count once; no edges give no rows.
    """
    state, seen = materialise(edges.select("a", "b").filter("a <> b").distinct()), None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(hash(a, b))")).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        state = materialise(_small_star(_large_star(state).filter("a <> b").distinct()).filter("a <> b").distinct())
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        state.select("b", "b").distinct())
