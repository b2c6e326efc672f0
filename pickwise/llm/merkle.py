"""One digest for a whole corpus, and for each document a short proof that it is part of it.

The documents of a source, by id, are the leaves of a Merkle tree whose nodes are digests of
three neighbours. The roots of the sources are the leaves of a last tree, whose root stands
for the corpus. The manifest stores the leaves and every sixth level only. For proofs, the
levels between are made again from the stored nodes below them, one aligned subtree at a
time, and dropped as soon as each leaf has its siblings. So the manifest is little larger
than the digests of the leaves, and no task ever holds more than one subtree.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.common import maybe_broadcast
from pickwise.operators.order import with_global_rank

# Nodes of a run, levels from one stored level to the next, and the nodes of a subtree between them.
RUN, STRIDE = 3, 6
SUBTREE = RUN**STRIDE

# Sources whose proofs (a few kilobytes each) may be broadcast.
MOST_BROADCAST = 20_000

NODE = "tree long, place long, size long, digest string"
PROOF = "array<struct<before: string, after: string>>"


def digest(text: Column) -> Column:
    """The SHA-256 digest of a text in lowercase hexadecimal."""
    return F.sha2(text.cast("binary"), 256)


def record_digest(*values: Column) -> Column:
    """The digest of a record: each value with its length in bytes, so that no two records read alike; a dash for null."""
    told = (value.cast("string") for value in values)
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in told)))


def _grown(nodes: list[str], size: int) -> list[list[str]]:
    """All levels of a subtree from its lowest nodes, for a tree of ``size`` nodes at that level.

    A subtree that is the whole tree ends with its root. Others have STRIDE levels more, even if their last run is alone.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 if size <= SUBTREE else len(levels) <= STRIDE:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[k:k + RUN]).encode()).hexdigest() for k in range(0, len(below), RUN)])
    return levels


def _subtree(nodes: DataFrame) -> list[Column]:
    return [nodes["tree"], F.floor(nodes["place"] / SUBTREE).alias("subtree")]


def _top(nodes: pa.Table) -> pa.Table:
    """The topmost node of one subtree, as a node of the next stored level."""
    nodes = nodes.sort_by("place")
    tree, place, size = (nodes[name][0].as_py() for name in ("tree", "place", "size"))
    top = _grown(nodes["digest"].to_pylist(), size)[-1][0]
    return pa.Table.from_pydict({"tree": [tree], "place": [place // SUBTREE], "size": [-(-size // SUBTREE)], "digest": [top]})


def _levels(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The stored levels of the trees in ``folder``, from the leaves up."""
    levels = [spark.read.parquet(f"{folder}/level-00")]
    while not levels[-1].filter("size > 1").isEmpty():
        levels.append(spark.read.parquet(f"{folder}/level-{STRIDE * len(levels):02d}"))
    return levels


def _store(leaves: DataFrame, folder: str) -> DataFrame:
    """Write the leaves of some trees and every STRIDE-th level above them; returns the roots (tree, digest)."""
    leaves.write.parquet(f"{folder}/level-00")
    nodes, levels = leaves.sparkSession.read.parquet(f"{folder}/level-00"), 1
    roots = nodes.filter("size = 1").select("tree", "digest")
    while not (inner := nodes.filter("size > 1").select("tree", "place", "size", "digest")).isEmpty():
        path = f"{folder}/level-{STRIDE * levels:02d}"
        inner.groupBy(*_subtree(inner)).applyInArrow(_top, NODE).write.parquet(path)
        nodes, levels = leaves.sparkSession.read.parquet(path), levels + 1
        roots = roots.union(nodes.filter("size = 1").select("tree", "digest"))
    return roots


def write_manifest(leaves: DataFrame, folder: str) -> None:
    """Store the trees over ``leaves`` (source, doc_id, digest, any others) in a new ``folder``.

    Sources go by name and documents by id, nulls first; rows with one id go by digest, and
    repeated rows are leaves of their own. Other columns are stored with the leaves; none may
    be called tree, place or size. Without rows there is no root.
    """
    ranked = with_global_rank(leaves, ["source", "doc_id", "digest"], name="rank", start=0)
    # A source's tree is called after the rank of its first leaf, which keeps the order of names.
    trees = ranked.groupBy(F.col("source").alias("_source")).agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("size"))
    placed = ranked.join(maybe_broadcast(trees, trees.count()), F.col("source").eqNullSafe(F.col("_source")))
    roots = _store(placed.withColumn("place", F.col("rank") - F.col("tree")).drop("_source", "rank"), f"{folder}/sources")
    sources = with_global_rank(roots.withColumnRenamed("tree", "source_tree"), ["source_tree"], name="place", start=0)
    _store(sources.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(roots.count()).alias("size"), "digest",
                          "source_tree"), f"{folder}/corpus")


def _proved(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of one subtree with their siblings up to its top, followed by those above it."""
    nodes = nodes.sort_by("place")
    levels = _grown(nodes["digest"].to_pylist(), nodes["size"][0].as_py())[:-1]
    rest = above["proof"][0].as_py() if len(above) else []
    rest_before, rest_after = [x["before"] for x in rest], [x["after"] for x in rest]
    before, after = [], []
    for place in range(len(nodes)):
        for level in levels:
            first = place - place % RUN
            before.append("".join(level[first:place]))
            after.append("".join(level[place + 1:first + RUN]))
            place //= RUN
        before += rest_before
        after += rest_after
    ends = np.arange(len(nodes) + 1, dtype=np.int32) * (len(levels) + len(rest))
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    return nodes.append_column("proof", pa.ListArray.from_arrays(pa.array(ends), steps))


def _proofs(levels: list[DataFrame]) -> DataFrame:
    """The leaves of some trees with ``proof``: their siblings at each level, from the leaf to the root."""
    above = levels[-1].limit(0).select("tree", "place", F.array().cast(PROOF).alias("proof"))
    for nodes in levels[::-1]:
        inner = nodes if nodes is levels[0] else nodes.filter("size > 1")
        schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in inner.schema)
        proved = inner.groupBy(*_subtree(inner)).cogroup(above.groupBy("tree", "place")).applyInArrow(_proved, f"{schema}, proof {PROOF}")
        above = proved.select("tree", "place", "proof")
    return proved


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The leaves of a stored manifest with ``proof``, ``subroot`` (of their source) and ``root`` (of the corpus)."""
    sources = _proofs(_levels(spark, f"{folder}/corpus"))
    root = folded(F.col("digest"), F.col("proof"))
    sources = sources.select(F.col("source_tree").alias("_tree"), F.col("digest").alias("subroot"),
                             F.col("proof").alias("_rest"), root.alias("root"))
    leaves = _proofs(_levels(spark, f"{folder}/sources"))
    joined = leaves.join(maybe_broadcast(sources, sources.count(), MOST_BROADCAST), F.col("tree") == F.col("_tree"))
    return joined.withColumn("proof", F.concat("proof", "_rest")).drop("tree", "place", "size", "_tree", "_rest")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with its proof; it is the corpus's root only if the leaf is genuine."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings of a proof, from the leaf to the root and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))
