"""Near-duplicate documents by HyperMinHash registers, confirmed on full shingle sets.

Each document's shingles fall into buckets by the first bits of their hash. A bucket
keeps its smallest hash in 16 bits: how many leading zeros it has and the next ten
bits. Bands of registers find candidates; a Jaccard estimate, corrected for equal
registers of different shingles, drops hopeless ones; the rest are compared in full.

Documents with equal sets are one class, and only classes are compared. In a group of
similar classes each is compared with two leaders first. Where this leaves a group in
several components, blocks of it are searched for links between them by an index of
shingles, so that no row is ever made for a pair without a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pickwise.llm.common import materialise, maybe_broadcast
from pickwise.llm.components import connected_components
from pickwise.llm.shingles import mix, shingle_sets

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# 32 bands of 4 registers miss a pair of similarity 0.8 once in twenty million.
BAND = 4

# Members of a group that one task indexes, and the shingles that they may have; it gets two such blocks.
BLOCK, BLOCK_SHINGLES = 1024, 3_000_000

# Below this many shingles registers repeat each other, so the estimate is not asked.
LEAST_ESTIMATED = 4 * BUCKETS

# An estimate from all registers is off by more than this once in a hundred million.
MARGIN = 6 * math.sqrt(0.25 / BUCKETS)

# For each bucket, the buckets that lend it a register if it is empty, in order.
_LENDERS = np.random.default_rng(11).integers(0, BUCKETS, (8 * BUCKETS, BUCKETS))


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted, non-empty set of 64-bit hashes."""
    bucket = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest = (shingles[first] << np.uint64(BUCKET_BITS)) | np.uint64(1)
    zeros = 53 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1]
    mantissa = (rest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    out = np.full(BUCKETS, -1, np.int64)
    out[bucket[first]] = (zeros << MANTISSA_BITS) + mantissa.astype(np.int64)
    if len(first) < BUCKETS:
        empty = np.flatnonzero(out < 0)
        lent = out[_LENDERS[:, empty]]
        out[empty] = lent[np.argmax(lent >= 0, axis=0), np.arange(len(empty))]
        out[out < 0] = out[bucket[first[0]]]
    return out.astype(np.uint16)


def expected_collisions(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How likely a register is equal for two disjoint sets of n and m shingles."""
    n, m = np.maximum(n / BUCKETS, 1.0), np.maximum(m / BUCKETS, 1.0)
    zeros = np.arange(40)[:, None]
    inside = np.exp(-(n + m) * 0.5 ** (zeros + 1)) - np.exp(-(n + m) * 0.5**zeros)
    return n * m / (n + m) * (inside * 0.5 ** (zeros + 1 + MANTISSA_BITS)).sum(axis=0)


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """A row for each document: doc_id, n_shingles, class_id (of equal sets; null if empty), registers."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, sketches = [], [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                classes.append(_class_of(shingles))
                sketches.append(registers(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "class_id", "registers"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(rows, "doc_id long, n_shingles long, class_id long, registers binary")


def _class_of(shingles: np.ndarray) -> int | None:
    return int(mix(shingles).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else None


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(class_id, shingles) of the classes in ``wanted`` (doc_id, class_id), made from the texts again."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_class_of(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())],
                ["class_id", "shingles"])

    wanted = wanted.select("doc_id").distinct()
    ids = maybe_broadcast(wanted, wanted.count())
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.join(ids, texts["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi").select("text")
    return texts.mapInArrow(rows, "class_id long, shingles binary").dropDuplicates(["class_id"])


def _maybe_similar(similarity: float) -> Column:
    """Whether the registers of a pair allow the similarity."""

    @arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        n, m = n.to_numpy(), m.to_numpy()
        equal = np.array([(np.frombuffer(x.as_py(), np.uint16) == np.frombuffer(y.as_py(), np.uint16)).mean()
                          for x, y in zip(a, b, strict=True)])
        chance = expected_collisions(n, m)
        jaccard = (equal - chance) / (1 - chance)
        return pa.array((jaccard >= similarity - MARGIN) | (np.minimum(n, m) < LEAST_ESTIMATED))

    return similar("registers_a", "registers_b", "n_a", "n_b")


def _is_similar(percent: int) -> Column:
    """Whether 100 * intersection >= percent * union, on full sets."""

    @arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(out, pa.bool_())

    return similar("shingles_a", "shingles_b")


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: class ids) that are similar enough."""

    def side(end: str) -> DataFrame:
        return classes.select(F.col("class_id").alias(end), F.col("n_shingles").alias(f"n_{end}"),
                              F.col("registers").alias(f"registers_{end}"), F.col("doc_id").alias(f"doc_{end}"))

    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    likely = materialise(joined.filter(fits).filter(_maybe_similar(percent / 100)).select("a", "b", "doc_a", "doc_b"))
    wanted = likely.select(F.col("doc_a").alias("doc_id")).union(likely.select("doc_b"))
    sets = materialise(_full_sets(docs, wanted, width))
    full = likely.select("a", "b")
    for end in ("a", "b"):
        full = full.join(sets.select(F.col("class_id").alias(end), F.col("shingles").alias(f"shingles_{end}")), end)
    return materialise(full.filter(_is_similar(percent)).select("a", "b"))


def _links_between(table: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that join different components among the members of a table; enough of them, not all."""
    ids, component = table["class_id"].to_numpy(), table["component"].to_numpy()
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"]]
    names, component, members = np.unique(component, return_inverse=True, return_counts=True)
    sizes, found = np.array([len(x) for x in sets]), []
    if len(names) > 1:
        shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        # Each link between two components has an end outside the largest one.
        for k in np.flatnonzero(component != members.argmax()):
            low, high = (np.searchsorted(shingles, sets[k], side) for side in ("left", "right"))
            counts = high - low
            places = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            shared = np.bincount(owner[places], minlength=len(sets))
            linked = np.flatnonzero((100 * shared >= percent * (sizes + sizes[k] - shared)) & (component != component[k]))
            found += [(ids[k], ids[linked[x]]) for x in np.unique(component[linked], return_index=True)[1]]
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})


def _missing_links(members: DataFrame, found: DataFrame, classes: DataFrame, docs: DataFrame, width: int,
                   percent: int) -> DataFrame:
    """Links between components that share a group of ``members`` (band, leader, class_id)."""
    part = members.join(found, members["class_id"] == found["node"], "left").select(
        "band", "leader", "class_id", F.coalesce("component", "class_id").alias("component"))
    mixed = part.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    mixed = part.join(mixed.filter("least <> most").select("band"), "band")
    # Groups of one leader hold much the same members, so they are searched as one.
    groups = materialise(mixed.select("leader", "class_id", "component").distinct().join(
        classes.select("class_id", "doc_id", "n_shingles"), "class_id"))
    needed = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = groups.groupBy("leader").agg(F.ceil(needed).cast("int").alias("blocks"))
    own = F.pmod(F.hash("class_id"), "blocks")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != own) | (F.col("blocks") == 1))
    dealt = groups.join(blocks, "leader").select("leader", "class_id", "component", own.alias("own"), F.explode(others).alias("with"))
    dealt = dealt.select("leader", "class_id", "component", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"))
    full = dealt.join(_full_sets(docs, groups, width), "class_id")
    return materialise(full.groupBy("leader", "i", "j").applyInArrow(
        lambda table: _links_between(table, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that are linked by near-equal texts.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent``/100. Returns a row for each row of ``docs``: doc_id,
    n_shingles, component_id (smallest doc_id that links reach, itself included), kept
    (doc_id = component_id). Null or wordless texts are linked with nothing; a null doc_id
    is never a component's smallest unless all are null. Other columns are ignored.
    """
    sketches = materialise(sketch(docs, width))
    classes = materialise(sketches.filter("class_id is not null").groupBy("class_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")))
    bands = classes.select("class_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BUCKETS // BAND - 1)),
        lambda k: F.xxhash64(k, F.substring("registers", k * (2 * BAND) + 1, F.lit(2 * BAND))))).alias("band"))
    order = F.xxhash64("class_id")
    groups = bands.groupBy("band").agg(
        F.count(F.lit(1)).alias("size"), F.min("class_id").alias("leader"), F.min_by("class_id", order).alias("other"))
    members = materialise(bands.join(groups.filter("size > 1").drop("size"), "band"))
    to_leaders = members.select(F.explode(F.array("leader", "other")).alias("a"), F.col("class_id").alias("b"))
    links = _confirmed(to_leaders.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), classes, docs, width, percent)

    found = materialise(connected_components(links))
    more = _missing_links(members, found, classes, docs, width, percent)
    if not more.isEmpty():
        found = connected_components(links.union(more))

    grouped = classes.select("class_id", F.col("doc_id").alias("least")).join(
        found.withColumnRenamed("node", "class_id"), "class_id")
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = grouped.join(smallest, "component").select("class_id", "component_id")
    own = classes.select("class_id", F.col("doc_id").alias("least")).join(placed, "class_id", "left").select(
        "class_id", F.coalesce("component_id", "least").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles", "class_id").join(own, "class_id", "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
