"""All pairs of vectors above a cosine similarity, by traversing two cover trees at once.

Vectors are dealt to blocks around pivots. Each block becomes a tree of nested levels
whose covering radii halve. Two trees are compared from the top: a pair of nodes is
dropped if no two of their vectors can be close enough, counted as a whole if all must
be, and opened otherwise. So a cluster of thousands of near-equal vectors costs a few
node pairs, while the links of each vector are still counted exactly.

A tree is stored once, in a file that all executors can read, and only the numbers of
the blocks to compare are dealt to tasks. So what is written grows with the vectors,
not with the pairs of blocks.
"""

from __future__ import annotations

import math
import pickle
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pickwise.llm.common import materialise
from pickwise.llm.components import connected_components
from pickwise.session import new_run_dir

BLOCK = 4096
MOST_PIVOTS = 1024
RADII = (0.5, 0.25, 0.125, 0.0625)

# Bounds leave this much room for rounding; pairs within it are compared exactly.
SLACK = 1e-6
_CHUNK = 1 << 16

# Pairs of blocks that one task compares.
PAIRS_A_TASK = 8


class Level(NamedTuple):
    """Nodes of a tree: each covers the points ``starts:ends`` within ``radii`` of its first point."""

    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray


class Tree(NamedTuple):
    """Unit vectors in tree order with their ids and multiplicities; the last level has single points."""

    ids: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    levels: list[Level]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, safe for very large and small values."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_tree(ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> Tree:
    """A cover tree of a block: at each level, the first vector of a node that is not yet covered starts a new one."""
    points, size = unit(vectors.astype(np.float64)), len(ids)
    coarse = points.astype(np.float32)
    near = coarse @ coarse.T
    owner, owners = np.zeros(size, np.int64), []
    for radius in RADII:
        parent, owner = owner, np.full(size, -1)
        close = near >= 1 - radius**2 / 2
        for k in range(size):
            if owner[k] < 0:
                owner[close[k] & (owner < 0) & (parent == parent[k])] = k
                owner[k] = k
        owners.append(owner)
    order = np.lexsort([np.arange(size), *owners[::-1]])
    points, levels = points[order], []
    for owner in [np.zeros(size, np.int64), *owners, np.arange(size)]:
        starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
        ends = np.append(starts[1:], size)
        far = np.linalg.norm(points - points[np.repeat(starts, ends - starts)], axis=1)
        radii = np.maximum.reduceat(far, starts)
        levels.append(Level(starts, ends, radii))
    return Tree(ids[order], weights[order], points, levels)


def _first_pairs(a: Tree, b: Tree, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of nodes below the roots that may hold vectors within ``reach``, in chunks."""
    x, y = a.levels[1], b.levels[1]
    left, right = a.points[x.starts].astype(np.float32), b.points[y.starts].astype(np.float32)
    widest = (reach + y.radii + 1e-3).astype(np.float32)
    for low in range(0, len(left), 256):
        bound = 1 - (widest + x.radii[low:low + 256, None].astype(np.float32)) ** 2 / 2
        rows, columns = np.nonzero(left[low:low + 256] @ right.T >= bound)
        for at in range(0, len(rows), _CHUNK):
            yield rows[at:at + _CHUNK] + low, columns[at:at + _CHUNK]


def _open(a: Level, b: Level, below_a: Level, below_b: Level, pairs: list[tuple]) -> Iterator[tuple]:
    """All pairs of children of the node pairs, in chunks."""
    for i, j in pairs:
        first_a, first_b = np.searchsorted(below_a.starts, a.starts[i]), np.searchsorted(below_b.starts, b.starts[j])
        count_a = np.searchsorted(below_a.starts, a.ends[i]) - first_a
        count_b = np.searchsorted(below_b.starts, b.ends[j]) - first_b
        ends = np.cumsum(count_a * count_b)
        for low in range(0, int(ends[-1]) if len(ends) else 0, _CHUNK):
            at = np.arange(low, min(low + _CHUNK, int(ends[-1])))
            pair = np.searchsorted(ends, at, "right")
            at -= ends[pair] - count_a[pair] * count_b[pair]
            yield first_a[pair] + at // count_b[pair], first_b[pair] + at % count_b[pair]


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``size`` positions reaches by the links (a, b)."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, root[a], root[b])
        np.minimum.at(root, root[b], root[a])
        root = np.minimum(root, root[root])
        if np.array_equal(root, before):
            return root


def compare(a: Tree, b: Tree, cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link counts of the vectors of ``a`` and of ``b``, and a spanning forest's root for each of both.

    A vector is linked with itself, and counts as often as it occurs. If both trees are
    the ``same``, only the first counts are filled.
    """
    reach = math.sqrt(2 - 2 * cosine)
    gained_a, gained_b = np.zeros(len(a.ids) + 1, np.int64), np.zeros(len(b.ids) + 1, np.int64)
    weight_a, weight_b = np.append(0, np.cumsum(a.weights)), np.append(0, np.cumsum(b.weights))
    none = np.zeros(0, np.int64)
    links = [(none, none)]

    def link(x: Level, y: Level, i: np.ndarray, j: np.ndarray) -> None:
        for level, at, gained, other, k, weight in (
                (x, i, gained_a, y, j, weight_b), (y, j, gained_b, x, i, weight_a)):
            add = weight[other.ends[k]] - weight[other.starts[k]]
            np.add.at(gained, level.starts[at], add)
            np.add.at(gained, level.ends[at], -add)
        links.append((x.starts[i], y.starts[j] + len(a.ids)))
        for level, at, shift in ((x, i, 0), (y, j, len(a.ids))):
            at = np.unique(at)
            sizes = level.ends[at] - level.starts[at]
            first = np.repeat(level.starts[at], sizes)
            members = np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first
            links.append((first + shift, members + shift))

    pairs = _first_pairs(a, b, reach)
    for depth in range(1, len(a.levels)):
        x, y, left = a.levels[depth], b.levels[depth], []
        for i, j in pairs:
            dot = np.einsum("ij,ij->i", a.points[x.starts[i]], b.points[y.starts[j]])
            apart, spread = np.sqrt(np.maximum(2 - 2 * dot, 0)), x.radii[i] + y.radii[j]
            if depth == len(a.levels) - 1:
                whole = dot >= cosine
            else:
                whole = apart + spread <= reach - SLACK
                left.append(np.flatnonzero(~whole & (apart <= reach + spread + SLACK)))
                left[-1] = (i[left[-1]], j[left[-1]])
            link(x, y, i[whole], j[whole])
        if left:
            pairs = _open(x, y, a.levels[depth + 1], b.levels[depth + 1], left)
    ends = [np.concatenate(side) for side in zip(*links, strict=True)]
    if same:
        ends = [side % len(a.ids) for side in ends]
    return np.cumsum(gained_a[:-1]), np.cumsum(gained_b[:-1]), _roots(len(a.ids) + len(b.ids), *ends)


def _with_cells(vectors: DataFrame, count: int) -> DataFrame:
    """Add ``cell``: the nearest of a bounded number of pivots; vectors of another length have cells of their own."""
    most = max(1, min(MOST_PIVOTS, count // BLOCK))
    pivots = [row[0] for row in vectors.orderBy("class_id").limit(most).select("embedding").collect()]
    length = len(pivots[0]) if pivots else 0
    centres = unit(np.array([x for x in pivots if len(x) == length], np.float64)) if pivots else np.zeros((0, 0))

    @arrow_udf("long")
    def cell(column: pa.Array) -> pa.Array:
        out = []
        for row in column:
            vector = row.values.to_numpy().astype(np.float64)
            out.append(int(np.argmax(centres @ vector)) if len(vector) == length else -len(vector))
        return pa.array(out, pa.int64())

    return vectors.withColumn("cell", cell("embedding"))


def _load(path: str) -> Tree:
    store, target = fs.FileSystem.from_uri(path)
    with store.open_input_file(target) as file:
        return pickle.loads(file.read())


def store_trees(vectors: DataFrame, folder: str) -> DataFrame:
    """One row for each block of vectors: dims, centre, radius and the path of its tree below ``folder``.

    A file is named after the attempt that wrote it, so what a repeated task leaves is never read.
    """
    store, target = fs.FileSystem.from_uri(folder)
    store.create_dir(target, recursive=True)

    def build(table: pa.Table) -> pa.Table:
        vectors = np.array(table["embedding"].to_pylist())
        tree = build_tree(table["class_id"].to_numpy(), table["weight"].to_numpy(), vectors)
        path = f"{folder}/{uuid.uuid4().hex}.tree"
        store, target = fs.FileSystem.from_uri(path)
        with store.open_output_stream(target) as file:
            file.write(pickle.dumps(tree))
        return pa.Table.from_pydict({
            "dims": pa.array([vectors.shape[1]], pa.int32()), "centre": [tree.points[0].tolist()],
            "radius": [float(tree.levels[0].radii[0])], "path": [path]})

    return vectors.groupBy("cell", "salt").applyInArrow(
        build, "dims int, centre array<double>, radius double, path string")


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link all vectors of ``vectors`` (vec_id, embedding) whose cosine is at least ``cosine``.

    Returns a row for each row: vec_id, n_links (other rows linked directly), component_id
    (smallest vec_id that links reach, itself included), kept (vec_id = component_id).
    Vectors that are null, empty, zero, or hold null or non-finite values link with nothing,
    nor do vectors of different lengths. Repeated rows count as often as they occur, and
    a null vec_id is the smallest only of rows without any other. Other columns are ignored.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    rows = materialise(vectors.select(F.col("vec_id").cast("long"), "embedding").select(
        "vec_id", F.when(usable, F.xxhash64("embedding")).alias("class_id"), F.when(usable, F.col("embedding")).alias("embedding")))
    classes = materialise(rows.filter("class_id is not null").groupBy("class_id").agg(
        F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("weight"), F.first("embedding").alias("embedding")))
    placed = materialise(_with_cells(classes, classes.count()))
    # One row for each pivot or length.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("salts"))
    trees = store_trees(placed.join(F.broadcast(sizes), "cell").withColumn("salt", F.pmod(F.hash("class_id"), "salts")),
                        new_run_dir(vectors.sparkSession, "similar_vectors"))
    trees = materialise(trees.withColumn("made", F.monotonically_increasing_id()))
    numbered = trees.select("made", F.row_number().over(Window.orderBy("made")).alias("block"))  # one row a block
    trees = materialise(trees.join(F.broadcast(numbered), "made").drop("made"))

    pairs = trees.select("block", "dims", "centre", "radius", "path", F.explode(
        F.sequence("block", F.lit(max(1, numbered.count())))).alias("with"))
    other = trees.select(F.col("block").alias("with"), *(F.col(x).alias(f"{x}_b") for x in ("dims", "centre", "radius", "path")))
    apart = F.sqrt(F.aggregate(F.zip_with("centre", "centre_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                               lambda total, x: total + x))
    reach = math.sqrt(2 - 2 * cosine) + SLACK
    pairs = materialise(pairs.join(other, "with").filter("dims = dims_b").filter(
        apart <= F.col("radius") + F.col("radius_b") + reach).select("block", "with", "path", "path_b"))

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, a = None, None
        for batch in batches:
            for path, other in zip(batch["path"].to_pylist(), batch["path_b"].to_pylist(), strict=True):
                if path != last:
                    last, a = path, _load(path)
                same = path == other
                b = a if same else _load(other)
                links_a, links_b, roots = compare(a, b, cosine, same)
                ids, links = np.concatenate([a.ids, b.ids]), np.concatenate([links_a, links_b * (not same)])
                used = np.flatnonzero((links > 0) | (roots != np.arange(len(ids))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[used]) for x in (ids, links, ids[roots])], ["class_id", "links", "root"])

    # Pairs of one block stay together, so that its tree is read once. A number that is given is not lowered.
    tasks = max(1, math.ceil(pairs.count() / PAIRS_A_TASK))
    dealt = pairs.repartitionByRange(tasks, "block", "with").sortWithinPartitions("block", "with")
    found = materialise(dealt.mapInArrow(traverse, "class_id long, links long, root long"))
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    members = classes.select("class_id", "least").join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
    members = members.withColumn("component", F.coalesce("component", "class_id"))
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    known = members.join(least, "component").join(links, "class_id").select("class_id", "links", "component_id")
    out = rows.select("vec_id", "class_id").join(known, "class_id", "left")
    return out.select("vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
