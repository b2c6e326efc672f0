"""Whitening of embeddings: independent components of equal variance.

The centred vectors become a BlockMatrix. Each block times its own transpose, added up, gives
the scatter, whose eigenvectors a small local solver finds. The product of the matrix and the
whitening matrix holds every vector's components. What reaches the Spark driver is as large as
the square of a vector's length, whatever the number of vectors.
"""

from __future__ import annotations

import operator

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.common import materialise, numbered

# Vectors are used in steps of a 64th, as integers: sums over them are exact. Larger entries count as infinite.
STEPS, SHIFT, LARGEST = 64, 1_000_000, 2.0**40

BLOCK_ROWS = 1024

# Components with less than this share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-12

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def _covariance(blocks: RDD, n: int) -> np.ndarray:
    """The covariance of all rows of a matrix one block wide, centred first."""
    arrays = blocks.map(lambda block: block[1].toArray())
    mean = arrays.map(lambda rows: rows.sum(axis=0)).treeReduce(operator.add) / n
    return arrays.map(lambda rows: (rows - mean).T @ (rows - mean)).treeReduce(operator.add) / n


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """The first ``most`` whitened components of the vectors in ``vectors`` (vec_id, embedding).

    Returns a row for each vector and component: vec_id, component (from 1, by falling
    variance), n (vectors used), deviation (sum over all entries of the squared n-fold distance
    from the mean, in whole steps; null beyond the range of a long), whitened, explained (share
    of all variance) and identity_error (how far the covariance of all components is from the
    identity at most). Left out are vectors that are null, empty, hold null, non-finite or huge
    entries, or are not of the most frequent length, and components without any variance.
    Repeated rows count as often as they occur. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS) + SHIFT)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(usable).select("vec_id", whole.alias("x"))
    rows = numbered(rows, "index")
    sizes = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if sizes is None:
        return spark.createDataFrame([], RESULT)
    length, n = sizes
    if rows.filter(F.size("x") != length).limit(1).count():
        rows = numbered(rows.filter(F.size("x") == length).drop("index"), "index")
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    total = F.array(*(F.lit(row[1]) for row in sums))
    off = F.zip_with("x", total, lambda x, s: x * n - s)
    deviation = F.aggregate("off", F.lit(0).cast("long"), lambda so_far, x: F.try_add(so_far, F.try_multiply(x, x)))
    rows = rows.select("vec_id", "index", off.alias("off")).withColumn("deviation", deviation)

    centred = rows.select("index", array_to_vector(F.transform("off", lambda x: x / n)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, length)
    matrix = matrix.toBlockMatrix(BLOCK_ROWS, length).persist(StorageLevel.MEMORY_AND_DISK)
    covariance = _covariance(matrix.blocks, n)
    variance, axes = (x[..., ::-1] for x in np.linalg.eigh(covariance))
    kept = min(most, int((variance > variance[0] * LEAST_VARIANCE).sum()))
    if not kept:
        return spark.createDataFrame([], RESULT)
    scale = axes[:, :kept] / np.sqrt(variance[:kept])
    whitening = BlockMatrix(
        spark.sparkContext.parallelize([((0, 0), Matrices.dense(length, kept, scale.ravel(order="F")))], 1), length, kept)
    product = matrix.multiply(whitening).persist(StorageLevel.MEMORY_AND_DISK)
    error = float(np.abs(_covariance(product.blocks, n) - np.eye(kept)).max())

    values = product.blocks.flatMap(lambda block: (
        (block[0][0] * BLOCK_ROWS + k, row) for k, row in enumerate(block[1].toArray().tolist())))
    values = materialise(spark.createDataFrame(values, "index long, components array<double>"))
    explained = F.array(*(F.lit(float(x)) for x in variance[:kept] / np.trace(covariance)))
    out = rows.select("vec_id", "index", "deviation").join(values, "index").select(
        "vec_id", "deviation", F.posexplode("components").alias("at", "whitened"))
    return out.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                      F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
