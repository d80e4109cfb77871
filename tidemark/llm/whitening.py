"""Whitening of embeddings: uncorrelated coordinates of variance one, by distributed matrix products.

The centred vectors form one tall matrix, held as blocks of rows all over the cluster.  Its transpose times
itself gives the covariance, a small matrix whose eigenvectors are found in one place.  The tall
matrix times the scaled eigenvectors projects all vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import numbered_vectors

#: Entries of one block.
BLOCK_ENTRIES = 1 << 20
#: Blocks that one task multiplies and adds up where a product runs along the rows.
BLOCKS_A_TASK = 8


class Whitening(NamedTuple):
    """What was learnt from the distinct vectors of a table."""

    count: int  # distinct vectors
    sums: np.ndarray  # of their entries, per dimension
    axes: np.ndarray  # a row per component: a unit eigenvector of the covariance
    variances: np.ndarray  # per component, falling
    total: float  # variance of all dimensions together
    error: float  # largest entry, by size, of the whitened vectors' covariance minus the identity


def _tall_matrix(rows: DataFrame, means: np.ndarray) -> BlockMatrix:
    """The vectors minus their means as a matrix, in the rows that ``number`` says; other rows are zero."""
    centred = F.zip_with("vector", F.lit(means.tolist()), lambda x, mean: x - mean)
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("number", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(indexed, 0, len(means)).toBlockMatrix(max(1, BLOCK_ENTRIES // len(means)), len(means))


def _scatter(tall: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix, its rows dealt over many tasks."""
    tasks = -(-tall.numRows() // (tall.rowsPerBlock * BLOCKS_A_TASK))
    # The method of PySpark itself takes no number of tasks and would add up all rows in one.
    product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, int(tasks))
    return BlockMatrix(product, tall.colsPerBlock, tall.colsPerBlock).toLocalMatrix().toArray()


def whiten(table: DataFrame, column: str = "embedding", components: int | None = None, stored: bool = False) -> tuple[DataFrame, Whitening]:
    """Whiten the vectors of a table along their ``components`` widest directions (by default, all).

    Learns from each distinct vector once.  Returns all rows that have a usable vector (see
    :func:`tidemark.llm.vectors.numbered_vectors`) with the new column ``whitened``, and the :class:`Whitening`.
    Directions in which the vectors do not vary are left out, so ``whitened`` is shorter where there are
    too few others, and empty for a single vector.  A column already named ``whitened`` is replaced.
    """
    spark = table.sparkSession
    names = [c for c in table.columns if c != "whitened"]
    rows, length = numbered_vectors(table, column, stored)
    rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    kept = [F.col(f"row.`{c.replace('`', '``')}`") for c in names]
    if not length:
        nothing = np.zeros((0, 0))
        return rows.select(*kept, F.col("vector").alias("whitened")), Whitening(0, nothing[0:0].ravel(), nothing, nothing.ravel(), 0.0, 0.0)

    distinct = rows.groupBy("vector").agg(F.min("number").alias("number"))
    # Plain sums are exact for whole numbers up to 2**53.
    summary = distinct.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.count("*").alias("n"), F.sum("x").alias("sum")).orderBy("at").collect()
    count, sums = summary[0]["n"], np.array([r["sum"] for r in summary])
    fitted = _tall_matrix(distinct, sums / count)
    variances, axes = np.linalg.eigh(_scatter(fitted) / count)
    variances, axes = variances[::-1], axes[:, ::-1]
    used = min(components or length, int((variances > variances[0] * length * 1e-14).sum()))
    total = float(variances.sum())
    variances, axes = variances[:used], axes[:, :used]
    if not used:
        return rows.select(*kept, F.lit([]).cast("array<double>").alias("whitened")), Whitening(count, sums, axes.T, variances, total, 0.0)

    scaled = axes / np.sqrt(variances)
    matrix = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(length, used, scaled.ravel(order="F")))], 1), length, used)
    error = float(np.abs(_scatter(fitted.multiply(matrix)) / count - np.eye(used)).max())
    projected = _tall_matrix(rows, sums / count).multiply(matrix).toIndexedRowMatrix()
    whitened = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).toDF("number", "whitened")
    found = rows.join(whitened.select("number", vector_to_array("whitened").alias("whitened")), "number")
    return found.select(*kept, "whitened"), Whitening(count, sums, axes.T, variances, total, error)
