"""Nearest neighbours by inner product, with vantage-point trees.

Vectors are dealt into shards of bounded size, and each shard is indexed by a
vantage-point tree: a node splits its vectors into those near a vantage point and those
further away.  By the triangle inequality, a side can be skipped when the query
is further from its boundary than from the neighbours found so far.  Skipping already at
a given fraction of that distance makes the search faster and approximate; a fraction of
one makes it exact.

Inner products become distances by one more coordinate that gives all vectors of a
shard the same length.

Queries are searched in blocks, so a task holds one shard and one block, whatever the
numbers of vectors and queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.sharding import number_rows
from tidemark.session import work_dir

SHARD_ROWS = 8_192
QUERY_ROWS = 4_096
LEAF_ROWS = 256


class Tree:
    """A vantage-point tree over the rows of ``points``, which all have the length ``norm``.

    The last coordinate of each point only gives it that length.
    """

    def __init__(self, points: np.ndarray, norm: float, seed: int = 0):
        self.points, self.norm = points, norm
        self.random = np.random.default_rng(seed)
        self.root = self._split(np.arange(len(points)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        vantage = self.points[self.random.choice(rows)]
        distances = np.linalg.norm(self.points[rows] - vantage, axis=1)
        order = np.argpartition(distances, len(rows) // 2)
        near, far = order[:len(rows) // 2], order[len(rows) // 2:]
        return vantage, float(distances[far].min()), self._split(rows[near]), self._split(rows[far])

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of each query's ``k`` nearest points; row -1 where there are fewer.

        Products leave out the points' last coordinate.  Ties go to the smaller row.
        """
        lengths = np.linalg.norm(queries, axis=1)
        scaled = np.column_stack([queries / lengths[:, None] * self.norm, np.zeros(len(queries))])
        rows = np.full((len(queries), k), -1)
        products = np.full((len(queries), k), -np.inf)

        def visit(node, own: np.ndarray) -> None:
            if not len(own):
                return
            if isinstance(node, np.ndarray):
                found = np.concatenate([products[own], queries[own] @ self.points[node, :-1].T], axis=1)
                which = np.concatenate([rows[own], np.broadcast_to(node, (len(own), len(node)))], axis=1)
                best = np.argpartition(-found, k - 1, axis=1)[:, :k]
                last = np.take_along_axis(found, best, 1).min(axis=1)
                tied = np.flatnonzero((found >= last[:, None]).sum(axis=1) > k)
                best[tied] = np.lexsort((which[tied], -found[tied]), axis=1)[:, :k]
                products[own], rows[own] = np.take_along_axis(found, best, 1), np.take_along_axis(which, best, 1)
                return
            vantage, boundary, near, far = node
            gap = np.linalg.norm(scaled[own] - vantage, axis=1) - boundary
            inside = gap < 0
            visit(near, own[inside])
            visit(far, own[~inside])
            worst = products[own].min(axis=1) * (self.norm / lengths[own])
            reach = np.sqrt(np.maximum(2 * self.norm**2 - 2 * worst, 0))  # distance to the worst neighbour so far
            across = np.abs(gap) <= factor * reach + 1e-9
            visit(far, own[inside & across])
            visit(near, own[~inside & across])

        visit(self.root, np.arange(len(queries)))
        return rows, products


def search_shard(vectors: pa.Table, queries: pa.Table, k: int, factor: float) -> pa.Table:
    """The nearest vectors of one shard for one block of queries."""
    columns = {"query": [], "query_id": [], "number": [], "vec_id": [], "score": []}
    if vectors.num_rows and queries.num_rows:
        matrix = lambda column: np.stack(column.to_numpy()).astype(np.float64)
        order = np.lexsort((vectors["number"].to_numpy(), vectors["vec_id"].to_numpy()))
        points, ids, numbers = matrix(vectors["vector"])[order], vectors["vec_id"].to_numpy()[order], vectors["number"].to_numpy()[order]
        # Of equal vectors only the first k + 1 can matter, the query itself being one of them.
        _, kind, counts = np.unique(points, axis=0, return_inverse=True, return_counts=True)
        members = np.argsort(kind.ravel(), kind="stable")
        starts = np.cumsum(counts) - counts
        by_id = np.argsort(members[starts])  # ties then go to the vector with the smallest id
        starts, counts = starts[by_id], counts[by_id]
        first = members[starts]
        norm = float(np.linalg.norm(points, axis=1).max())
        distinct = points[first]
        lift = np.sqrt(np.maximum(norm**2 - np.einsum("ij,ij->i", distinct, distinct), 0))
        asked = matrix(queries["asked_vector"])
        rows, _ = Tree(np.column_stack([distinct, lift]), norm).search(asked, k + 1, factor)
        for query, query_id, vector, found in zip(queries["query"].to_pylist(), queries["query_id"].to_pylist(), asked, rows):
            own = np.concatenate([members[starts[r]:starts[r] + min(counts[r], k + 1)] for r in found if r >= 0])
            own = own[numbers[own] != query]
            scores = (points[own] * vector).sum(axis=1)
            best = np.lexsort((numbers[own], ids[own], -scores))[:k]
            columns["query"] += [query] * len(best)
            columns["query_id"] += [query_id] * len(best)
            columns["number"] += numbers[own][best].tolist()
            columns["vec_id"] += ids[own][best].tolist()
            columns["score"] += scores[best].tolist()
    kinds = {"score": pa.float64()}
    return pa.table({name: pa.array(values, kinds.get(name, pa.int64())) for name, values in columns.items()})


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, asked: Column, k: int = 20, factor: float = 1.0, stored: bool = False) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``asked``, a condition on ``vec_id``, holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    the inner product in double precision; ties go to the smaller vec_id.  Rows without an id, and vectors that are
    NULL, zero or hold NULL or infinite components, take no part.  Vectors of different lengths are not compared.  Equal rows are
    neighbours of each other.

    ``factor`` is the share of the safe distance at which a part of the index is skipped; 1 finds
    exactly the nearest.  Less is faster but can miss many neighbours where lengths differ.  ``stored`` says that ``vectors`` is a whole Parquet table as read; any other input is
    first written to the session's shared folder.
    """
    spark = vectors.sparkSession
    if not stored:
        folder = work_dir(spark, "vectors")
        vectors.write.parquet(folder)
        vectors = spark.read.parquet(folder)
    rows = (number_rows(vectors.select("vec_id", "embedding")).select("number", "row.*")
            .where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
            .select("number", F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.size("embedding").alias("length"),
                    F.coalesce(asked, F.lit(False)).alias("asked")))
    counts = rows.agg(F.count("*").alias("all"), F.count_if("asked").alias("asked")).first()
    shards, blocks = math.ceil(counts["all"] / SHARD_ROWS) or 1, math.ceil(counts["asked"] / QUERY_ROWS) or 1
    deal = lambda what, parts: F.pmod(F.xxhash64(F.lit(what), "number"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    sharded = rows.select("length", deal("shard", shards).alias("shard"), every(blocks).alias("block"), "number", "vec_id", "vector")
    queries = rows.where("asked").select(F.col("length").alias("of_length"), every(shards).alias("in_shard"), deal("block", blocks).alias("of_block"),
                                         F.col("number").alias("query"), F.col("vec_id").alias("query_id"), F.col("vector").alias("asked_vector"))
    found = (sharded.groupBy("length", "shard", "block").cogroup(queries.groupBy("of_length", "in_shard", "of_block"))
             .applyInArrow(lambda a, b: search_shard(a, b, k, factor), "query long, query_id long, number long, vec_id long, score double"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "number")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
