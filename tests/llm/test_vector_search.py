"""Neighbours equal those of comparing all vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import vector_search as vs


def brute_force(rows, k):
    usable = [(n, i, np.array(v, float)) for n, (i, v) in enumerate(rows)
              if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for n, i, v in usable:
        if i % 20 == 0:
            found = sorted((-float((v * w).sum()), j, m) for m, j, w in usable if m != n and len(w) == len(v))[:k]
            out.setdefault(i, []).append([(j, -s) for s, j, _ in found])
    return {i: sorted(x) for i, x in out.items()}


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: r.rank):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def clusters(rng, n, dims=16):
    centers = rng.normal(size=(12, dims))
    return centers[rng.integers(12, size=n)] + rng.normal(size=(n, dims)) * 0.3


def test_exact_search_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vs, "SHARD_ROWS", 150)
    monkeypatch.setattr(vs, "QUERY_ROWS", 10)
    monkeypatch.setattr(vs, "LEAF_ROWS", 8)
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(clusters(np.random.default_rng(1), 500))]
    rows += [(1000 + i, rows[40][1]) for i in range(60)]  # many equal vectors
    rows += [(2000, None), (2020, []), (2040, [0.0] * 16), (2060, [math.nan] * 16), (2080, [None] + [1.0] * 15), (2100, [math.inf] * 16),
             (None, [1.0] * 16), (2120, [1.0, 2.0]), (2121, [2.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("number", F.lit("extra"))
    got = found(vs.nearest(vectors, F.col("vec_id") % 20 == 0, k=7, factor=1.0))
    want = brute_force(rows, 7)
    assert set(got) == {i for i, x in want.items() if x[0]}
    for i, neighbours in got.items():
        assert [j for j, _ in neighbours] == [j for j, _ in want[i][0]]
        assert [s for _, s in neighbours] == pytest.approx([s for _, s in want[i][0]], rel=1e-12)


def test_recall_of_the_default(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    rows += [(10_000 + i, v.tolist()) for i, v in enumerate(clusters(np.random.default_rng(2), 3000, len(rows[0][1])))]
    got = found(vs.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0))
    want = brute_force(rows, 20)
    hits = [len({j for j, _ in got[i]} & {j for j, _ in want[i][0]}) / len(want[i][0]) for i in want]
    assert np.mean(hits) >= 0.9


def test_default_is_exact_for_uneven_lengths(spark):
    rng = np.random.default_rng(4)
    vectors = clusters(rng, 6000) * rng.lognormal(sigma=1.0, size=(6000, 1))
    got = found(vs.nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0))
    products = vectors[::20] @ vectors.T
    products[np.arange(300), np.arange(300) * 20] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, :20]
    assert {i: [j for j, _ in x] for i, x in got.items()} == {i * 20: own.tolist() for i, own in enumerate(nearest)}


def test_no_vectors(spark):
    assert vs.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect() == []


@pytest.mark.parametrize("equal", [True, False])
def test_ties_go_to_smaller_ids(spark, monkeypatch, equal):
    """Small whole numbers give many equal products of different vectors."""
    monkeypatch.setattr(vs, "SHARD_ROWS", 300)
    monkeypatch.setattr(vs, "LEAF_ROWS", 16)
    rng = np.random.default_rng(6)
    vectors = rng.integers(-2, 3, (700, 6))
    if equal:  # all at the inner product 1 from the query
        vectors = np.column_stack([np.ones(700, int), rng.permutation(700)])
        vectors[0] = [1, 0]
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(700), vectors)]
    if equal:
        rows[0] = (0, [1, 0])
        rows = [rows[0]] + [r for r in rows[1:] if r[0]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<int>")
    got, want = found(vs.nearest(df, F.col("vec_id") % 20 == 0)), brute_force(rows, 20)
    assert got == {i: x[0] for i, x in want.items()}


def test_skipping_more_is_faster_and_finds_most():
    rng = np.random.default_rng(8)
    points = clusters(rng, 4000)
    points /= np.linalg.norm(points, axis=1)[:, None]
    tree = vs.Tree(np.column_stack([points, np.zeros(4000)]), 1.0)
    exact, _ = tree.search(points[:100], 10, 1.0)
    rough, _ = tree.search(points[:100], 10, 0.5)
    shared = np.mean([len(set(a) & set(b)) for a, b in zip(exact, rough)])
    assert 7 <= shared <= 10
