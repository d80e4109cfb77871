"""Codes equal those found by measuring every distance in every round."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import queries, vector_codes


def plain(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks without any shortcut."""
    width = len(vectors[0]) // parts
    x = np.array(vectors, np.int64).reshape(len(vectors), parts, width)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squares = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    own = x[codes[:, p] == e, p]
                    if len(own):
                        books[p, e] = [int(s) // len(own) for s in own.sum(axis=0)]
    return codes, squares.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("size", [3, 100])
def test_equals_measuring_everything(spark, size):
    """Entries up to 3 give many ties."""
    rng = np.random.default_rng(size)
    vectors = rng.integers(-size, size + 1, (700, 16))
    vectors[100:300] = vectors[0]
    odd = [None, [], [1] * 15 + [None], [1, 2]]
    rows = [(i, v, "old") for i, v in enumerate(vectors.tolist() + odd)]
    out, books = vector_codes.encode(spark.createDataFrame(rows, "id int, v array<int>, code string").repartition(5), "v", "id")
    assert out.columns == ["id", "v", "code", "error"]
    codes, errors, expected = plain(vectors.tolist())
    assert (books == expected).all()
    assert {r.id: (r.code, r.error) for r in out.collect()} == {i: (c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist()))}


def test_bounds_save_work_and_stay_true():
    rng = np.random.default_rng(1)
    centres = rng.integers(-4000, 4000, (16, 4))
    x = centres[rng.integers(0, 16, 5000)] + rng.integers(-300, 300, (5000, 4))
    part, books = np.zeros(5000, int), centres[None].astype(np.int64)
    near, bounds, _, _ = vector_codes.nearest_entries(x, part, None, None, books, None, 4)
    for kept in (4, 2):
        better = books + rng.integers(-20, 20, books.shape)
        moved = np.sqrt(((better - books) ** 2).sum(axis=2))
        books = better
        near, bounds, squares, needed = vector_codes.nearest_entries(x, part, near, vector_codes._below(bounds).astype(float), books, moved, kept)
        true = ((x[:, None] - books[0]) ** 2).sum(axis=2)
        assert (near[:, 0] == true.argmin(axis=1)).all() and (squares == true.min(axis=1)).all()
        assert (needed == 0).mean() > 0.8
        distances = np.sqrt(np.take_along_axis(true, near[:, 1:], 1))
        assert (bounds[:, :-1] <= distances + 1e-6).all()
        others = np.ones_like(true, bool)
        np.put_along_axis(others, near, False, 1)
        assert (bounds[:, -1] <= np.sqrt(np.where(others, true, 1 << 40).min(axis=1)) + 1e-6).all()


def test_few_vectors_and_uneven_parts(spark):
    df = spark.createDataFrame([(None, [5, 5, 5]), (2, [1, 1, 1]), (2, [0, 0, 9])], "id int, v array<int>")
    out, books = vector_codes.encode(df.coalesce(1), "v", "id", parts=2)
    assert books.tolist() == [[[1, 1], [0, 0], [5, 5]], [[1, 0], [9, 0], [5, 0]]]
    assert sorted((r.v, r.code, r.error) for r in out.collect()) == [([0, 0, 9], [1, 1], 0), ([1, 1, 1], [0, 0], 0), ([5, 5, 5], [2, 2], 0)]
    out, _ = vector_codes.encode(df.limit(1), "v", "id")
    assert [r.error for r in out.collect()] == [0]
    out, books = vector_codes.encode(df.limit(0), "v", "id")
    assert out.collect() == [] and books.size == 0


def test_query_of_all_embeddings(spark, data_root):
    for folder in ("sf0.001", "odd"):
        kept = {r.vec_id: r for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect() if r.embedding and None not in r.embedding and all(map(math.isfinite, r.embedding))}
        ids = sorted(kept)
        codes, errors, books = plain([[math.floor(4096 * x) for x in kept[i].embedding] for i in ids])
        labels = Counter()
        for i, e in zip(ids, errors.tolist()):
            labels[kept[i].label] += e
        digest = hashlib.sha256(",".join(str(x) for part in books.tolist() for entry in part for x in entry).encode()).hexdigest()
        expected = {(i, "".join(f"{c:02x}" for c in code), e, labels[kept[i].label], digest) for i, code, e in zip(ids, codes.tolist(), errors.tolist())}
        rows = queries.compress_embeddings(spark, f"{data_root}/{folder}").collect()
        assert len(rows) == len(ids) and {tuple(r) for r in rows} == expected
