"""Whitened vectors equal those of a plain computation in memory."""

import math

import numpy as np

from tidemark.llm import queries, whitening


def plain(vectors):
    distinct = np.unique(np.array(vectors, float), axis=0)
    mean = distinct.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    return mean, values[::-1], axes[:, ::-1].T


def same_up_to_sign(a, b):
    return np.allclose(a, b, atol=1e-8) or np.allclose(a, -b, atol=1e-8)


def test_equals_a_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", 64)  # many blocks, so that several tasks add up
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 5)) * [5, 3, 2, 1, 0.1] + 1e6).tolist()
    vectors += [vectors[0]] * 100
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [1.0, math.inf, 1.0, 1.0, 1.0], [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, "old", 1) for i, v in enumerate(vectors + odd)], "id int, embedding array<double>, whitened string, number int")
    out, model = whitening.whiten(df.repartition(7), components=3)
    assert out.columns == ["id", "embedding", "number", "whitened"]
    got = {r.id: r.whitened for r in out.collect()}
    assert sorted(got) == list(range(400))
    mean, values, axes = plain(vectors)
    assert model.count == 300 and np.allclose(model.sums / 300, mean) and model.error < 1e-9
    assert np.allclose(model.variances, values[:3], rtol=1e-6) and math.isclose(model.total, values.sum(), rel_tol=1e-6)
    found = np.array([got[i] for i in range(400)])
    for k in range(3):
        assert same_up_to_sign(found[:, k] / 1e3, (np.array(vectors) - mean) @ axes[k] / math.sqrt(values[k]) / 1e3)


def test_too_few_directions(spark):
    schema = "embedding array<float>"
    line = spark.createDataFrame([([float(i), 2.0 * i, 0.0],) for i in range(9)], schema)
    out, model = whitening.whiten(line)
    assert len(model.variances) == 1 and all(len(r.whitened) == 1 for r in out.collect())
    out, model = whitening.whiten(line.limit(1))
    assert model.count == 1 and [r.whitened for r in out.collect()] == [[]]
    out, model = whitening.whiten(line.limit(0))
    assert model.count == 0 and out.collect() == []


def test_query_of_all_embeddings(spark, data_root):
    for folder in ("sf0.001", "odd"):
        vectors = {r.vec_id: [math.floor(256 * x) for x in r.embedding]
                   for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect() if r.embedding and None not in r.embedding and all(map(math.isfinite, r.embedding))}
        mean, values, axes = plain(list(vectors.values()))
        distinct = set(map(tuple, vectors.values()))
        sums = [sum(x) for x in zip(*distinct)]
        rows = queries.whiten_embeddings(spark, f"{data_root}/{folder}").collect()
        assert sorted((r.vec_id, r.component) for r in rows) == [(i, k) for i in sorted(vectors) for k in range(1, 5)]
        for k in range(4):
            own = {r.vec_id: r for r in rows if r.component == k + 1}
            ids = sorted(own)
            assert same_up_to_sign(np.array([own[i].whitened for i in ids]), np.array([(np.array(vectors[i]) - mean) @ axes[k] / math.sqrt(values[k]) for i in ids]))
            for i in ids:
                assert own[i].n == len(distinct) and own[i].deviation == sum((len(distinct) * x - s) ** 2 for x, s in zip(vectors[i], sums))
                assert math.isclose(own[i].explained, values[k] / values.sum(), rel_tol=1e-6) and 0 <= own[i].identity_error < 1e-9
