"""Mixed sources have their target weights, within their budgets, and lose no document."""

import math
from collections import Counter

import pytest

from tidemark.llm import mixing


def documents(spark, sizes):
    rows = [(i, "w " * (3 + i % 4), source) for source, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def entropy_of(words, exponent):
    weights = [w ** exponent for w in words]
    return -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights)


def test_exponent_meets_its_target(spark):
    words = [5000, 700, 90, 20]
    sizes = spark.createDataFrame([(str(w), 1, w) for w in words], "source string, docs long, words long")
    a = mixing.find_exponent(sizes, entropy=0.8)
    assert entropy_of(words, a) == pytest.approx(0.8 * math.log(4), abs=1e-5)
    a = mixing.find_exponent(sizes, repeats=3)
    assert (20 / 5000) ** (a - 1) == pytest.approx(3, rel=1e-5)
    assert mixing.find_exponent(sizes, repeats=1000) == 0.0
    assert mixing.find_exponent(sizes, entropy=1.0) == pytest.approx(0, abs=1e-5)
    assert mixing.find_exponent(sizes, entropy=0.0) == 1.0
    with pytest.raises(ValueError):
        mixing.find_exponent(sizes)


def test_every_document_is_read_and_small_sources_repeat(spark):
    docs = documents(spark, {"big": 900, "small": 90, None: 9})
    got = mixing.mix_sources(docs, repeats=2).collect()
    reads = Counter((r.source, r.doc_id) for r in got)
    assert len(reads) == 999
    assert all(n == 1 for (s, _), n in reads.items() if s == "big")
    assert all(n == 2 for (s, _), n in reads.items() if s is None)
    total = Counter()
    for r in got:
        total[r.source] += len(r.text.split())
    size = sum(total.values())
    for r in got:
        assert total[r.source] / size == pytest.approx(r.mix.weight, abs=8 / size)


def test_budget_ends_the_last_pass(spark):
    docs = documents(spark, {"a": 400, "b": 100})
    words = {"a": 400 * 4.5, "b": 100 * 4.5}
    for budget in (100, 1000, 5000):
        got = mixing.mix_sources(docs, entropy=0.9, budget=budget, seed=3).collect()
        for source in words:
            own = [r for r in got if r.source == source]
            drawn = sum(len(r.text.split()) for r in own)
            assert budget * own[0].mix.weight - 1 <= drawn <= budget * own[0].mix.weight + 7
            reads = Counter(r.doc_id for r in own)
            assert max(reads.values()) - min(reads.values(), default=0) <= 1
            assert len(own) == len({(r.doc_id, r.mix["pass"]) for r in own})


def test_odd_rows(spark):
    rows = [(1, None, "a", "x"), (1, None, "a", "x"), (None, "", None, None), (2, "w " * 5000, "b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix string")
    got = mixing.mix_sources(docs, entropy=0.0)
    assert got.columns == ["doc_id", "text", "source", "mix"]
    assert Counter(r.doc_id for r in got.collect()) == Counter([1, 1, None, 2])
    assert mixing.mix_sources(docs.limit(0), repeats=2).collect() == []
