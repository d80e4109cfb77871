"""Held-out documents are judged well, and sites matter as much as their number of documents allows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import quality


def documents(n=600):
    """Prose is good; shouted, repeated and decorated texts, made up for the test, are not."""
    rng = random.Random(9)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(60)]
        bad = rng.random() < (0.8 if i % 10 == 0 else 0.1)
        if bad:
            words = rng.choice([[w.upper() + "!!" for w in words], [words[0]] * 60, [w + "%%%" for w in words]])
        rows.append((i, " ".join(words) + ".", "bad" if i % 10 == 0 else f"site{i % 10}", "en" if i % 2 else None, int(not bad)))
    return rows


SCHEMA = "doc_id long, text string, source string, lang string"


def test_held_out_accuracy_and_shrinkage(spark):
    rows = documents()
    odd = [(1000, None, "lonely", "en"), (1001, "", None, None), (1002, "calm words in a row here", "lonely", "en"), (1003, "word again " * 50_000, "lonely", "fr")]
    docs = spark.createDataFrame([r[:4] for r in rows] + odd, SCHEMA)
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows[:300]] + [(None, 0), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge(docs, quality.train(docs, labels)).collect()}
    assert len(got) == len(rows) + len(odd)
    right = sum(got[r[0]].keep == bool(r[4]) for r in rows[300:])
    assert right >= 290
    assert not got[1000].keep and not got[1001].keep
    overall = np.mean([r.text_quality for r in got.values()])
    assert got[0].site_quality < 0.5 < got[1].site_quality
    assert abs(got[1002].site_quality - overall) < abs(got[0].site_quality - overall)  # three documents say less than sixty


def test_prior_is_strong_when_sites_are_alike(spark):
    alike = spark.createDataFrame([(100, 50.0), (100, 50.5), (100, 49.5)], "n long, good double")
    apart = spark.createDataFrame([(100, 95.0), (100, 50.0), (100, 5.0)], "n long, good double")
    assert quality.prior_strength(alike, 0.5) == quality.STRONGEST
    assert quality.prior_strength(apart, 0.5) == quality.WEAKEST


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_little_to_learn_and_no_documents(spark, labels):
    docs = spark.createDataFrame([(1, "some words", "a", "en")], SCHEMA)
    model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert len(quality.judge(docs, model).collect()) == 1
    assert quality.judge(docs.limit(0), model).collect() == []


def test_features_of_every_text():
    texts = pa.array(["A b b", None, "", "x", "b b"])
    found = quality.describe(texts)
    assert found.shape[0] == 5 and np.isfinite(found).all()
    assert found[:, 5].tolist() == pytest.approx([1 / 3, 0, 0, 0, 0.5])
