"""Segments equal a brute-force search; the learnt scores tell toxic texts that training never saw."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import toxicity

RUDE = ["blarg", "snotface", "grubworm", "muckling"]  # made up for the test


def brute_force_segments(scores):
    """Take the best segment, then search left and right of it (the definition)."""
    def within(a, b):
        best = None
        for i in range(a, b):
            total = 0.0
            for j in range(i, b):
                total += scores[j]
                if total > 0 and (best is None or total > best[2] + 1e-9):
                    best = (i, j, total)
        if best is None:
            return []
        return within(a, best[0]) + [best] + within(best[1] + 1, b)

    return within(0, len(scores))


@pytest.mark.parametrize("seed", range(30))
def test_maximal_segments(seed):
    rng = random.Random(seed)
    other = -0.37
    scores = [rng.choice([0.53, 1.11, 2.9]) if rng.random() < 0.3 else other for _ in range(40)]
    at = [i for i, s in enumerate(scores) if s > 0]
    got = toxicity.maximal_segments(at, [scores[i] for i in at], other)
    assert [s[:2] for s in got] == [s[:2] for s in brute_force_segments(scores)]
    assert np.allclose([s[2] for s in got], [s[2] for s in brute_force_segments(scores)])


def corpus(spark, n=300):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(400)]
    rows = []
    for i in range(n):
        text = [rng.choice(vocabulary) for _ in range(80)]
        toxic = i % 6 == 0
        if toxic:
            for _ in range(4):
                text[rng.randrange(20, 50)] = rng.choice(RUDE) + rng.choice(["", "s", "!"])
        rows.append((i, " ".join(text).capitalize(), int(toxic)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = corpus(spark)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:200]] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    odd = [(1000, None), (1001, ""), (1002, "blarg"), (None, "é ß 好"), (1003, " ".join(["calm"] * 50_000 + RUDE * 3))]
    scored = docs.union(spark.createDataFrame(odd, docs.schema)).select("doc_id", "text", toxicity.toxicity(F.col("text"), model).alias("t"))
    got = {r.doc_id: r for r in scored.collect()}
    for i, _, toxic in rows[200:]:
        assert (got[i].t.score >= toxicity.TOXIC) == bool(toxic)
    assert all(got[i].t.score < toxicity.TOXIC and got[i].t.passages == [] for i in (1000, 1001, None))
    assert got[1003].t.score >= toxicity.TOXIC
    for i, text, toxic in rows[200:]:
        if toxic:
            for p in got[i].t.passages:
                assert any(w in got[i].text[p.start:p.end].lower() for w in RUDE)


def test_terms_of_a_few_toxic_documents(spark):
    name = lambda i: "".join(chr(97 + i // 26**k % 26) for k in range(3))
    docs = [(i, f"calm day {name(i)}" + (" vexling" if i < 4 else "")) for i in range(2000)]  # made up for the test
    labels = [(i, int(i < 100)) for i in range(2000)]
    model = toxicity.train(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = [s["score"].as_py() for s in toxicity.score_texts(pa.array(["a calm day with a vexling in it", "a calm day without"]), model)]
    assert scores[0] >= toxicity.TOXIC > scores[1]


@pytest.mark.parametrize("clean", [150, 10, 0])
def test_no_evidence_is_clean_whatever_the_labels(spark, clean):
    rows = [r for r in corpus(spark, 900) if r[2]] + [r for r in corpus(spark) if not r[2]][:clean]
    model = toxicity.train(spark.createDataFrame([(i, r[1]) for i, r in enumerate(rows)], "doc_id long, text string"),
                           spark.createDataFrame([(i, r[2]) for i, r in enumerate(rows)], "doc_id long, toxic int"))
    scores = [s["score"].as_py() for s in toxicity.score_texts(pa.array([None, "", "calm", "a calm day", "calm " * 20, " ".join(RUDE)]), model)]
    assert max(scores[:5]) < toxicity.TOXIC
    assert clean < 150 or scores[5] >= toxicity.TOXIC


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "blarg blarg")], "doc_id long, text string")
    for labels in ([], [(1, 0)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.score_texts(pa.array(["blarg"]), model)[0]["score"].as_py() < toxicity.TOXIC
