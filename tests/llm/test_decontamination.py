"""Leaked benchmark items are found wherever they stand, and nothing else is."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import decontamination as dc


def passage(rng, n, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def brute_force(index, text):
    """Every window of every item's size, compared exactly."""
    from tidemark.llm import words

    (_, data, offsets), = words.text_slices(pa.record_batch({"text": pa.array([text])}))
    shingles, _ = words.hash_shingles(words.hash_words(data, offsets, words.ALPHANUMERIC))
    found = set()
    for i, item in enumerate(index.sets):
        n = next(size for size, c in index.sizes.items() if i in c.items)
        for start in range(max(1, len(shingles) - n + 1)):
            if dc._similarity(set(shingles[start:start + n].tolist()), item, index.weights) >= dc.SIMILARITY:
                found.add(index.ids[i])
    return found


def test_found_as_by_brute_force():
    rng = random.Random(3)
    items = [passage(rng, rng.randrange(15, 60)) for _ in range(60)]
    items[7][:12] = items[8][:12]  # items that share a passage
    shingles = dc.item_shingles(list(range(60)), [" ".join(i) for i in items])
    index = dc.build_index(shingles, dc.shingle_weights([shingles]))
    texts, planted = [], []
    for k in range(80):
        doc, item = passage(rng, rng.randrange(0, 300)), list(items[k % 60])
        if k % 4 == 1:
            item[rng.choice([0, -1])] = "other"  # one word changed at an end
        if k % 4 == 2:
            item = [w.upper() + "," for w in item]
        if k % 4 == 3:
            item = item[:len(item) // 2]  # only half of it: no leak
        at = rng.randrange(len(doc) + 1)
        texts.append(" ".join(doc[:at] + item + doc[at:]))
        planted.append(k % 60 if k % 4 != 3 else None)
    got = dc.find_leaks(pa.array(texts), index).to_pylist()
    for text, leaks, item in zip(texts, got, planted):
        assert {x["item_id"] for x in leaks} == brute_force(index, text) == ({item} if item is not None else set())


def test_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    orders = [np.argsort(b, kind="stable") for b in dc._blocks(prints)]
    size = dc.SizeClass(np.arange(400), prints, [(b[o], o) for b, o in zip(dc._blocks(prints), orders)])
    asked = prints[:100].copy()
    for i in range(100):
        for bit in rng.choice(64, i % 25, replace=False):
            asked[i] ^= np.uint64(1) << np.uint64(bit)
    got = set(zip(*(x.tolist() for x in dc.within_radius(asked, size))))
    assert got == {(i, j) for i in range(100) for j in range(400) if int(asked[i] ^ prints[j]).bit_count() <= dc.RADIUS}


def test_similar_windows_are_within_the_radius():
    rng = np.random.default_rng(2)
    far = 0
    for _ in range(3000):
        shingles = rng.integers(0, 1 << 63, 50, dtype=np.uint64)  # two runs of 45 that share 40: a similarity of 0.8
        votes = dc._running_votes(shingles, np.full(50, dc.HEAVIEST, np.int32))
        one, other = dc._fingerprints(votes, np.array([0, 5]), np.array([45, 50]))
        far += int(one ^ other).bit_count() > dc.RADIUS
    assert far <= 3


@pytest.mark.parametrize("per_index", [20_000, 2])
def test_odd_rows(spark, monkeypatch, per_index):
    monkeypatch.setattr(dc, "ITEMS_PER_INDEX", per_index)
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "too short"), (None, item + " lambda mu nu xi")],
                                      "item_id long, text string")
    docs = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (None, "too short"), (5, "calm " * 200_000 + item)],
                                 "doc_id long, text string")
    got = {(r.doc_id, tuple(sorted(x.item_id or 0 for x in r.found))) for r in docs.select("doc_id", dc.leaks(F.col("text"), benchmark).alias("found")).collect()}
    assert got == {(1, (1,)), (2, ()), (3, ()), (None, ()), (5, (1,))}
    assert docs.select(dc.leaks(F.col("text"), benchmark.limit(0)).alias("found")).where("size(found) > 0").collect() == []


def test_same_matches_however_the_benchmark_is_split(spark, monkeypatch):
    rng = random.Random(9)
    shared = passage(rng, 12)
    items = [shared + passage(rng, 30) if i % 2 else passage(rng, 40) for i in range(40)]
    texts = []
    for k in range(120):  # up to eleven words cut off at an end: matches around the required similarity
        item = items[k % 40]
        cut = rng.randrange(12)
        texts.append(" ".join(passage(rng, 20) + (item[cut:] if k % 3 else item[:len(item) - cut]) + passage(rng, 20)))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def matches():
        found = docs.select("doc_id", F.explode(dc.leaks(F.col("text"), benchmark)).alias("leak")).collect()
        return sorted((r.doc_id, *r.leak) for r in found)

    whole = matches()
    monkeypatch.setattr(dc, "ITEMS_PER_INDEX", 9)
    assert 20 < len(whole) < 120 and matches() == whole
