"""Groups of near-duplicates equal those of comparing every pair of documents."""

import random
import re
from collections import Counter

import pytest

from tidemark.llm import ngram_join


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def all_pairs(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, rows):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    return Counter((d, len(s), least.get(g) if s else d) for (d, _), s, g in zip(rows, sets, group))


def family(rng, size, length, edits):
    """Copies of one text with up to ``edits`` words changed, each copy made from an earlier one."""
    words = [f"w{rng.randrange(900)}" for _ in range(length)]
    out = [words]
    for _ in range(size - 1):
        copy = list(rng.choice(out))
        for _ in range(rng.randrange(edits + 1)):
            copy[rng.randrange(length)] = f"e{rng.randrange(900)}"
        out.append(copy)
    return [" ".join(w) for w in out]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = [t for size, length, edits in ((40, 120, 3), (25, 60, 2), (20, 400, 9), (10, 9, 1)) for t in family(rng, size, length, edits)]
    line = " ".join(f"c{i}" for i in range(30))
    texts += [f"{line} {t}" for t in family(rng, 20, 12, 4)]  # mostly a passage they share
    texts += [None, "", " \n", "one", "One", "one two three four", "one two three four five", "a b a b a b a b a b a b", texts[0], texts[0].upper()]
    rng.shuffle(texts)
    rows = [(None if i % 17 == 0 else i - i % 3 if i % 10 == 0 else i, t) for i, t in enumerate(texts)]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == all_pairs(rows)
    assert sorted(r.number for r in got) == list(range(len(rows)))
    firsts = Counter(r.component_id for r in got if r.first and r.n_shingles and r.component_id is not None)
    assert set(firsts) >= {r.component_id for r in got if r.n_shingles and r.component_id is not None}


def test_no_documents(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_texts_of_a_template_do_not_meet(spark, monkeypatch):
    form = " ".join(f"t{i}" for i in range(89))
    texts = [" ".join([form, *(f"own{k}x{i}" for i in range(15))]) for k in range(100)]  # similarity 0.74
    candidates = []
    find = ngram_join._open_pairs
    monkeypatch.setattr(ngram_join, "POSSIBLE", "true")  # count what is joined, not what passes the filter
    monkeypatch.setattr(ngram_join, "_open_pairs", lambda spots: candidates.append(find(spots).count()) or find(spots))
    got = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in got)
    assert candidates == [0]
