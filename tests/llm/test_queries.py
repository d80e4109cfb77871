"""Columns of the corpus queries against values computed here from the same tables."""

import hashlib
import re
import zlib

import pytest

from tidemark.llm import queries


@pytest.fixture(scope="module")
def texts(spark, data_root):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_shards(spark, odd, texts):
    rows = queries.shard_documents(spark, odd).collect()
    assert {r.doc_id: (r.size, r.text_crc32, r.law, r.grown_shard) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows", None) for i, t in texts.items()}
    assert len(rows) == len(texts)
    places = sorted((r.shard, r.slot) for r in rows)
    sizes = [sum(s == shard for s, _ in places) for shard in range(8)]
    assert places == [(shard, slot) for shard in range(8) for slot in range(sizes[shard])] and max(sizes) - min(sizes) <= 1


def test_secrets(spark, odd, texts):
    kinds = [("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 12),
             ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18), ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 16)]
    rows = queries.find_secrets(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = [(m.start(), i, m.end()) for i, (_, pattern, long) in enumerate(kinds) for m in pattern.finditer(texts[r.doc_id] or "") if long(m)]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == i for _, k, _ in found) for i in range(3)]
        listed = [f"{kinds[k][0]}:{start}:{end}" for start, k, end in sorted(found)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) or not listed


def test_near_duplicates(spark, odd, texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}

    def find(i):
        while least[i] != i:
            i = least[i]
        return i

    holding = {}
    for i, own in sets.items():
        for shingle in own:
            holding.setdefault(shingle, []).append(i)
    for i, own in sets.items():
        for j in {j for shingle in own for j in holding[shingle] if j < i}:
            if 100 * len(own & sets[j]) >= 80 * len(own | sets[j]):
                a, b = sorted((find(i), find(j)))
                least[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.group_near_duplicates(spark, odd).collect()}
    assert got == {i: (len(own), find(i)) for i, own in sets.items()}


def test_toxicity(spark, odd, texts):
    rows = queries.score_toxicity(spark, odd).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts} and len(rows) == len(texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_licences(spark, odd, texts):
    phrases = {("under", "the", "mit", "license"): "mit", ("apache", "license", "version", "2"): "apache-2", ("cc", "by", "nc"): "cc-by-nc"}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for r in queries.scan_licenses(spark, odd).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").translate(lower))
        found = sorted((at, label) for phrase, label in phrases.items() for at in range(len(words)) if tuple(words[at:at + len(phrase)]) == phrase)
        labels = {label for _, label in found}
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(found), ",".join(sorted(labels)))
        assert (r.first_word, r.last_word) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1
