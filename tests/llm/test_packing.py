"""Packing keeps every token, fills sequences without gaps and needs few of them."""

import bisect
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing, queries


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit_decreasing(lengths, capacity):
    rooms, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        if at == len(rooms):
            opened += 1
            bisect.insort(rooms, capacity - length)
        else:
            bisect.insort(rooms, rooms.pop(at) - length)
    return opened


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence].append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("draw", [
    lambda rng: np.clip(rng.lognormal(6.3, 0.9, 3000), 1, 4096), lambda rng: rng.integers(900, 4097, 3000), lambda rng: rng.integers(1000, 2000, 3000),
    lambda rng: np.r_[np.full(3000, 1500), rng.integers(1, 4097, 2000)], lambda rng: rng.integers(1, 9, 3000), lambda rng: np.full(1, 4096)])
def test_no_more_sequences_than_best_fit_decreasing(draw):
    lengths = draw(np.random.default_rng(5)).astype(int)
    counts = dict(zip(*(a.tolist() for a in np.unique(lengths, return_counts=True))))
    found = packing.plan(counts, 4096)
    assert not any(found.left.values()) and found.taken == counts
    assert -(-lengths.sum() // 4096) <= found.sequences <= best_fit_decreasing(lengths.tolist(), 4096)


def test_configurations_beat_best_fit():
    """Three of one third each fill a sequence; best fit starts with pairs of the longest instead."""
    counts = {1360: 600, 1366: 600, 1370: 600, 2040: 300, 2050: 300}
    lengths = [length for length, n in counts.items() for _ in range(n)]
    assert packing.plan(counts, 4096).sequences == 900 < best_fit_decreasing(lengths, 4096)


def test_words_are_tokenised_as_in_the_whole_text(vocabulary):
    encode = packing.encoder(open(vocabulary, encoding="utf-8").read()).encode
    whole = Tokenizer.from_file(vocabulary)
    texts = ["", " ", "Don't stop. 'Tis the season's end...", "a'. b'.' c!'s 12.5% (x) <|endoftext|>. <|endoftext|>", "́x é. ΣΑΣ.  a b\x1cc\x0bd\r\ne",
             "中文。 \U0001f600!! 3.̸", "x" * 5000 + "." * 3000, "tab\tand\n\nlines ,, ;"]
    for text in texts * 2:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_pieces_of_documents(spark, vocabulary):
    texts = [None, "", "one two three", "one two three", " ".join(["word"] * 40), " ".join(["word"] * 15), *[" ".join(["a"] * (i % 23)) for i in range(200)]]
    docs = spark.createDataFrame([(i % 150 or None, t, "old", i) for i, t in enumerate(texts)], "doc_id long, text string, length string, `odd.name` int").repartition(3)
    packed = packing.pack_documents(docs, vocabulary, capacity=16)
    assert packed.columns == ["doc_id", "odd.name", *packing.ADDED]
    rows = packed.collect()
    whole = Tokenizer.from_file(vocabulary)
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r["odd.name"]][r.piece] = r
        assert r.length * 4 == len(r.tokens) and r.checksum == zlib.crc32(r.tokens)
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts):
        own = [pieces[i][k] for k in range(len(pieces[i]))]
        assert b"".join(r.tokens for r in own) == np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert [r.start for r in own] == [16 * k for k in range(len(own))] and all(r.length == 16 for r in own[:-1])
    n = check_places(rows, 16)
    assert n <= best_fit_decreasing([r.length for r in rows], 16)
    joined = {r.sequence: r for r in packing.join_sequences(packed).collect()}
    assert len(joined) == n
    for r in rows:
        assert joined[r.sequence].tokens[4 * r.offset:4 * (r.offset + r.length)] == r.tokens
    assert packing.pack_documents(docs.limit(0), vocabulary).collect() == []


def test_query_of_all_documents(spark, sf0001, vocabulary):
    rows = queries.pack_documents(spark, sf0001).collect()
    whole = Tokenizer.from_file(vocabulary)
    found = {(r.doc_id, r.piece): r for r in rows}
    n = 0
    for doc in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        ids = [*whole.encode(doc.text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            r = found[doc.doc_id, piece]
            assert (r.start, r.length, r.ids_crc32) == (start, len(ids[start:start + 4096]), zlib.crc32(np.array(ids[start:start + 4096], "<u4").tobytes()))
            n += 1
    assert n == len(rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert all(offset == sum(length for at, length in places if at < offset) for places in sequences.values() for offset, _ in places)
    assert max(sum(length for _, length in places) for places in sequences.values()) <= 4096
    assert len(sequences) == -(-sum(r.length for r in rows) // 4096)
