"""Words and shingles found in bulk equal those of a regular expression over each text."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import words

TEXTS = ["One two  three\tFOUR five six", "", None, "a", "a b c d", "A B C D e", "x" * 50, "é È ß tail", " \n ", "no-end", "next",
         "one two three four five six", "a b c d"]


def slices(texts):
    return words.text_slices(pa.record_batch({"text": pa.array(texts, pa.string())}))


def expected_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


@pytest.mark.parametrize("piece", [4 << 20, 7])
def test_words_and_shingles_match_a_plain_scan(monkeypatch, piece):
    monkeypatch.setattr(words, "SLICE_BYTES", piece)
    seen_words, seen_shingles, rows = {}, {}, 0
    for _, data, offsets in slices(TEXTS):
        found = words.hash_words(data, offsets)
        shingles, bounds = words.hash_shingles(found)
        for i in range(len(offsets) - 1):
            plain = expected_words(TEXTS[rows])
            hashes = found.hashes[found.bounds[i]:found.bounds[i + 1]].tolist()
            assert len(hashes) == len(plain)
            for word, value in zip(plain, hashes):
                assert seen_words.setdefault(word, value) == value
            runs = [tuple(plain[j:j + 5]) for j in range(max(len(plain) - 4, min(len(plain), 1)))]
            own = shingles[bounds[i]:bounds[i + 1]].tolist()
            assert len(own) == len(runs)
            for run, value in zip(runs, own):
                assert seen_shingles.setdefault(run, value) == value
            rows += 1
    assert rows == len(TEXTS)
    assert len(set(seen_words.values())) == len(seen_words)
    assert len(set(seen_shingles.values())) == len(seen_shingles)


def test_prefix_hashes_tell_word_beginnings():
    (_, data, offsets), = slices(["walking walked wall"])
    found = words.hash_words(data, offsets, words.ALPHABETIC, (4,))
    first, second, third = found.prefixes[4].tolist()
    assert first == second != third
    assert np.unique(found.hashes).size == 3
