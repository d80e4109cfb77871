"""Hashed words and word shingles of whole Arrow text columns.

A batch of texts is one run of UTF-8 bytes.  Words are found and hashed for all
of its texts at once with array operations, so the cost per byte is small and
no text is ever cut short: long inputs are processed in pieces that end
between words.

A word's hash is the polynomial sum of its bytes' random values, mixed to 64
bits.  Two different words or shingles share a hash with probability about
2**-64, in every Python process alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _byte_values(separators) -> np.ndarray:
    """A random odd number per byte, 0 for separators; A-Z count as a-z."""
    values = np.random.Generator(np.random.PCG64(20240301)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


#: Words separated by ASCII white space only.
SPACED = _byte_values([0x20, *range(0x09, 0x0E)])
#: Words of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _byte_values(b for b in range(0x80) if not chr(b).isalnum())
#: Words of ASCII letters and of all characters beyond ASCII.
ALPHABETIC = _byte_values(b for b in range(0x80) if not chr(b).isalpha())


class Words(NamedTuple):
    """The words of a slice of texts, in order."""

    hashes: np.ndarray  # uint64
    starts: np.ndarray  # byte position in the slice
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]
    prefixes: dict[int, np.ndarray]  # hash of the first k bytes (of the whole word, if shorter), by k


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _tables or len(_tables["up"]) < n:
        _tables["up"] = _powers(_BASE, n)
        _tables["down"] = _powers(pow(_BASE, -1, 1 << 64), n)
    return _tables["up"], _tables["down"]


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` of text.

    Yields the rows, their UTF-8 bytes, and each text's offset in them (one more
    offset than rows).  A NULL text has no bytes.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield batch.slice(row, end - row), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _cut(values: np.ndarray, data: np.ndarray, position: int) -> int:
    """The end of a piece that begins at ``position``, between two words if possible."""
    end = position + SLICE_BYTES
    if end >= len(data):
        return len(data)
    gaps = np.flatnonzero(values[data[position:end]] == 0)
    if len(gaps):
        return position + int(gaps[-1]) + 1
    while end < len(data):  # one word longer than a piece
        gaps = np.flatnonzero(values[data[end:end + SLICE_BYTES]] == 0)
        if len(gaps):
            return end + int(gaps[0]) + 1
        end += SLICE_BYTES
    return len(data)


def hash_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = SPACED, prefixes: tuple[int, ...] = ()) -> Words:
    """Find and hash the words of a slice of texts.

    ``values`` says which bytes belong to words (``SPACED``, ``ALPHANUMERIC`` or
    ``ALPHABETIC``); ``prefixes`` asks for hashes of the first k bytes as well.
    """
    hashes, starts, heads = [], [], {k: [] for k in prefixes}
    position = 0
    while position < len(data):
        end = _cut(values, data, position)
        v = values[data[position:end]]
        inside = v != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        own = offsets[(offsets > position) & (offsets < end)] - position  # a text's end ends a word
        first[own] = inside[own]
        last[own - 1] = inside[own - 1]
        begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _power_tables(end - position)
        sums = np.zeros(end - position + 1, np.uint64)
        np.cumsum(v * up[:len(v)], dtype=np.uint64, out=sums[1:])
        hashes.append(mix((sums[stop] - sums[begin]) * down[begin]))
        for k in prefixes:
            heads[k].append(mix((sums[np.minimum(begin + k, stop)] - sums[begin]) * down[begin]))
        starts.append(begin + position)
        position = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    starts = join(starts, np.int64)
    return Words(join(hashes, np.uint64), starts, np.searchsorted(starts, offsets), {k: join(v, np.uint64) for k, v in heads.items()})


def hash_shingles(words: Words, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within each text, and the bounds of each text's runs.

    A text of one to ``k - 1`` words has one shingle, its whole word sequence; a
    text without words has none.
    """
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    salts = mix(np.arange(1, k + 1, dtype=np.uint64))
    n = max(len(h) - k + 1, 0)
    runs = np.zeros(len(h), np.uint64)
    for j in range(k):
        runs[:n] += mix(h[j:j + n] ^ salts[j])
    shorter = (counts > 0) & (counts < k)
    for count in np.unique(counts[shorter]):
        at = bounds[:-1][counts == count]
        runs[at] = sum(mix(h[at + j] ^ salts[j]) for j in range(count)) + np.uint64(count)
    keep = np.ones(len(h), bool)
    own = np.where(shorter, 1, np.maximum(counts - k + 1, 0))
    spare = counts - own  # the last runs of a text reach into the next one
    ends = np.repeat(bounds[1:] - spare, spare) + np.arange(spare.sum()) - np.repeat(np.cumsum(spare) - spare, spare)
    keep[ends] = False
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(own)])
