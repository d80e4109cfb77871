"""Benchmark items that occur inside documents.

A document is compared with each item in windows of the item's own size.  Windows
and items have SimHash fingerprints of their five-word shingles.  Fingerprints are cut
into blocks, one more than the search radius, so any two within the radius agree in a
whole block, and looking blocks up finds all of them.  The candidates are then
verified: shared shingles must weigh at least 0.8 of all shingles of window and item.
Shingles that many items share weigh less.

A window without any shingle of an item cannot be similar to one, so only windows
around such shingles are fingerprinted.  Words are runs of letters and digits, so
changed case, punctuation or spacing does not hide an item.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words

SIMILARITY = 0.8
#: Fingerprints of 64 bits are searched within this Hamming distance.  Hardly any pair of the required similarity is further apart.
RADIUS = 21
#: Weights are whole numbers, so that sums over windows are exact.
HEAVIEST = 8
#: Items that hold a shingle are counted in so many hash buckets, over the whole benchmark.
BUCKETS = 1 << 21
#: Larger benchmarks are split into indexes of about so many items.
ITEMS_PER_INDEX = 20_000
#: Shingles fingerprinted at once.
_STEP = 1 << 16

_CUTS = np.linspace(0, 64, RADIUS + 2).astype(int)
LEAK = "array<struct<item_id: long, start: int, words: int, similarity: double>>"
_LEAK = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("words", pa.int32()), ("similarity", pa.float64())]))


class SizeClass(NamedTuple):
    """The items with one number of shingles."""

    items: np.ndarray  # index of each item
    fingerprints: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]  # per block: its sorted values, and the items in that order


class Index(NamedTuple):
    ids: list
    sets: list[frozenset]
    weights: np.ndarray  # of all shingles, by bucket
    vocabulary: np.ndarray  # sorted shingles of all items
    likely: np.ndarray  # whether any of them begins with these 20 bits
    sizes: dict[int, SizeClass]


def _blocks(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [(fingerprints >> np.uint64(a)) & np.uint64((1 << int(b - a)) - 1) for a, b in zip(_CUTS[:-1], _CUTS[1:])]


def _running_votes(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running totals of each fingerprint bit's votes, for and against."""
    bits = np.unpackbits(words.mix(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum((bits.astype(np.int32) * 2 - 1) * weights[:, None], axis=0, out=votes[1:])
    return votes


def _fingerprints(votes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.packbits(votes[ends] >= votes[starts], axis=1).view(np.uint64).ravel()


def _weigh(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[(shingles & np.uint64(BUCKETS - 1)).astype(np.int64)].astype(np.int32)


def item_shingles(ids: list, texts: list[str]) -> list[tuple[int, np.ndarray]]:
    """The shingles of each item.  Items of fewer than five words are left out, and so are repeated ones."""
    shingles = {}
    for rows, data, offsets in words.text_slices(pa.record_batch({"id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())})):
        found = words.hash_words(data, offsets, words.ALPHANUMERIC)
        hashes, bounds = words.hash_shingles(found)
        for i, item in enumerate(rows["id"].to_pylist()):
            if found.bounds[i + 1] - found.bounds[i] >= words.SHINGLE_WORDS:
                own = hashes[bounds[i]:bounds[i + 1]]
                shingles[item, own.tobytes()] = own
    return [(item, own) for (item, _), own in shingles.items()]


def shingle_weights(parts: Iterable[list[tuple[int, np.ndarray]]]) -> np.ndarray:
    """What each shingle weighs, by bucket: the less, the more of all items hold it."""
    held, items = np.zeros(BUCKETS, np.int64), 0
    for part in parts:
        for _, own in part:
            held[(np.unique(own) & np.uint64(BUCKETS - 1)).astype(np.int64)] += 1
        items += len(part)
    rarity = np.log1p(items / np.maximum(held, 1)) / math.log1p(max(items, 1))
    return np.where(held > 1, np.maximum(np.rint(HEAVIEST * rarity), 1), HEAVIEST).astype(np.uint8)


def build_index(shingles: list[tuple[int, np.ndarray]], weights: np.ndarray) -> Index:
    """Index items by size and fingerprint."""
    items = [own for _, own in shingles]
    sets = [frozenset(s.tolist()) for s in items]
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *items]))
    likely = np.zeros(1 << 20, bool)
    likely[(vocabulary >> np.uint64(44)).astype(np.int64)] = True
    prints = [_fingerprints(_running_votes(s, _weigh(s, weights)), np.array([0]), np.array([len(s)]))[0] for s in items]
    sizes = {}
    for size in sorted({len(s) for s in items}):
        own = np.array([i for i, s in enumerate(items) if len(s) == size])
        fingerprints = np.array([prints[i] for i in own], np.uint64)
        orders = [np.argsort(b, kind="stable") for b in _blocks(fingerprints)]
        sizes[size] = SizeClass(own, fingerprints, [(b[o], o) for b, o in zip(_blocks(fingerprints), orders)])
    return Index([item for item, _ in shingles], sets, weights, vocabulary, likely, sizes)


def within_radius(fingerprints: np.ndarray, size: SizeClass) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (fingerprint, item of the size class) whose distance is at most ``RADIUS``."""
    pairs = []
    for values, (keys, order) in zip(_blocks(fingerprints), size.blocks):
        low, high = np.searchsorted(keys, values, "left"), np.searchsorted(keys, values, "right")
        n = high - low
        which = np.repeat(np.arange(len(values)), n)
        item = order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        near = np.bitwise_count(fingerprints[which] ^ size.fingerprints[item]) <= RADIUS
        pairs.append(which[near] * len(order) + item[near])
    pairs = np.unique(np.concatenate(pairs))
    return pairs // len(size.items), size.items[pairs % len(size.items)]


def _similarity(window: set, item: frozenset, weights: np.ndarray) -> float:
    weigh = lambda shingles: int(_weigh(np.fromiter(shingles, np.uint64, len(shingles)), weights).sum())
    shared = weigh(window & item)
    return shared / (weigh(window) + weigh(item) - shared)


def find_leaks(texts: pa.Array, index: Index) -> pa.Array:
    """For each text, the items it holds, each with its best window (first word, words) and similarity."""
    out = []
    for _, data, offsets in words.text_slices(pa.record_batch({"text": texts})):
        shingles, bounds = words.hash_shingles(words.hash_words(data, offsets, words.ALPHANUMERIC))
        best: list[dict] = [{} for _ in offsets[1:]]
        hits = np.flatnonzero(index.likely[(shingles >> np.uint64(44)).astype(np.int64)]) if index.sizes else []
        if len(hits):
            at = np.minimum(np.searchsorted(index.vocabulary, shingles[hits]), len(index.vocabulary) - 1)
            hits = hits[index.vocabulary[at] == shingles[hits]]
        if len(hits):
            _search(shingles, bounds, hits, index, best)
        out += [[{"item_id": index.ids[i], "start": start, "words": n, "similarity": s} for i, (s, start, n) in sorted(own.items())] for own in best]
    return pa.array(out, _LEAK)


def _search(shingles: np.ndarray, bounds: np.ndarray, hits: np.ndarray, index: Index, best: list[dict]) -> None:
    """Compare the windows around ``hits`` with the items, and keep the best of each text and item."""
    largest = max(index.sizes)
    text = np.searchsorted(bounds, hits, "right") - 1
    near = np.zeros(len(shingles) + 1, np.int64)
    np.add.at(near, np.maximum(hits - largest + 1, bounds[text]), 1)
    np.add.at(near, np.minimum(hits + largest, bounds[text + 1]), -1)
    places = np.flatnonzero(np.cumsum(near[:-1]) > 0)
    for step in range(0, len(places), _STEP):
        at = places[step:step + _STEP + largest]
        text = np.searchsorted(bounds, at, "right") - 1
        own = shingles[at]
        votes = _running_votes(own, _weigh(own, index.weights))
        whole = np.flatnonzero(at == bounds[text])  # texts that may be shorter than an item
        length = bounds[text[whole] + 1] - bounds[text[whole]]
        for size, items in index.sizes.items():
            starts = np.arange(len(at) - size + 1)
            starts = starts[(at[starts + size - 1] - at[starts] == size - 1) & (text[starts + size - 1] == text[starts])] if len(starts) else starts
            short = whole[(length < size) & (length >= SIMILARITY * size / HEAVIEST) & (whole + length <= len(at))]
            ends = np.concatenate([starts + size, short + bounds[text[short] + 1] - bounds[text[short]]]).astype(np.int64)
            starts = np.concatenate([starts, short]).astype(np.int64)
            if not len(starts):
                continue
            for window, item in zip(*within_radius(_fingerprints(votes, starts, ends), items)):
                a, b = starts[window], ends[window]
                found = _similarity(set(own[a:b].tolist()), index.sets[item], index.weights)
                held = best[text[a]]
                if found >= SIMILARITY and found > held.get(item, (0,))[0]:
                    held[item] = (found, int(at[a] - bounds[text[a]]), int(b - a) + words.SHINGLE_WORDS - 1)


def leaks(text: Column, benchmark: DataFrame) -> Column:
    """The benchmark items inside each text: ``item_id``, first word, number of words and similarity.

    ``benchmark`` has ``item_id`` and ``text``; items that are NULL, empty or shorter than five
    words are never found.  It is read in parts, each a small index of its own, so the driver
    holds one part at a time; what shingles weigh depends on the whole benchmark, however it is
    split.  Tasks hold all parts: about 40 MB for every 20,000 items of 50 words.  NULL and empty texts, and all texts if there are no items, hold none.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = max(1, math.ceil(items.count() / ITEMS_PER_INDEX))

    def read(part: int) -> list[tuple[int, np.ndarray]]:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        return item_shingles(own["item_id"].to_pylist(), own["text"].to_pylist())

    weights = shingle_weights(map(read, range(parts)))
    found = []
    for part in range(parts):
        shared = benchmark.sparkSession.sparkContext.broadcast(build_index(read(part), weights))
        found.append(F.arrow_udf(_finder(shared), LEAK)(text))
    return found[0] if parts == 1 else F.concat(*found)


def _finder(shared):
    def find(texts: pa.Array) -> pa.Array:
        return find_leaks(texts, shared.value)

    return find
