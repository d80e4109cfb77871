"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into pieces; all other documents stay whole.
Which pieces share a sequence depends on nothing but their lengths, and there are at most
``capacity`` different lengths.  So the plan is made from the number of pieces of each
length, whatever the size of the corpus:

1. Long pieces are sorted by length and dealt into groups of equal size.  Within a group, each
   counts as long as its longest (linear grouping), which leaves few different sizes.
2. The best mix of configurations (which sizes share a sequence, and how many sequences do so) is found by
   linear programming: configurations are added while one would save sequences.
3. Real lengths take the places of the rounded ones, group by group.
4. Short pieces, and the few long ones that whole numbers of sequences leave over, go where they fit best.

The plan says for each length which numbers of pieces go where.  Every piece then finds its
place from its own length and number.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import work_dir

#: Settings to try; the plan with the fewest sequences is taken.  A piece is long if fewer than the
#: first number of its length fill a sequence; the second is the number of groups.
SETTINGS = ((6, 12), (2, 12), (6, 24), (6, 48), (6, 96))

ADDED = ("piece", "start", "length", "tokens", "checksum", "sequence", "offset")

#: Words kept with their tokens by each Python worker.
KNOWN_WORDS = 1_000_000
FLUSH_BYTES = 16 << 20


class Encoder:
    """Token ids of whole texts, as little-endian 32-bit numbers.

    For tokenizers that drop white space, so that a text's tokens are those of its words.  Each
    distinct word is tokenised once while it is remembered.
    """

    def __init__(self, config: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(config)
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": b""}
        fresh = [w for w in set(words) if w not in self.known]
        if fresh:
            for word, found in zip(fresh, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, "<u4").tobytes()
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(config: str) -> Encoder:
    """The encoder of a tokenizer's configuration, which keeps its words from task to task."""
    return Encoder(config)


def _richest(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put into one sequence so that their prices sum to the most."""
    value = np.zeros(capacity + 1)
    choices = []
    for _ in range(capacity // int(sizes.min())):
        best, choice = value.copy(), np.full(capacity + 1, -1)
        for i in np.flatnonzero(prices > 0):
            with_one = value[:-sizes[i]] + prices[i]
            better = with_one > best[sizes[i]:] + 1e-12
            best[sizes[i]:][better] = with_one[better]
            choice[sizes[i]:][better] = i
        value = best
        choices.append(choice)
    found, room = np.zeros(len(sizes)), capacity
    for choice in reversed(choices):
        if choice[room] >= 0:
            found[choice[room]] += 1
            room -= sizes[choice[room]]
    return found


def configurations(sizes: np.ndarray, demands: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The configurations that hold ``demands`` pieces of each size in the fewest sequences.

    Returns one row per configuration (pieces of each size in one sequence) and its number of
    sequences, which may be a fraction.  Starting from sequences of one size each, the
    configuration worth most at the current prices joins until none saves anything.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(60 * len(sizes)):
        inverse = np.linalg.inv(basis)
        prices = inverse.sum(axis=0)
        fresh = _richest(sizes, prices, capacity)
        if fresh @ prices <= 1 + 1e-7:
            break
        used, change = inverse @ demands, inverse @ fresh
        ratios = np.divide(used, change, out=np.full(len(used), np.inf), where=change > 1e-9)
        basis[:, int(ratios.argmin())] = fresh
    return basis.T.astype(int), np.maximum(np.linalg.solve(basis, demands), 0)


class Plan:
    """Where the pieces of each length go: ``capacity`` tokens a sequence, sequences numbered from 0.

    Sequences with equally much room are kept as ranges, so the work depends on the number of
    different lengths only.
    """

    def __init__(self, counts: dict[int, int], capacity: int, long: int, groups: int):
        self.capacity, self.sequences = capacity, 0
        self.left = dict(counts)
        self.taken = dict.fromkeys(counts, 0)
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rooms: list[int] = []
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._fill_configurations(long, groups)
        for length in sorted(self.left, reverse=True):
            self._best_fit(length)

    def _open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def _offer(self, room: int, first: int, count: int) -> None:
        if room and count:
            if not self.room[room]:
                insort(self.rooms, room)
            self.room[room].append((first, count))

    def _put(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        """The next ``count`` pieces of a length go to the sequences from ``sequence`` on, ``each`` at a time."""
        self.runs.append((length, self.taken[length], sequence, each, offset))
        self.taken[length] += count
        self.left[length] -= count

    def _fill_configurations(self, long: int, groups: int) -> None:
        lengths = np.array(sorted((c for c in self.left if c * long > self.capacity), reverse=True), np.int64)
        if not len(lengths):
            return
        ends = np.cumsum([self.left[int(c)] for c in lengths])
        bounds = np.unique(-(-ends[-1] * np.arange(1, groups + 1) // groups))
        firsts = np.concatenate([[0], bounds[:-1]])
        sizes, which = np.unique(lengths[np.searchsorted(ends, firsts, "right")], return_inverse=True)
        demands = np.bincount(which, bounds - firsts).astype(np.int64)
        waiting: list[list[list[int]]] = [[] for _ in sizes]
        for length, end in zip(lengths.tolist(), ends.tolist()):
            begin = end - self.left[length]
            for group in range(int(np.searchsorted(bounds, begin, "right")), int(np.searchsorted(bounds, end)) + 1):
                lower, upper = max(begin, int(firsts[group])), min(end, int(bounds[group]))
                if upper > lower:
                    waiting[which[group]].append([length, upper - lower])
        for row, uses in zip(*configurations(sizes, demands.astype(float), self.capacity)):
            count = int(uses + 1e-6)
            for size in np.flatnonzero(row):
                count = min(count, sum(n for _, n in waiting[size]) // int(row[size]))
            if count:
                self._substitute([self._take(waiting[size], count) for size in np.repeat(np.arange(len(row)), row)], count)

    @staticmethod
    def _take(waiting: list[list[int]], count: int) -> list[list[int]]:
        out = []
        while count:
            n = min(count, waiting[0][1])
            out.append([waiting[0][0], n])
            waiting[0][1] -= n
            count -= n
            if not waiting[0][1]:
                waiting.pop(0)
        return out

    def _substitute(self, places: list[list[list[int]]], count: int) -> None:
        """Real pieces take the places of one configuration in ``count`` new sequences.

        Every second place is filled from its shortest piece on, which evens out the room left.
        """
        first = self._open(count)
        places = [list(reversed(p)) if i % 2 else p for i, p in enumerate(places)]
        while count:
            step = min(p[0][1] for p in places)
            offset = 0
            for place in places:
                self._put(place[0][0], step, first, 1, offset)
                offset += place[0][0]
                place[0][1] -= step
                if not place[0][1]:
                    place.pop(0)
            self._offer(self.capacity - offset, first, step)
            first += step
            count -= step

    def _best_fit(self, length: int) -> None:
        """Put all remaining pieces of a length where they leave the least room."""
        while self.left[length]:
            wanted = self.left[length]
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                each = self.capacity // length
                self._offer(self.capacity, self._open(-(-wanted // each)), -(-wanted // each))
                continue
            room = self.rooms[at]
            first, count = self.room[room].pop()
            if not self.room[room]:
                self.rooms.pop(at)
            each = min(room // length, wanted)
            full = min(count, wanted // each)
            self._put(length, full * each, first, each, self.capacity - room)
            self._offer(room - each * length, first, full)
            self._offer(room, first + full, count - full)


def plan(counts: dict[int, int], capacity: int) -> Plan:
    """The plan with the fewest sequences among those for all settings."""
    least = -(-sum(length * n for length, n in counts.items()) // capacity)
    best = None
    for long, groups in SETTINGS:
        found = Plan(counts, capacity, long, groups)
        if best is None or found.sequences < best.sequences:
            best = found
        if best.sequences == least:
            break
    return best


def _cut(config: str, capacity: int, end: int, columns: list[str]):
    """Tokenise texts and cut them into pieces, numbering the pieces of each length within the task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(config).encode, TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        closing = np.array([end], "<u4").tobytes()

        def flush(batch, rows, pieces):
            kept = [batch.column(c).take(pa.array(rows, pa.int64())) for c in columns]
            piece, start, length, tokens, number = zip(*pieces)
            arrays = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(tokens, pa.binary()),
                      pa.array([zlib.crc32(t) for t in tokens], pa.int64()), pa.array([task] * len(rows), pa.int32()), pa.array(number, pa.int64())]
            return pa.RecordBatch.from_arrays(kept + arrays, names=[*columns, *ADDED[:5], "__task", "__number"])

        for batch in batches:
            rows, pieces, held = [], [], 0
            for row, text in enumerate(batch.column("__text")):
                ids = encode(text.as_py() or "") + closing
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    tokens = ids[at:at + 4 * capacity]
                    length = len(tokens) // 4
                    rows.append(row)
                    pieces.append((piece, at // 4, length, tokens, seen[length]))
                    seen[length] += 1
                    held += len(tokens)
                    if held > FLUSH_BYTES:
                        yield flush(batch, rows, pieces)
                        rows, pieces, held = [], [], 0
            if rows:
                yield flush(batch, rows, pieces)

    return cut


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end: int = 1) -> DataFrame:
    """Pack the ``text`` of all documents into as few sequences of at most ``capacity`` tokens as possible.

    ``tokenizer`` is the path of a file for the ``tokenizers`` library, readable where this is called; it must
    drop white space.  Each document is its tokens followed by the token ``end``.  The result
    has one row per piece: the columns of ``docs`` without ``text``, then

    * ``piece`` (from 0), ``start`` (tokens of the document before it) and ``length``,
    * ``tokens`` as little-endian 32-bit numbers, and their CRC-32 ``checksum``,
    * ``sequence`` (from 0, without gaps) and ``offset``, the piece's place in it.

    NULL and empty texts are the token ``end`` alone.  Repeated rows are packed once each.  An empty
    table gives no rows.  Columns of ``docs`` named like an added one are replaced.  Tokens are
    stored once in the session's shared folder; afterwards only counts per length reach the driver.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        config = file.read()
    columns = [c for c in docs.columns if c != "text" and c not in ADDED]
    plain = [f"__{i}" for i in range(len(columns))]  # arrow functions take no names with dots
    kept = docs.select(*[F.col(f"`{c.replace('`', '``')}`").alias(p) for c, p in zip(columns, plain)], F.col("text").alias("__text"))
    schema = kept.drop("__text").schema.add("piece", "integer").add("start", "long").add("length", "long").add("tokens", "binary").add("checksum", "long").add("__task", "integer").add("__number", "long")
    folder = work_dir(spark, "document-pieces")
    kept.mapInArrow(_cut(config, capacity, end, plain), schema).write.parquet(folder)
    pieces = spark.read.schema(schema).parquet(folder)

    counts = pieces.groupBy("__task", "length").agg(F.count("*").alias("n"))
    found = plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    runs = np.array(found.runs, np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    keys = (runs[:, 0] << 48) + runs[:, 1]

    @F.pandas_udf("sequence long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        run = runs[np.searchsorted(keys, (length << 48) + number, "right") - 1]
        nth = number - run[:, 1]
        return pd.DataFrame({"sequence": run[:, 2] + nth // run[:, 3], "offset": run[:, 4] + nth % run[:, 3] * length})

    earlier = Window.partitionBy("length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__first"))
    placed = pieces.join(starts, ["__task", "length"]).withColumn("__place", place("length", F.col("__first") + F.col("__number")))
    return placed.select(*[F.col(p).alias(c) for c, p in zip(columns, plain)], *ADDED[:5], "__place.sequence", "__place.offset")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The finished sequences of packed pieces: ``sequence``, its ``tokens``, and the ``lengths`` of its pieces in order.

    ``packed`` needs ``sequence``, ``offset``, ``length`` and ``tokens``, as from :func:`pack_documents`.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "tokens")))
    whole = packed.groupBy("sequence").agg(pieces.alias("pieces"))
    joined = F.aggregate("pieces", F.lit(b""), lambda text, piece: F.concat(text, piece["tokens"]))
    return whole.select("sequence", joined.alias("tokens"), F.col("pieces.length").alias("lengths"))
