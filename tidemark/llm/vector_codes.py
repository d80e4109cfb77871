"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are fitted by rounds of assigning all parts to their nearest entry and moving each entry to the
mean of its parts.  From the second round on, few distances are computed.  With each part are stored
the entries closest to it, in order, a lower bound of the distance to each, and one outer bound for all other
entries.  When entries move, bounds shrink by as much.  A part whose own entry is nearer than all
bounds keeps it.  Otherwise the stored entries are measured again, and all entries only if the outer bound fails
too.  Vectors are whole numbers, so every decision between close entries is exact.

How many entries are stored adapts to how many the last round needed.  Each round's bounds are stored in the session's
shared folder, so a lost executor costs no finished round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vectors import numbered_vectors
from tidemark.session import work_dir

#: Entries of the vectors handled at once.
SLICE_ENTRIES = 1 << 18
#: Largest size of a vector entry: squared distances then fit 64 bits for up to 2**10 entries a part.
LARGEST = 1 << 25
#: A stored entry is dropped if fewer than this share of the parts would have needed it.
RARELY_NEEDED = 0.01

_STATE = "number long, vector array<long>, near array<tinyint>, bounds array<float>, error long, totals array<long>"


def _below(distances: np.ndarray) -> np.ndarray:
    """Distances as 32-bit numbers that are smaller for certain."""
    return np.nextafter(distances.astype(np.float32), np.float32(-np.inf))


def _measure(x: np.ndarray, part: np.ndarray, choices: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row's ``choices`` of entries by exact squared distance, ties by number."""
    choices = np.sort(choices, axis=1)
    squares = np.stack([np.square(x - books[part, choices[:, i]]).sum(axis=1) for i in range(choices.shape[1])], axis=1)
    order = np.argsort(squares, axis=1, kind="stable")
    return np.take_along_axis(choices, order, 1), np.take_along_axis(squares, order, 1)


def nearest_entries(x, part, near, bounds, books, moved, kept):
    """Assign parts to their nearest entries after the entries have moved.

    ``x`` has a part per row and ``part`` its position in the vector.  ``near`` lists the entries stored for it, its own first;
    ``bounds`` has a lower bound of the distance to each other one and the outer bound.  ``moved`` says how far each
    entry has moved.  Returns ``near`` and ``bounds`` for ``kept`` stored entries besides the own one, the squared distance to
    the own entry, and how many others had to be considered.  Without ``near``, everything is measured.
    """
    count = books.shape[1]
    if near is None:
        near, bounds = np.zeros((len(x), kept + 1), np.int64), np.zeros((len(x), kept + 1))
        squares, needed = np.zeros(len(x), np.int64), np.full(len(x), kept + 1)
    else:
        squares = np.square(x - books[part, near[:, 0]]).sum(axis=1)
        shrunk = bounds - np.column_stack([moved[part[:, None], near[:, 1:]], moved.max(axis=1)[part]])
        bounds = np.minimum.accumulate(shrunk[:, ::-1], axis=1)[:, ::-1]  # each now holds for all entries further out, too
        needed = (bounds <= np.sqrt(squares)[:, None] * (1 + 1e-9)).sum(axis=1)
        near, bounds = near[:, :kept + 1].copy(), bounds[:, :kept + 1].copy()
        some = np.flatnonzero((needed > 0) & (needed <= kept))
        if len(some):
            near[some], found = _measure(x[some], part[some], near[some], books)
            squares[some] = found[:, 0]
            bounds[some, :-1] = np.minimum(np.sqrt(found[:, 1:]), bounds[some, -1:])
    every = np.flatnonzero(needed > kept)
    if len(every):
        order, found = _measure(x[every], part[every], np.broadcast_to(np.arange(count), (len(every), count)), books)
        near[every], squares[every] = order[:, :kept + 1], found[:, 0]
        further = np.sqrt(np.column_stack([found[:, 1:], np.full(len(found), np.inf)]))
        bounds[every] = further[:, :kept + 1]
    return near, bounds, squares, needed


def _assign(books: np.ndarray, moved: np.ndarray | None, kept: int):
    """Assign all vectors; the last row of each task has the totals that the entries' means are made of."""
    parts, count, width = books.shape

    def lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
        return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), pa.array(values.ravel(), kind))

    def table(n: int, **columns) -> pa.RecordBatch:
        kinds = {"number": pa.int64(), "vector": pa.list_(pa.int64()), "near": pa.list_(pa.int8()), "bounds": pa.list_(pa.float32()), "error": pa.int64(), "totals": pa.list_(pa.int64())}
        return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(n, kind)) for name, kind in kinds.items()], names=list(kinds))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = np.zeros(parts * count, np.int64)
        sums = np.zeros(parts * count * width, np.int64)
        needs = np.zeros(count + 1, np.int64)
        for batch in batches:
            rows = max(1, SLICE_ENTRIES // (parts * width))
            for piece in (batch.slice(at, rows) for at in range(0, batch.num_rows, rows)):
                n = piece.num_rows
                vectors = piece.column("vector").flatten().to_numpy().reshape(n, -1)
                if np.abs(vectors).max() > LARGEST:
                    raise ValueError(f"vector entries must not exceed {LARGEST} in size")
                x = np.pad(vectors, ((0, 0), (0, parts * width - vectors.shape[1]))).reshape(-1, width)
                part = np.tile(np.arange(parts), n)
                near = bounds = None
                if moved is not None:
                    near = piece.column("near").flatten().to_numpy().reshape(n * parts, -1).astype(np.int64)
                    bounds = piece.column("bounds").flatten().to_numpy().reshape(n * parts, -1).astype(np.float64)
                near, bounds, squares, needed = nearest_entries(x, part, near, bounds, books, moved, kept)
                own = part * count + near[:, 0]
                members += np.bincount(own, minlength=len(members))
                places = own[:, None] * width + np.arange(width)
                sums += np.bincount(places.ravel(), x.ravel(), len(sums)).astype(np.int64)  # exact: far below 2**53
                needs += np.bincount(needed, minlength=len(needs))
                yield table(n, number=piece.column("number"), vector=piece.column("vector"), near=lists(near.reshape(n, -1), pa.int8()),
                            bounds=lists(_below(bounds).reshape(n, -1), pa.float32()), error=pa.array(squares.reshape(n, parts).sum(axis=1)))
        yield table(1, totals=lists(np.concatenate([members, sums, needs])[None], pa.int64()))

    return assign


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def encode(table: DataFrame, column: str, order: str, parts: int = 8, entries: int = 16, rounds: int = 6, stored: bool = False) -> tuple[DataFrame, np.ndarray]:
    """Compress the whole-number vectors of a table to ``parts`` small numbers each.

    The codebooks start from the ``entries`` vectors that come first by the column ``order`` (NULLs last, ties by place in the table);
    with fewer vectors there are fewer entries.  After ``rounds`` rounds all parts are assigned once more.  Means are rounded down, and
    an entry without parts stays where it is.  Ties go to the entry with the smaller number.

    Returns all rows that have a usable vector (see :func:`tidemark.llm.vectors.numbered_vectors`) with the new columns ``code``, the entry's number
    for each part, and ``error``, the squared distance to the vector that the code stands for; and the codebooks by part, entry and
    position.  Columns already named so are replaced.  A vector whose length is no multiple of ``parts`` is
    continued with zeros.  At most 127 entries are possible.
    """
    spark = table.sparkSession
    names = [c for c in table.columns if c not in ("code", "error")]
    kept_columns = [F.col(f"row.`{c.replace('`', '``')}`") for c in names]
    rows, length = numbered_vectors(table, column, stored)
    first = rows.orderBy(F.asc_nulls_last(f"row.`{order.replace('`', '``')}`"), "number").limit(entries).select("vector").collect()
    width = -(-length // parts)
    if not first:
        return rows.select(*kept_columns, F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error")), np.zeros((parts, 0, width), np.int64)
    start = np.pad(np.array([r["vector"] for r in first], np.int64), ((0, 0), (0, parts * width - length)))
    books = start.reshape(len(first), parts, width).transpose(1, 0, 2)

    count = len(first)
    kept = min(count - 1, max(1, count // 4))
    state, moved, folder = rows.select("number", F.col("vector").cast("array<long>").alias("vector")), None, None
    for turn in range(rounds + 1):
        earlier, folder = folder, work_dir(spark, "vector-codes")
        state.mapInArrow(_assign(books, moved, kept), _STATE).write.parquet(folder)
        if earlier:
            _remove(spark, earlier)
        written = spark.read.schema(_STATE).parquet(folder)
        state = written.where("number IS NOT NULL")
        if turn == rounds:
            break
        totals = written.where("totals IS NOT NULL").select(F.posexplode("totals").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
        members, sums, needs = np.split(np.array([r["n"] for r in totals.orderBy("at").collect()]), [parts * count, parts * count * (1 + width)])
        members = members.reshape(parts, count, 1)
        better = np.where(members > 0, sums.reshape(books.shape) // np.maximum(members, 1), books)
        moved = np.sqrt(np.square(better - books).sum(axis=2)) * (1 + 1e-12)
        books = better
        if turn:  # the first round measures everything and says nothing about the need
            often = needs[::-1].cumsum()[::-1] > RARELY_NEEDED * needs.sum()
            kept = min(kept, max(1, int(np.flatnonzero(often).max())))
    codes = state.select("number", F.expr(f"transform(sequence(0, {parts - 1}), i -> int(near[i * {kept + 1}]))").alias("code"), "error")
    return rows.join(codes, "number").select(*kept_columns, "code", "error"), books
