"""Reproducible shuffling of a stored table into shards of equal row counts.

Every row has a global row number: its position in the stored table, files taken
in path order.  A keyed Feistel network permutes these numbers; numbers that fall
outside the table are permuted again until they land inside ("cycle walking"),
so the result is a permutation of exactly the table's rows.  Permuted place p is
slot ``p // shards`` of shard ``p % shards``.

The place of any row, and so its shard and slot, follows from its number, the
row count and the seed alone.  No row is moved to find it, and a lost task
computes the same places again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.words import mix
from tidemark.session import work_dir

ROUNDS = 6


def permute(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """Permuted places of row numbers in ``range(total)``."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.full(1, seed % (1 << 64), np.uint64)))
    out = np.array(numbers, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & low)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= np.uint64(total)]
    return out.astype(np.int64)


def number_rows(table: DataFrame) -> DataFrame:
    """Rows of a stored table as ``row``, with their ``number`` and the ``total`` row count.

    ``table`` must be a whole Parquet table as read, without a filter.  Only one
    count per file is gathered and sent to the tasks; the session's driver already
    holds the list of these files.
    """
    place = table.metadataColumn("_metadata")
    rows = table.select(F.struct(*[table[f"`{c.replace('`', '``')}`"] for c in table.columns]).alias("row"),
                        place["file_path"].alias("file"), place["row_index"].alias("at"))
    files = table.select(place["file_path"].alias("file")).groupBy("file").agg(F.count("*").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(everything).alias("total"))
    return rows.join(F.broadcast(starts), "file").select("row", (F.col("start") + F.col("at")).alias("number"), "total")


def shard_rows(table: DataFrame, shards: int, seed: int = 0, stored: bool = False) -> DataFrame:
    """Give every row a ``shard`` (0 to ``shards - 1``) and a ``slot`` (from 0, without gaps).

    Shards differ by at most one row.  Rows are told apart by position only, so
    NULLs, empty texts and repeated rows need no care; an empty table stays empty.
    Columns already named ``shard`` or ``slot`` are replaced.

    ``stored`` says that ``table`` is a whole Parquet table as read; any other
    input is first written to the session's shared folder, which fixes its order.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    if not stored:
        folder = work_dir(table.sparkSession, "sharded-rows")
        table.write.parquet(folder)
        table = table.sparkSession.read.parquet(folder)
    kept = [f"row.`{c.replace('`', '``')}`" for c in table.columns if c not in ("shard", "slot")]

    @F.pandas_udf("long")
    def place(number: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), int(total.iloc[0]), seed) if len(number) else number)

    return (number_rows(table).withColumn("place", place("number", "total"))
            .select(*kept, (F.col("place") % shards).cast("int").alias("shard"), F.expr(f"place div {shards}").alias("slot")))
