"""Repair of messages that lack a usable place or time.

A message without a place gets the one of its device's last indexed message before it, in
queue order.  A message without a time gets that of its arrival at the queue.

The last known place is carried forward in two steps: within slices of a few minutes, and from
slice to slice.  So no task puts all messages of a busy device in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.operators import stream_dialect as sd

SLICE_MINUTES = 10
PARSED = ("origin", "partition", "offset", "queued_at", "token_pos", "message", "bad_pair", "entries")


def carry_forward(rows: DataFrame, value: str, by: str, at: str, order: tuple[str, ...]) -> DataFrame:
    """Add ``before``: the last non-NULL ``value`` in an earlier row with the same ``by``.

    Rows are ordered by the timestamp ``at``, then by ``order``.
    """
    sliced = rows.withColumn("_slice", F.floor(F.unix_micros(at) / (SLICE_MINUTES * 60_000_000)))
    ends = sliced.groupBy(by, "_slice").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(at, *order))).alias("_end"))
    slices = Window.partitionBy(by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col(by).alias("_by"), F.col("_slice").alias("_of"), F.last("_end", ignorenulls=True).over(slices).alias("_carried"))
    within = Window.partitionBy(by, "_slice").orderBy(at, *order).rowsBetween(Window.unboundedPreceding, -1)
    found = sliced.withColumn("_within", F.last(value, ignorenulls=True).over(within))
    joined = found.join(carried, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_slice") == F.col("_of")), "left")
    return joined.select(*rows.columns, F.coalesce("_within", "_carried").alias("before"))


def _replaced(entries: Column, **values: Column) -> Column:
    """Message entries with the given ones in place of those with the same keys."""
    kept = F.filter(entries, lambda e: ~e["key"].isin(*values))
    return F.concat(kept, F.array(*[F.struct(F.lit(k).alias("key"), v["value"].alias("value"), v["is_filler"].alias("is_filler")) for k, v in values.items()]))


def repaired_records(records: DataFrame) -> DataFrame:
    """Judge all rejected messages again after repair; ``rejected_for`` is their first verdict.

    ``records`` are verdict rows of the stream dialect, in UTC.  Sound fields stay as sent.  Messages with a malformed
    pair or without a device id are not repaired, nor are those without a place from a device not indexed before.
    """
    rejected = F.col("reject_reason").isNotNull()
    place = F.struct(*[sd.field(F.col("fields"), k).alias(k) for k in ("gps_lat", "gps_lon")])
    rows = records.filter(rejected | F.col("device_id").isNotNull()).select(
        "device_id", "queued_at", "partition", "offset", "token_pos",
        F.when(~rejected, place).alias("place"),
        F.when(rejected, F.struct(*PARSED, F.col("reject_reason").alias("rejected_for"), (F.col("lat_raw").isNull() | F.col("lon_raw").isNull()).alias("no_place"),
                                  F.col("wall_clock").isNull().alias("no_time"))).alias("record"),
    )
    known = carry_forward(rows, "place", "device_id", "queued_at", ("partition", "offset", "token_pos")).filter(F.col("record").isNotNull())
    sent = known.select("record.*", "before", (F.col("device_id").isNotNull() & ~F.col("record.bad_pair")).alias("_repair"))
    arrival = times.utc_wall_clock(F.col("queued_at")).cast("string")
    text = lambda value: F.struct(value.alias("value"), F.lit(False).alias("is_filler"))
    placed = F.when(F.col("_repair") & F.col("no_place") & F.col("before").isNotNull(),
                    _replaced(F.col("entries"), gps_lat=F.col("before.gps_lat"), gps_lon=F.col("before.gps_lon"))).otherwise(F.col("entries"))
    sent = sent.withColumn("entries", placed)
    timed = F.when(F.col("_repair") & F.col("no_time"),
                   _replaced(F.col("entries"), date=text(F.substring(arrival, 1, 10)), time=text(F.substring(arrival, 12, 8)))).otherwise(F.col("entries"))
    return sd.add_verdicts(sent.withColumn("entries", timed).select(*PARSED, "rejected_for"), "UTC")
