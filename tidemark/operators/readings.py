"""Readings: accepted stream records as analysis rows, and the analytics over them.

A *reading* is an accepted message; identical message texts (producer retries)
count once, keeping the copy with the smallest ``(partition, offset,
token_pos)``.  Identical texts parse identically, so duplicates are removed
before parsing: one hash aggregate on the message text, with map-side partial
aggregation, and the parse then runs once per distinct text.

The per-device analytics here are written so that no task ever holds all rows
of one device: aggregates combine map-side, windows are partitioned by
(device, day) or finer where the question allows it, and the exact median is a
bounded two-pass selection rather than a sort of the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.operators import stream_dialect as sd

ORDER = ("partition", "offset", "token_pos")


def distinct_messages(payloads: DataFrame) -> DataFrame:
    """Split payloads and keep one row per distinct message text (earliest copy)."""
    msgs = sd.split_messages(payloads)
    first = F.min(F.struct(*[F.col(c) for c in ORDER], F.col("origin"), F.col("queued_at")))
    return msgs.groupBy("message").agg(first.alias("_f")).select(
        F.col("_f.origin").alias("origin"),
        F.col("_f.partition").alias("partition"),
        F.col("_f.offset").alias("offset"),
        F.col("_f.token_pos").alias("token_pos"),
        F.col("_f.queued_at").alias("queued_at"),
        "message",
    )


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_time`` (the UTC instant of the record's datetime) and ``day``/``hour``."""
    wall = F.col("wall_clock")
    return records.select(
        "*",
        times.utc_instant(wall).alias("event_time"),
        wall.cast("date").alias("day"),
        times.utc_hour(wall).alias("hour"),
    )


def readings(payloads: DataFrame) -> DataFrame:
    """Distinct accepted readings (UTC) with fields, position and event time."""
    parsed = sd.parse_single_messages(distinct_messages(payloads))
    return with_event_time(sd.accepted(sd.add_verdicts(parsed, "UTC")))


def accepted_records(payloads: DataFrame) -> DataFrame:
    """Every accepted message (repeats included) with event time."""
    return with_event_time(sd.accepted(sd.add_verdicts(sd.parse_messages(payloads), "UTC")))


def num(key: str) -> Column:
    return sd.field_number(F.col("fields"), key)


def sensor_rows(reads: DataFrame) -> DataFrame:
    """One row per reading and ``s_*`` channel whose value is a number."""
    entries = F.filter(F.col("entries"), lambda e: e["key"].startswith("s_"))
    channels = F.transform(entries, lambda e: F.struct(e["key"].alias("channel"), sd.entry_number(e).alias("value")))
    return (
        reads.select("device_id", "event_time", "day", "hour", "origin", "token_pos", *ORDER[:2],
                     F.inline(channels))
        .filter(F.col("value").isNotNull())
    )


def lower_median(values: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest ``value``) per ``key``.

    Pass one gives each group its size and a value bracket around the median
    from a quantile sketch whose rank error is at most n/accuracy.  Pass two
    counts the values below the bracket and ranks only the distinct values
    inside it, so a group of any size is narrowed to about 4n/accuracy
    candidates before anything is sorted.
    """
    eps = 1.0 / accuracy
    sketch = values.groupBy(key).agg(
        F.count(value).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - 2 * eps), min(1.0, 0.5 + 2 * eps)], accuracy).alias("_b"),
    )
    bounds = sketch.select(key, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    tagged = values.filter(F.col(value).isNotNull()).join(bounds, key)
    below = tagged.groupBy(key).agg(
        F.first("_n").alias("_n"), F.count_if(F.col(value) < F.col("_lo")).alias("_below")
    )
    inside = (
        tagged.filter((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.join(below, key).withColumn("_cum", F.col("_below") + F.sum("_c").over(w))
    return ranked.filter(F.col("_cum") >= F.ceil(F.col("_n") / 2)).groupBy(key).agg(F.min(value).alias("median"))
