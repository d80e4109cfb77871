"""Stateful streaming views: latest reading per device, feed volume per minute, device activity.

All are streaming aggregations whose state lives in the query checkpoint, so
a restart keeps it.  They emit changed rows in *update* mode into a keyed table
(``tidemark.sinks.keyed``), which readers resolve to one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import readings as rd
from tidemark.operators.stream_dialect import message_tokens
from tidemark.sinks import keyed

LATEST_KEY = ["device_id"]
VOLUME_KEY = ["topic", "window_start"]
ACTIVITY_KEY = ["device_id", "_piece", "_arrived", "_part"]
# A busy device's messages within one piece of time are kept in so many separate states.
PARTS = 16


def latest_per_device_updates(records: DataFrame) -> DataFrame:
    """Per device the greatest (event_time, queued_at, partition, offset, token_pos) record.

    ``max`` of a struct is an associative aggregate, so a late reading never
    replaces a newer one, whatever order the micro-batches bring them in.
    """
    latest = F.max(F.struct("event_time", "queued_at", *rd.ORDER, "location",
                            rd.num("s_d0").alias("s_d0"), "origin"))
    return records.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(latest.alias("_l")).select(
        "device_id", *[F.col(f"_l.{c}").alias(c) for c in ("event_time", "location", "s_d0", "origin")]
    )


def start_latest_per_device(payload_stream: DataFrame, path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    updates = latest_per_device_updates(rd.accepted_records(payload_stream))
    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: keyed.append_batch(df, path, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def topic_volume_updates(feed: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Rows and message tokens per topic and one-minute window of capture time."""
    counted = feed.withWatermark("received_at", watermark).select(
        "topic", "received_at", F.size(message_tokens(F.col("payload"))).alias("_tokens")
    )
    agg = counted.groupBy("topic", F.window("received_at", "1 minute")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("_tokens").cast("bigint").alias("n_messages")
    )
    return agg.select("topic", F.col("window.start").alias("window_start"), "n_rows", "n_messages")


def start_topic_volume(feed_stream: DataFrame, path: str, checkpoint: str, watermark: str = "10 minutes",
                       trigger: dict | None = None) -> StreamingQuery:
    return (
        topic_volume_updates(feed_stream, watermark).writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: keyed.append_batch(df, path, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def start_reading_log(payload_stream: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append every accepted reading (device, event time, message, queue position) to ``path``.

    The file sink commits each micro-batch exactly once, so the folder holds
    each queue message once however often the query restarts.  Views that must
    place late readings correctly (activity sessions) are computed over it.
    """
    recs = rd.accepted_records(payload_stream).select(
        "device_id", "event_time", "day", "message", "origin", *rd.ORDER
    )
    return (
        recs.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"})).start()
    )


def distinct_logged_readings(log: DataFrame) -> DataFrame:
    """Readings of a reading log with identical message texts counted once (earliest copy)."""
    first = F.min(F.struct(*[F.col(c) for c in rd.ORDER], "device_id", "event_time", "day"))
    return log.groupBy("message").agg(first.alias("_f")).select(
        F.col("_f.device_id").alias("device_id"), F.col("_f.event_time").alias("event_time"),
        F.col("_f.day").alias("day"),
    )


def time_piece(minutes: int) -> Column:
    """A number for the piece of time of so many minutes that holds a reading."""
    return F.floor(F.unix_micros("event_time") / (minutes * 60_000_000))


def activity_updates(records: DataFrame, gap_minutes: int, lateness: str) -> DataFrame:
    """When each device was active, by pieces of time as long as the gap between sessions.

    A record counts unless it reached the queue more than ``lateness`` after its event time.  The
    state holds hashes of the distinct messages of each piece, and is dropped when no message
    that counts can still arrive.  Its clock is the arrival time where a device's own clock is ahead, so such a
    device makes no other record late.
    """
    arrived = F.least("event_time", "queued_at")
    timely = records.filter(F.col("device_id").isNotNull() & (F.col("queued_at") <= F.col("event_time") + F.expr(f"INTERVAL {lateness}")))
    hashed = timely.select("device_id", "event_time", time_piece(gap_minutes).alias("_piece"), arrived.alias("_at"), F.xxhash64("message").alias("_hash"))
    kept = hashed.withWatermark("_at", lateness).groupBy(
        "device_id", "_piece", F.window("_at", f"{gap_minutes} minutes").alias("_window"), F.pmod("_hash", F.lit(PARTS)).alias("_part"))
    return kept.agg(F.min("event_time").alias("_s"), F.max("event_time").alias("_e"), F.collect_set("_hash").alias("_hashes")).select(
        "device_id", "_piece", F.col("_window.start").alias("_arrived"), "_part", "_s", "_e", "_hashes")


def start_device_activity(payload_stream: DataFrame, path: str, checkpoint: str, gap_minutes: int = 30, lateness: str = "5 days",
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep ``activity_updates`` of a queue stream in a keyed table; a restart goes on from the checkpoint."""
    updates = activity_updates(rd.accepted_records(payload_stream), gap_minutes, lateness)
    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: keyed.append_batch(df, path, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """Each device's active pieces of time with the number of distinct messages ``_n``."""
    rows = keyed.latest_by_key(spark, path, ACTIVITY_KEY)
    # The same message arrives in two windows only if its time is ahead of both arrivals.
    parts = rows.groupBy("device_id", "_piece", "_part").agg(
        F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.size(F.array_distinct(F.flatten(F.collect_list("_hashes")))).alias("_n"))
    return parts.groupBy("device_id", "_piece").agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("_n"))
