"""Captured topic-feed messages: ``topic, payload, origin, received_at``.

``origin`` is ``feed:<capture_id>``.  The topic filter is applied at the source
(as a broker subscription would), before any other work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.topics import matches_topic
from tidemark.session import stream_path

FEED_SCHEMA = "capture_id BIGINT, topic STRING, payload STRING, qos INT, received_at TIMESTAMP"


def feed_messages(captures: DataFrame, topic_filter: str | None = "AIR/#") -> DataFrame:
    rows = captures if topic_filter is None else captures.filter(matches_topic(F.col("topic"), topic_filter))
    return rows.select(
        "capture_id",
        "topic",
        "payload",
        F.concat(F.lit("feed:"), F.col("capture_id").cast("string")).alias("origin"),
        "received_at",
    )


def read_feed_table(
    spark: SparkSession,
    path: str,
    topic_filter: str | None = "AIR/#",
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Captured feed rows stored as Parquet (one file or a folder), as a batch or a replayable stream."""
    if not stream:
        return feed_messages(spark.read.parquet(path), topic_filter)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return feed_messages(reader.parquet(stream_path(spark, path)), topic_filter)
