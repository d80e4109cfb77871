"""The relay: topic-feed messages → queue topic, one record per message token.

Payloads are not parsed: each space-separated token of a payload whose topic
matches the wildcard filter becomes one unkeyed record of the queue topic.  The
query is narrow (no shuffle, no state); the source offsets and the sink's
commit log in the checkpoint make a restart resume without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.topics import matches_topic
from tidemark.operators.stream_dialect import message_tokens
from tidemark.sinks.queue import queue_stream_writer

QUEUE_TOPIC = "readings"


def relay_tokens(feed: DataFrame, topic_filter: str = "AIR/#", queue_topic: str = QUEUE_TOPIC) -> DataFrame:
    """``capture_id, token_pos, topic, value`` of every token of every kept feed row."""
    kept = feed.filter(matches_topic(F.col("topic"), topic_filter))
    return kept.select(
        "capture_id", "received_at", F.posexplode(message_tokens(F.col("payload"))).alias("token_pos", "value")
    ).select("capture_id", "token_pos", F.lit(queue_topic).alias("topic"), "value", "received_at")


def start_relay(feed_stream: DataFrame, checkpoint: str, servers: str | None = None, path: str | None = None,
                topic_filter: str = "AIR/#", queue_topic: str = QUEUE_TOPIC,
                trigger: dict | None = None) -> StreamingQuery:
    """Start the relay from a feed stream to the queue (Kafka, or a topic log folder)."""
    tokens = relay_tokens(feed_stream, topic_filter, queue_topic)
    writer = queue_stream_writer(tokens, queue_topic, checkpoint, servers, path, headers=["capture_id", "token_pos"])
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
