"""Publishing messages to a queue topic.

With broker addresses the messages go to Kafka through Spark's connector, each
as an unkeyed record acknowledged by all in-sync replicas (``acks=all``).
Without, they are appended to a *topic log*: a Parquet folder of Kafka-shaped
records (key, value, topic, partition, offset, timestamp) that
``tidemark.sources.queue.read_queue_table`` reads back like a topic.  In a
streaming query the Parquet file sink commits each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def provenance_headers(columns: list[str]):
    """Record headers carrying provenance columns as UTF-8 text."""
    return F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
                     for c in columns])


def header(name: str):
    """Text of the record header ``name`` (NULL when absent)."""
    hit = F.filter(F.col("headers"), lambda h: h["key"] == name)
    return F.get(hit, 0)["value"].cast("string")


def queue_records(messages: DataFrame, topic: str, value: str = "value", headers: list[str] | None = None) -> DataFrame:
    """Kafka-shaped, unkeyed records of a column of message texts.

    ``offset`` is unset, as only a broker can number the records of several writes.  Readers of a topic log tell its
    records apart by file and row.
    """
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        provenance_headers(headers or []).alias("headers"),
    )


def write_queue(messages: DataFrame, topic: str, servers: str | None = None, path: str | None = None,
                value: str = "value", headers: list[str] | None = None) -> None:
    """Publish a batch of messages (the ``value`` column) to ``topic``, unkeyed."""
    if servers:
        (messages.select(F.col(value).cast("string").alias("value"), provenance_headers(headers or []).alias("headers"))
         .write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("kafka.acks", "all").option("topic", topic).save())
    else:
        queue_records(messages, topic, value, headers).write.mode("append").parquet(path)


def queue_stream_writer(messages: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
                        path: str | None = None, value: str = "value",
                        headers: list[str] | None = None) -> DataStreamWriter:
    """A stream writer publishing ``value`` to ``topic`` (start it with a trigger)."""
    if servers:
        return (messages.select(F.col(value).cast("string").alias("value"), provenance_headers(headers or []).alias("headers"))
                .writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("kafka.acks", "all").option("topic", topic)
                .option("checkpointLocation", checkpoint))
    return (queue_records(messages, topic, value, headers).writeStream.format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint))
