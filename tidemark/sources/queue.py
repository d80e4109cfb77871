"""Queue records as message payloads with provenance.

A queue record (topic, partition, offset, key, value, timestamp) becomes one row
with ``payload`` (the value as UTF-8 text), ``topic`` and ``origin`` =
``topic:partition:offset``, which names the record uniquely and stays the same
on replay.  Records of a topic log written by a stream have no offset; their origin is
``topic:file:row``, the place in the log where the record was committed.  The key is dropped.  The same projection serves a live Kafka
stream, a batch read of a topic, and a captured table of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import stream_path

QUEUE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def queue_payloads(records: DataFrame, logged: Column | None = None) -> DataFrame:
    """Project Kafka-shaped records to ``origin, topic, payload`` plus ordering columns.

    ``logged`` is the origin of records without an offset.
    """
    origin = F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    return records.select(
        (origin if logged is None else F.when(F.col("offset").isNotNull(), origin).otherwise(logged)).alias("origin"),
        "topic",
        F.col("value").cast("string").alias("payload"),
        "partition",
        "offset",
        F.col("timestamp").alias("queued_at"),
    )


def read_queue_table(
    spark: SparkSession,
    path: str,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Queue records stored as Parquet (one file or a folder), read as a batch or a replayable stream.

    The file source records the files it has taken in the query checkpoint.
    """
    if stream:
        reader = spark.readStream.schema(QUEUE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        records = reader.parquet(stream_path(spark, path))
    else:
        records = spark.read.schema(QUEUE_SCHEMA).parquet(path)
    place = records.metadataColumn("_metadata")
    logged = F.concat_ws(":", "topic", place["file_name"], place["row_index"].cast("string"))
    return queue_payloads(records, logged)


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    stream: bool = True,
    max_offsets_per_trigger: int | None = 5_000_000,
    **options: str,
) -> DataFrame:
    """A Kafka topic through Spark's Kafka connector (needs its package on the classpath).

    Offsets are tracked in the query checkpoint, so a restarted stream resumes
    where it stopped and replays only uncommitted records.  A micro-batch takes
    at most ``max_offsets_per_trigger`` records, which bounds what one batch
    keeps in memory while it is indexed.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if stream:
        reader = reader.option("startingOffsets", options.pop("startingOffsets", "earliest"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return queue_payloads(reader.load())
