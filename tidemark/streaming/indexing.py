"""Stream indexing: queue payloads → typed documents upserted into the store.

Every micro-batch is parsed once (kept in memory for the batch).  Its accepted
messages and its rejected ones, with their reason, are committed to the document
store together.  The query's name as a writer of the store is kept with its checkpoint, so a batch
replayed after a failure or restart takes the place of what its first attempt wrote, and of nothing else.
No step shuffles: each micro-batch is one narrow pass per output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import times
from tidemark.operators import documents as docs
from tidemark.operators import stream_dialect as sd

INDEX = "sensor-geo"
INDEXED_SCHEMA = "origin STRING, token_pos INT, index_name STRING, doc_id STRING, device_id STRING, location STRING, datetime STRING, doc STRING"


def typed_columns(zone: str) -> list:
    """The store's typed view of a document: its place, if it is one on Earth, and its instant."""
    valid = (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    instant = times.utc_instant(F.col("wall_clock") if times.is_utc(zone) else F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("wall_clock")))
    return [
        F.struct(F.when(valid, F.col("lat")).alias("lat"), F.when(valid, F.col("lon")).alias("lon")).alias("geo"),
        F.lit(None).cast("timestamp").alias("date"),
        instant.alias("event_time"),
    ]


def index_batch(payloads: DataFrame, store: str, writer: str, batch_id: int, index_name: str = INDEX, zone: str = "UTC",
                float32: bool = False) -> None:
    """Index one batch of payload rows (``origin``, ``payload`` …) into ``store``."""
    accepted = F.col("reject_reason").isNull()
    # Only what is written is kept for the second output, not the parsed fields.
    records = sd.add_documents(sd.stream_records(payloads, zone), index_name, float32).select(
        "origin", "token_pos", "reject_reason",
        F.when(~accepted, F.col("message")).alias("payload"),
        F.when(accepted, F.struct("doc_id", "doc", *typed_columns(zone), "device_id", "location", "datetime")).alias("content"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = sd.accepted(records).select(
            "content.doc_id",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.lit(0).cast("bigint").alias("seq"),
            "content.doc",
            F.current_timestamp().alias("written_at"),
            *[f"content.{c}" for c in docs.TYPED_COLUMNS],
            "origin", "token_pos", "content.device_id", "content.location", "content.datetime",
            F.lit(index_name).alias("index_name"),
        )
        rejects = sd.rejected(records).select("origin", "token_pos", "payload", "reject_reason")
        docs.write_batch(store, writer, batch_id, rows, rejects=rejects)
    finally:
        records.unpersist()


def read_indexed(spark: SparkSession, store: str) -> DataFrame:
    """The committed documents that this job wrote, with their origin, place and time."""
    return docs.read_committed(spark, store, "docs", INDEXED_SCHEMA)


def writer_name(spark: SparkSession, checkpoint: str) -> str:
    """A query's name as a writer of the store: made when it first starts, the same ever after."""
    path = f"{checkpoint.rstrip('/')}/writer"
    if not docs.exists(spark, f"{path}/_SUCCESS"):
        spark.range(1).select(F.lit(docs.new_writer("stream")).alias("name")).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema("name STRING").parquet(path).agg(F.min("name")).first()[0]


def start_index_stream(payload_stream: DataFrame, store: str, checkpoint: str,
                       index_name: str = INDEX, zone: str = "UTC", trigger: dict | None = None,
                       float32: bool = False) -> StreamingQuery:
    """Start or resume indexing a payload stream into ``store``.

    Any number of streams and other jobs may write to one store.  ``float32`` types numbers with 32 bits.
    """
    writer = writer_name(payload_stream.sparkSession, checkpoint)

    def each(batch: DataFrame, epoch: int) -> None:
        index_batch(batch, store, writer, epoch, index_name, zone, float32)

    return (
        payload_stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def indexed_rows(payloads: DataFrame, keep: tuple[str, ...] = (), index_name: str = INDEX,
                 zone: str = "UTC") -> DataFrame:
    """Accepted messages as document rows with place and time (batch or stream)."""
    docs_df = sd.add_documents(sd.accepted(sd.stream_records(payloads, zone)), index_name)
    return docs_df.select("origin", *keep, "token_pos", "index_name", "doc_id", "device_id", "location",
                          "datetime", "doc")
