"""Queries over the captured topic feed: filtering, stamping, relaying and replay.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Queries
that run a streaming job read the captured table as a file stream, run it to
the end of the available input, and read back what the job published, from
folders under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import times
from tidemark.functions.topics import matches_topic
from tidemark.operators import stream_dialect as sd
from tidemark.session import read_table, table_path, work_dir
from tidemark.sinks import keyed
from tidemark.sinks.logs import archive_lines, write_log_files
from tidemark.sinks.queue import header, write_queue as publish
from tidemark.sources.feed import read_feed_table
from tidemark.sources.logs import read_log_files
from tidemark.sources.queue import read_queue_table
from tidemark.plans.readings_queries import chained_sessions, sessions_of
from tidemark.streaming import relay, silence, views
from tidemark.plans.sql_common import STREAM_BASE, with_ctes
from tidemark.plans.readings_queries import LATEST_READING_PER_DEVICE_SQL

AVAILABLE_NOW = {"availableNow": True}


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def feed_stream(spark: SparkSession, tables_dir: str, topic_filter: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return read_feed_table(spark, table_path(tables_dir, "feed_captures"), topic_filter, stream=True,
                           max_files_per_trigger=max_files_per_trigger)


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """A topic log folder as ``capture_id, token_pos, topic, value`` (provenance from headers)."""
    recs = spark.read.parquet(path)
    return recs.select(
        header("capture_id").cast("bigint").alias("capture_id"),
        header("token_pos").cast("int").alias("token_pos"),
        "topic",
        F.col("value").cast("string").alias("value"),
    )


def filter_topics(spark: SparkSession, tables_dir: str, topic_filter: str = "AIR/#") -> DataFrame:
    """Feed rows whose topic matches a wildcard filter; repeated rows kept."""
    feed = read_table(spark, tables_dir, "feed_captures")
    return feed.filter(matches_topic(F.col("topic"), topic_filter)).select("capture_id", "topic")


def stamp(tokens: DataFrame, time_col: str = "received_at", text: str = "value") -> DataFrame:
    """Append ``|date=YYYY-MM-DD|time=HH:MM:SS`` (UTC, fraction dropped) to each message."""
    wall = times.utc_wall_clock(F.col(time_col)).cast("string")
    return tokens.withColumn(
        "stamped",
        F.concat(F.col(text), F.lit("|date="), F.substring(wall, 1, 10), F.lit("|time="), F.substring(wall, 12, 8)),
    )


def stamp_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed token with its capture time appended as date and time fields."""
    feed = read_table(spark, tables_dir, "feed_captures")
    tokens = feed.select("capture_id", "received_at", F.posexplode(sd.message_tokens(F.col("payload"))).alias(
        "token_pos", "value"))
    return stamp(tokens).select("capture_id", "token_pos", "stamped")


def relay_feed_to_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the relay over the captured feed as a stream and read back the queue topic."""
    base = work_dir(spark, "relay")
    q = relay.start_relay(feed_stream(spark, tables_dir), f"{base}/checkpoint", path=f"{base}/topic",
                          trigger=AVAILABLE_NOW)
    run_to_end(q)
    return read_topic_log(spark, f"{base}/topic")


def replay_messages(feed: DataFrame, topic_filter: str = "AIR/#") -> DataFrame:
    """Relayable tokens, stamped with capture time when they lack a date or time field."""
    tokens = relay.relay_tokens(feed, topic_filter).filter(F.col("value") != "")
    parsed = sd.parse_single_messages(tokens, "value")
    keys = F.transform(F.col("entries"), lambda e: e["key"])
    dated = ~F.col("bad_pair") & F.array_contains(keys, "date") & F.array_contains(keys, "time")
    stamped = stamp(parsed)
    return stamped.select("capture_id", "token_pos", F.when(dated, F.col("value")).otherwise(F.col("stamped")).alias("value"))


def replay_stamped_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish relayable feed messages, stamped where needed, and read back the topic."""
    path = f"{work_dir(spark, 'replay')}/topic"
    publish(replay_messages(read_table(spark, tables_dir, "feed_captures")), relay.QUEUE_TOPIC, path=path,
            headers=["capture_id", "token_pos"])
    return read_topic_log(spark, path).select("capture_id", "token_pos", "value")


def read_feed_stream(spark: SparkSession, tables_dir: str, topic_filter: str = "AIR/#") -> DataFrame:
    """The feed as a stream filtered at the source; written out and read back."""
    base = work_dir(spark, "feed")
    stream = feed_stream(spark, tables_dir, topic_filter).select("topic", "payload", "origin", "received_at")
    q = (stream.writeStream.format("parquet").option("path", f"{base}/out")
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(f"{base}/out")


def write_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the relay's tokens to the queue topic and read back what it holds."""
    path = f"{work_dir(spark, 'queue')}/topic"
    tokens = relay.relay_tokens(read_table(spark, tables_dir, "feed_captures"))
    publish(tokens, relay.QUEUE_TOPIC, path=path, headers=["capture_id", "token_pos"])
    recs = spark.read.parquet(path)
    return recs.select(F.col("value").cast("string").alias("value"), "topic")


def topic_volume_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming count of feed rows and message tokens per topic and minute."""
    base = work_dir(spark, "volume")
    q = views.start_topic_volume(feed_stream(spark, tables_dir), f"{base}/table", f"{base}/checkpoint",
                                 trigger=AVAILABLE_NOW)
    run_to_end(q)
    return keyed.latest_by_key(spark, f"{base}/table", views.VOLUME_KEY)


def stream_latest_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest accepted reading per device, maintained by a stateful stream over the queue."""
    base = work_dir(spark, "latest")
    stream = read_queue_table(spark, table_path(tables_dir, "queue_records"), stream=True)
    q = views.start_latest_per_device(stream, f"{base}/table", f"{base}/checkpoint", trigger=AVAILABLE_NOW)
    run_to_end(q)
    return keyed.latest_by_key(spark, f"{base}/table", views.LATEST_KEY)


def device_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per device over the queue consumed as a stream.

    The stream appends accepted readings to a reading log exactly once; the
    sessions are then split over everything ingested, so a late reading lands
    in its correct session however late it arrived.
    """
    base = work_dir(spark, "sessions")
    stream = read_queue_table(spark, table_path(tables_dir, "queue_records"), stream=True)
    run_to_end(views.start_reading_log(stream, f"{base}/readings", f"{base}/checkpoint", trigger=AVAILABLE_NOW))
    reads = views.distinct_logged_readings(spark.read.parquet(f"{base}/readings"))
    return sessions_of(reads.filter(F.col("device_id").isNotNull()), gap_minutes)


def device_sessions_live(spark: SparkSession, tables_dir: str, lateness: str = "5 days", gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per device, maintained while the queue is consumed as a stream.

    A late reading may extend a session or join two, up to ``lateness`` after its event time.
    """
    base = work_dir(spark, "live-sessions")
    stream = read_queue_table(spark, table_path(tables_dir, "queue_records"), stream=True)
    run_to_end(views.start_device_activity(stream, f"{base}/activity", f"{base}/checkpoint", gap_minutes, lateness, trigger=AVAILABLE_NOW))
    return chained_sessions(views.read_activity(spark, f"{base}/activity"), gap_minutes)


def archive_feed_to_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed's messages under ``AIR/#`` as one log file a day, and read the files back."""
    folder = work_dir(spark, "feed-archive")
    write_log_files(archive_lines(read_feed_table(spark, table_path(tables_dir, "feed_captures"))), folder)
    return read_log_files(spark, folder).select("file_name", "line_no", F.col("payload").alias("line"))


def device_offline_alerts(spark: SparkSession, tables_dir: str, silence_hours: float = 6.0) -> DataFrame:
    """Every time that a device fell silent while the queue was read as a stream, and when it was heard from again."""
    base = work_dir(spark, "silences")
    stream = read_queue_table(spark, table_path(tables_dir, "queue_records"), stream=True)
    run_to_end(silence.start_alerts(stream, f"{base}/alerts", f"{base}/checkpoint", silence_hours, trigger=AVAILABLE_NOW))
    return silence.read_silences(spark, f"{base}/alerts")


# ---------------------------------------------------------------- reference SQL (DuckDB)


# Reference SQL: filter_topics.
FILTER_TOPICS_SQL = (
    """
        SELECT capture_id, topic FROM feed_captures WHERE topic = 'AIR' OR starts_with(topic, 'AIR/')
    """
)

# Reference SQL: stamp_messages.
STAMP_MESSAGES_SQL = (
    """
        SELECT capture_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS token_pos,
          unnest(toks) || '|date=' || strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d')
            || '|time=' || strftime(received_at AT TIME ZONE 'UTC', '%H:%M:%S') AS stamped
        FROM (SELECT capture_id, received_at,
                CASE WHEN payload = '' THEN [''] WHEN rtrim(payload, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(payload, ' '), ' ') END AS toks
              FROM feed_captures)
    """
)

# Reference SQL: relay_feed_to_queue.
RELAY_FEED_TO_QUEUE_SQL = (
    """
        SELECT capture_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS token_pos,
          'readings' AS topic, unnest(toks) AS value
        FROM (SELECT capture_id,
                CASE WHEN payload = '' THEN [''] WHEN rtrim(payload, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(payload, ' '), ' ') END AS toks
              FROM feed_captures WHERE topic = 'AIR' OR starts_with(topic, 'AIR/'))
    """
)

# Reference SQL: write_queue.
WRITE_QUEUE_SQL = (
    "SELECT value, topic FROM (" + RELAY_FEED_TO_QUEUE_SQL + ")"
)

# Reference SQL: device_sessions.
DEVICE_SESSIONS_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT device_id, min(wall) AS session_start, max(wall) AS session_end, count(*) AS n_readings
           FROM (SELECT device_id, wall, sum(new) OVER (PARTITION BY device_id ORDER BY wall
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
                 FROM (SELECT device_id, wall, CASE WHEN lag(wall) OVER (PARTITION BY device_id ORDER BY wall) IS NULL
                         OR wall - lag(wall) OVER (PARTITION BY device_id ORDER BY wall) > INTERVAL 30 MINUTE
                         THEN 1 ELSE 0 END AS new
                       FROM reads WHERE device_id IS NOT NULL))
           GROUP BY device_id, sid""",
    )
)

# Reference SQL: device_sessions_live.
DEVICE_SESSIONS_LIVE_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT device_id, min(wall) AS session_start, max(wall) AS session_end, count(*) AS n_readings
           FROM (SELECT device_id, wall, sum(new) OVER (PARTITION BY device_id ORDER BY wall
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
                 FROM (SELECT device_id, wall, CASE WHEN lag(wall) OVER (PARTITION BY device_id ORDER BY wall) IS NULL
                         OR wall - lag(wall) OVER (PARTITION BY device_id ORDER BY wall) > INTERVAL 30 MINUTE
                         THEN 1 ELSE 0 END AS new
                       FROM (SELECT DISTINCT device_id, wall, message FROM acc WHERE device_id IS NOT NULL
                             AND queued_at <= CAST(wall AS TIMESTAMPTZ) + INTERVAL 5 DAY)))
           GROUP BY device_id, sid""",
    )
)

# Reference SQL: topic_volume_per_minute.
TOPIC_VOLUME_PER_MINUTE_SQL = (
    """
        SELECT topic, date_trunc('minute', received_at AT TIME ZONE 'UTC') AS window_start, count(*) AS n_rows,
          sum(CASE WHEN payload = '' THEN 1 WHEN rtrim(payload, ' ') = '' THEN 0
                   ELSE len(string_split(rtrim(payload, ' '), ' ')) END) AS n_messages
        FROM feed_captures GROUP BY 1, 2
    """
)

# Reference SQL: read_feed_stream.
READ_FEED_STREAM_SQL = (
    """
        SELECT topic, payload, 'feed:' || CAST(capture_id AS VARCHAR) AS origin, received_at
        FROM feed_captures WHERE topic = 'AIR' OR starts_with(topic, 'AIR/')
    """
)


# Reference SQL: stream_latest_per_device.
STREAM_LATEST_PER_DEVICE_SQL = (
    LATEST_READING_PER_DEVICE_SQL
)
