"""Queries over queue records under the stream dialect.

Each function takes ``(spark, tables_dir)``, reads the captured tables from that
folder and returns a DataFrame; none collects anything to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import geo, times
from tidemark.operators import documents as docs
from tidemark.operators import stream_dialect as sd
from tidemark.plans import jobs
from tidemark.session import table_path, work_dir
from tidemark.streaming import indexing
from tidemark.sources.queue import read_queue_table
from tidemark.plans.sql_common import STREAM_BASE, with_ctes


def queue_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_queue_table(spark, table_path(tables_dir, "queue_records"))


def parsed_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sd.parse_messages(queue_payloads(spark, tables_dir))


def queue_verdicts(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    return sd.add_verdicts(parsed_queue(spark, tables_dir), zone)


def read_queue_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue records as payload text with topic and origin; the key is dropped."""
    return queue_payloads(spark, tables_dir).select("origin", "topic", "payload")


def split_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated message token of each queue payload."""
    return sd.split_messages(queue_payloads(spark, tables_dir)).select("origin", "token_pos", "message")


def parse_stream_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key/value fields of each message; filler entries carry a NULL value."""
    return sd.field_rows(parsed_queue(spark, tables_dir)).select("origin", "token_pos", "key", "value", "is_filler")


def _infer(spark: SparkSession, tables_dir: str, float32: bool) -> DataFrame:
    rows = sd.field_rows(parsed_queue(spark, tables_dir))
    entry = F.struct("key", "value", "is_filler")
    num = sd.entry_number(entry, float32)
    return rows.select(
        "origin",
        "token_pos",
        "key",
        num.alias("num_value"),
        F.when(num.isNull(), F.col("value")).alias("str_value"),
    )


def infer_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each field value as a double when the JVM float grammar reads it, else as text."""
    return _infer(spark, tables_dir, float32=False)


def infer_values_float32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``infer_values`` with numbers rounded to the nearest 32-bit float."""
    return _infer(spark, tables_dir, float32=True)


def require_stream_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of gps_lat, gps_lon, date, time each message lacks."""
    parsed = parsed_queue(spark, tables_dir).filter(~F.col("bad_pair"))
    keys = F.transform(F.col("entries"), lambda e: e["key"])
    missing = F.filter(F.array(*[F.lit(k) for k in sd.REQUIRED_KEYS]), lambda k: ~F.array_contains(keys, k))
    return parsed.select("origin", "token_pos", missing.alias("missing")).withColumn("ok", F.size("missing") == 0)


def add_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lat,lon`` text in decimal degrees for messages whose coordinates are numbers."""
    parsed = parsed_queue(spark, tables_dir).filter(~F.col("bad_pair"))
    f = sd.fields_map(F.col("entries"))
    lat = sd.field_number(f, "gps_lat")
    lon = sd.field_number(f, "gps_lon")
    return (
        parsed.select("origin", "token_pos", lat.alias("lat"), lon.alias("lon"))
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select(
            "origin",
            "token_pos",
            geo.location_text(geo.dm_to_degrees(F.col("lat")), geo.dm_to_degrees(F.col("lon"))).alias("location"),
        )
    )


def add_zoned_datetime(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """ISO datetime with the zone's offset from each message's date and time fields."""
    parsed = parsed_queue(spark, tables_dir).filter(~F.col("bad_pair"))
    f = sd.fields_map(F.col("entries"))
    has_both = F.array_contains(F.map_keys(f), "date") & F.array_contains(F.map_keys(f), "time")
    text = times.zoned_datetime_text(sd.field_text(f, "date"), sd.field_text(f, "time"), zone)
    return (
        parsed.select("origin", "token_pos", has_both.alias("has_both"), text.alias("datetime"))
        .filter("has_both")
        .drop("has_both")
    )


def quarantine_stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message the stream dialect cannot index, with its text and first reason."""
    return sd.rejected(queue_verdicts(spark, tables_dir)).select(
        "origin", "token_pos", F.col("message").alias("payload"), "reject_reason"
    )


def index_rejects_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages by reason, device and day, to find devices that send malformed ones.

    A rejected message may have no readable time, so the day is that of its arrival at the queue.
    """
    day = times.utc_wall_clock(F.col("queued_at")).cast("date").alias("day")
    return sd.rejected(queue_verdicts(spark, tables_dir)).groupBy("device_id", day, "reject_reason").agg(F.count(F.lit(1)).alias("n_rejected"))


def repair_stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages that could be indexed after all, with the place and time they were given.

    Repaired documents join the index ``sensor-geo`` of a store; the others stay in its rejects.
    """
    store = work_dir(spark, "repair")
    jobs.repair_rejects(queue_payloads(spark, tables_dir), store)
    schema = "origin STRING, token_pos INT, device_id STRING, reject_reason STRING, location STRING, datetime STRING"
    return docs.read_committed(spark, store, "docs", schema).drop("index_name")


def merge_derived_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records as key/value text rows with derived location and datetime."""
    acc = sd.accepted(queue_verdicts(spark, tables_dir))
    merged = sd.merged_entries(F.col("entries"), F.col("location"), F.col("datetime"))
    return acc.select("origin", "token_pos", F.inline(merged)).select(
        "origin",
        "token_pos",
        "key",
        F.when(F.col("is_filler"), F.lit("0")).otherwise(F.col("value")).alias("value"),
    )


def to_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records serialised as flat JSON objects."""
    docs = sd.add_documents(sd.accepted(queue_verdicts(spark, tables_dir)))
    return docs.select("origin", "token_pos", "doc")


def add_document_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A replay-stable id for every message token."""
    msgs = sd.split_messages(queue_payloads(spark, tables_dir))
    return msgs.select(
        "origin", "token_pos", sd.document_id(F.col("origin"), F.col("token_pos"), F.col("message")).alias("doc_id")
    )


def indexed_queue_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted queue messages as documents of index ``sensor-geo`` (all columns)."""
    return sd.add_documents(sd.accepted(queue_verdicts(spark, tables_dir)))


def index_queue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream indexer over the captured queue and read back the documents it wrote.

    The queue table is read as a file stream; each micro-batch is parsed once,
    its documents appended to a fresh store (with their origin, place and time)
    and its rejects to the store's reject folder.
    """
    base = work_dir(spark, "index")
    stream = read_queue_table(spark, table_path(tables_dir, "queue_records"), stream=True)
    query = indexing.start_index_stream(stream, f"{base}/store", f"{base}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return indexing.read_indexed(spark, f"{base}/store")


def reading_place_and_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when each accepted reading was taken, and its PM2.5 value."""
    acc = sd.accepted(queue_verdicts(spark, tables_dir))
    return acc.select(
        "origin",
        "token_pos",
        "device_id",
        "location",
        "datetime",
        sd.field_number(F.col("fields"), "s_d0").alias("s_d0"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


# Reference SQL: read_queue_records.
READ_QUEUE_RECORDS_SQL = (
    with_ctes(STREAM_BASE, "SELECT origin, topic, payload FROM rec")
)

# Reference SQL: split_messages.
SPLIT_MESSAGES_SQL = (
    with_ctes(STREAM_BASE, "SELECT origin, token_pos, message FROM msg")
)

# Reference SQL: parse_stream_fields.
PARSE_STREAM_FIELDS_SQL = (
    with_ctes(STREAM_BASE, "SELECT origin, token_pos, key, value, is_filler FROM fld")
)

# Reference SQL: infer_values.
INFER_VALUES_SQL = (
    with_ctes(
        STREAM_BASE,
        "SELECT origin, token_pos, key, num AS num_value, CASE WHEN num IS NULL THEN value END AS str_value FROM fld",
    )
)

# Reference SQL: add_location.
ADD_LOCATION_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT origin, token_pos,
             printf('%.6f', round(trunc(lat_raw) + (lat_raw - trunc(lat_raw)) * 100 / 60, 6)) || ',' ||
             printf('%.6f', round(trunc(lon_raw) + (lon_raw - trunc(lon_raw)) * 100 / 60, 6)) AS location
           FROM agg WHERE lat_raw IS NOT NULL AND lon_raw IS NOT NULL""",
    )
)

# Reference SQL: add_zoned_datetime.
ADD_ZONED_DATETIME_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT origin, token_pos, strftime(wall, '%Y-%m-%dT%H:%M:%S') || '+0000' AS datetime
           FROM parts WHERE has_date AND has_time""",
    )
)

# Reference SQL: quarantine_stream_rejects.
QUARANTINE_STREAM_REJECTS_SQL = (
    with_ctes(
        STREAM_BASE,
        "SELECT origin, token_pos, message AS payload, reject_reason FROM verdict WHERE reject_reason IS NOT NULL",
    )
)

# Reference SQL: reading_place_and_time.
READING_PLACE_AND_TIME_SQL = (
    with_ctes(
        STREAM_BASE, "SELECT origin, token_pos, device_id, location, datetime, s_d0 FROM acc"
    )
)

# Reference SQL: require_stream_fields.
REQUIRE_STREAM_FIELDS_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT m.origin, m.token_pos,
             list_filter(['gps_lat', 'gps_lon', 'date', 'time'], lambda k: NOT list_contains(coalesce(f.keys, []), k)) AS missing,
             len(list_filter(['gps_lat', 'gps_lon', 'date', 'time'], lambda k: NOT list_contains(coalesce(f.keys, []), k))) = 0 AS ok
           FROM msgs m LEFT JOIN (SELECT origin, token_pos, list(key) AS keys FROM fld GROUP BY 1, 2) f
             ON m.origin = f.origin AND m.token_pos = f.token_pos
           WHERE NOT m.bad_pair""",
    )
)

# Reference SQL: infer_values_float32.
INFER_VALUES_FLOAT32_SQL = (
    with_ctes(
        STREAM_BASE,
        r"""SELECT origin, token_pos, key,
             CASE WHEN is_filler THEN 0.0 WHEN num IS NOT NULL THEN
               CAST(TRY_CAST(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                            '[fFdD]$', '') AS FLOAT) AS DOUBLE) END AS num_value,
             CASE WHEN num IS NULL THEN value END AS str_value
           FROM fld""",
    )
)

# Reference SQL: merge_derived_fields.
MERGE_DERIVED_FIELDS_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT f.origin, f.token_pos, f.key, CASE WHEN f.is_filler THEN '0' ELSE f.value END AS value
           FROM acc a JOIN fld f ON a.origin = f.origin AND a.token_pos = f.token_pos
           WHERE f.key NOT IN ('location', 'datetime')
           UNION ALL SELECT origin, token_pos, 'location', location FROM acc
           UNION ALL SELECT origin, token_pos, 'datetime', datetime FROM acc""",
    )
)
