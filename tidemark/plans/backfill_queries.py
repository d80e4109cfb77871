"""Queries over archived log lines under the batch dialect, and the backfill job.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  The
backfill itself (``tidemark.plans.jobs.backfill``) writes to a document store;
the queries here that show a store's content run it into a fresh folder under
the session's shared checkpoint folder and read the result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import geo, numbers, times
from tidemark.operators import batch_dialect as bd
from tidemark.operators import documents as docs
from tidemark.plans import jobs
from tidemark.session import read_table, table_path, work_dir
from tidemark.sources.logs import read_logs as _read_logs
from tidemark.plans.sql_common import BATCH_BASE, with_ctes


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_logs(spark, table_path(tables_dir, "log_lines"))


def parsed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.parse_lines(archive(spark, tables_dir))


def backfill_records(spark: SparkSession, tables_dir: str, prefix: str = "analysis-") -> DataFrame:
    return bd.backfill_records(archive(spark, tables_dir), prefix)


def read_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived line with file path, file name, line number and topic prefix."""
    return archive(spark, tables_dir)


def parse_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key/value fields of each line under the batch dialect."""
    return bd.field_rows(parsed_archive(spark, tables_dir)).select("file_path", "line_no", "key", "value")


def cast_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``s_*`` field as a double, with ``ok`` false when it is not a number."""
    rows = bd.field_rows(parsed_archive(spark, tables_dir)).filter(F.col("key").startswith(bd.SENSOR_PREFIX))
    value = numbers.py_double(F.col("value"))
    return rows.select("file_path", "line_no", F.col("key").alias("channel"), value.alias("value")).withColumn(
        "ok", F.col("value").isNotNull()
    )


def require_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of gps_lat, gps_lon, gps_alt, date, time each line lacks."""
    parsed = parsed_archive(spark, tables_dir)
    keys = F.transform(F.col("entries"), lambda e: e["key"])
    missing = F.filter(F.array(*[F.lit(k) for k in bd.REQUIRED_KEYS]), lambda k: ~F.array_contains(keys, k))
    return parsed.select("file_path", "line_no", missing.alias("missing")).withColumn("ok", F.size("missing") == 0)


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_archive(spark, tables_dir).withColumn("fields", F.map_from_entries("entries"))


def default_altitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Altitude of each line with a gps_alt field; 0 when the text holds no digit."""
    alt_text = F.try_element_at(F.col("fields"), F.lit("gps_alt"))
    return (
        _fields(spark, tables_dir)
        .filter(F.array_contains(F.map_keys("fields"), "gps_alt"))
        .select("file_path", "line_no", bd.altitude(alt_text).alias("alt"))
        .withColumn("ok", F.col("alt").isNotNull())
    )


def cast_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The GPS fix flag of every line with fields, as an integer."""
    fix = numbers.py_int(F.try_element_at(F.col("fields"), F.lit("gps_fix")))
    return (
        _fields(spark, tables_dir)
        .filter(F.size("entries") > 0)
        .select("file_path", "line_no", fix.alias("gps_fix"))
        .withColumn("ok", F.col("gps_fix").isNotNull())
    )


def normalize_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude, longitude and altitude converted from DD.MMmmmm to decimal degrees."""
    f = F.col("fields")
    lat = numbers.py_double(F.try_element_at(f, F.lit("gps_lat")))
    lon = numbers.py_double(F.try_element_at(f, F.lit("gps_lon")))
    alt = bd.altitude(F.try_element_at(f, F.lit("gps_alt")))
    rows = _fields(spark, tables_dir).select("file_path", "line_no", lat.alias("lat"), lon.alias("lon"), alt.alias("alt"))
    return rows.filter(
        numbers.is_finite(F.col("lat")) & numbers.is_finite(F.col("lon")) & numbers.is_finite(F.col("alt"))
    ).select(
        "file_path",
        "line_no",
        geo.dm_to_degrees(F.col("lat")).alias("lat"),
        geo.dm_to_degrees(F.col("lon")).alias("lon"),
        geo.dm_to_degrees(F.col("alt")).alias("alt"),
    )


def add_local_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict zoneless ISO datetime of every line with date and time fields."""
    f = F.col("fields")
    keys = F.map_keys(f)
    wall = times.local_wall_clock(F.try_element_at(f, F.lit("date")), F.try_element_at(f, F.lit("time")))
    return (
        _fields(spark, tables_dir)
        .filter(F.array_contains(keys, "date") & F.array_contains(keys, "time"))
        .select("file_path", "line_no", times.iso_text(wall).alias("datetime"))
    )


def add_index_name(spark: SparkSession, tables_dir: str, prefix: str = "analysis-") -> DataFrame:
    """The analysis index each log file is routed to."""
    files = read_table(spark, tables_dir, "log_lines").select("file_path").distinct()
    name = F.substring_index(F.col("file_path"), "/", -1)
    return files.select("file_path", name.alias("file_name"), bd.index_name_of(name, prefix).alias("index_name"))


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-based line numbers per index, in file then line order, over every line."""
    lines = archive(spark, tables_dir).withColumn("index_name", bd.index_name_of(F.col("file_name")))
    return bd.number_lines(lines).select("file_path", "line_no", "index_name", "doc_id")


def quarantine_backfill_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line the batch dialect rejects, with the line and its first reason."""
    rec = bd.add_verdicts(parsed_archive(spark, tables_dir))
    return rec.filter(F.col("reject_reason").isNotNull()).select(
        "file_path", "line_no", F.col("payload").alias("line"), "reject_reason"
    )


def backfill_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, accepted and rejected lines, and the index it loads."""
    return jobs.load_report(bd.add_verdicts(parsed_archive(spark, tables_dir)))


def index_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per analysis index: files routed to it, accepted documents, and datetime span."""
    rec = bd.add_verdicts(parsed_archive(spark, tables_dir))
    ok = F.col("reject_reason").isNull()
    per_file = rec.filter(F.col("index_name").isNotNull()).groupBy("index_name", "file_path").agg(
        F.count_if(ok).alias("n_docs"),
        F.min(F.when(ok, F.col("datetime"))).alias("min_datetime"),
        F.max(F.when(ok, F.col("datetime"))).alias("max_datetime"),
    )
    return per_file.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_docs").cast("bigint").alias("n_docs"),
        F.min("min_datetime").alias("min_datetime"),
        F.max("max_datetime").alias("max_datetime"),
    )


def _accepted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec = backfill_records(spark, tables_dir)
    return rec.filter(F.col("reject_reason").isNull()).select(
        "index_name", F.col("doc_id").cast("string").alias("doc_id"), "doc"
    )


def bulk_load_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the backfill's documents to an empty store and read the store back."""
    target = work_dir(spark, "bulk-load")
    docs.bulk_load(_accepted_documents(spark, tables_dir), target)
    return docs.read_current(spark, target).select("index_name", "doc_id", "doc")


def replace_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after replacing every index the archive names by the backfill's documents."""
    store, prior = work_dir(spark, "replace"), read_table(spark, tables_dir, "doc_versions")
    replaced = add_index_name(spark, tables_dir).filter(F.col("index_name").isNotNull()).select("index_name")
    docs.replace_indexes(_accepted_documents(spark, tables_dir), replaced.distinct(), store)
    return docs.read_current(spark, store, prior).select("index_name", "doc_id", "doc")


def backfill_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the backfill over the whole archive into a store holding the prior versions."""
    store = work_dir(spark, "backfill")
    prior = read_table(spark, tables_dir, "doc_versions")
    jobs.backfill(spark, archive(spark, tables_dir), store)
    return docs.read_current(spark, store, prior=prior).select("index_name", "doc_id", "doc")


# ---------------------------------------------------------------- reference SQL (DuckDB)


# Reference SQL: read_logs.
READ_LOGS_SQL = (
    """
        SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name, line_no,
          CASE WHEN strpos(line, ' |') > 0 THEN substr(line, 1, strpos(line, ' |') - 1) END AS topic, line AS payload
        FROM log_lines
    """
)

# Reference SQL: add_index_name.
ADD_INDEX_NAME_SQL = (
    with_ctes(
        BATCH_BASE, "SELECT DISTINCT file_path, file_name, index_name FROM named"
    )
)

# Reference SQL: number_lines.
NUMBER_LINES_SQL = (
    with_ctes(
        BATCH_BASE,
        """SELECT file_path, line_no, index_name,
             CASE WHEN index_name IS NOT NULL THEN
               row_number() OVER (PARTITION BY index_name ORDER BY file_path, line_no) END AS doc_id
           FROM named""",
    )
)

# Reference SQL: parse_log_fields.
PARSE_LOG_FIELDS_SQL = (
    with_ctes(BATCH_BASE, "SELECT file_path, line_no, key, value FROM lfld")
)

# Reference SQL: cast_sensors.
CAST_SENSORS_SQL = (
    with_ctes(
        BATCH_BASE,
        """SELECT file_path, line_no, key AS channel, num AS value, num IS NOT NULL AS ok
           FROM lnum WHERE key LIKE 's\\_%' ESCAPE '\\'""",
    )
)

# Reference SQL: default_altitude.
DEFAULT_ALTITUDE_SQL = (
    with_ctes(
        BATCH_BASE,
        """SELECT file_path, line_no, CASE WHEN NOT regexp_matches(value, '[0-9]') THEN 0.0 ELSE num END AS alt,
             (CASE WHEN NOT regexp_matches(value, '[0-9]') THEN 0.0 ELSE num END) IS NOT NULL AS ok
           FROM lnum WHERE key = 'gps_alt'""",
    )
)

# Reference SQL: cast_fix.
CAST_FIX_SQL = (
    with_ctes(
        BATCH_BASE, "SELECT file_path, line_no, gps_fix, gps_fix IS NOT NULL AS ok FROM lagg"
    )
)

# Reference SQL: add_local_datetime.
ADD_LOCAL_DATETIME_SQL = (
    with_ctes(
        BATCH_BASE,
        """SELECT v.file_path, v.line_no, v.datetime FROM lverdict v JOIN lagg a
             ON v.file_path = a.file_path AND v.line_no = a.line_no WHERE a.has_date AND a.has_time""",
    )
)

# Reference SQL: quarantine_backfill_rejects.
QUARANTINE_BACKFILL_REJECTS_SQL = (
    with_ctes(
        BATCH_BASE,
        "SELECT file_path, line_no, line, reject_reason FROM lverdict WHERE reject_reason IS NOT NULL",
    )
)

# Reference SQL: backfill_load_report.
BACKFILL_LOAD_REPORT_SQL = (
    with_ctes(
        BATCH_BASE,
        """SELECT file_path, any_value(index_name) AS index_name, count(*) AS n_lines,
             count(*) FILTER (WHERE reject_reason IS NULL) AS n_accepted,
             count(*) FILTER (WHERE reject_reason IS NOT NULL) AS n_rejected
           FROM lverdict GROUP BY file_path""",
    )
)

# Reference SQL: index_document_counts.
INDEX_DOCUMENT_COUNTS_SQL = (
    with_ctes(
        BATCH_BASE,
        """SELECT index_name, count(DISTINCT file_path) AS n_files,
             count(*) FILTER (WHERE reject_reason IS NULL) AS n_docs,
             min(datetime) FILTER (WHERE reject_reason IS NULL) AS min_datetime,
             max(datetime) FILTER (WHERE reject_reason IS NULL) AS max_datetime
           FROM lverdict WHERE index_name IS NOT NULL GROUP BY index_name""",
    )
)

# Reference SQL: require_log_fields.
REQUIRE_LOG_FIELDS_SQL = (
    with_ctes(
        BATCH_BASE,
        """SELECT l.file_path, l.line_no,
             list_filter(['gps_lat', 'gps_lon', 'gps_alt', 'date', 'time'],
                         lambda k: NOT list_contains(coalesce(f.keys, []), k)) AS missing,
             len(list_filter(['gps_lat', 'gps_lon', 'gps_alt', 'date', 'time'],
                             lambda k: NOT list_contains(coalesce(f.keys, []), k))) = 0 AS ok
           FROM lines l LEFT JOIN (SELECT file_path, line_no, list(key) AS keys FROM lfld GROUP BY 1, 2) f
             ON l.file_path = f.file_path AND l.line_no = f.line_no""",
    )
)

# Reference SQL: normalize_coordinates.
NORMALIZE_COORDINATES_SQL = (
    with_ctes(
        BATCH_BASE,
        """SELECT file_path, line_no,
             trunc(lat_raw) + (lat_raw - trunc(lat_raw)) * 100 / 60 AS lat,
             trunc(lon_raw) + (lon_raw - trunc(lon_raw)) * 100 / 60 AS lon,
             trunc(alt_raw) + (alt_raw - trunc(alt_raw)) * 100 / 60 AS alt
           FROM lagg WHERE isfinite(lat_raw) AND isfinite(lon_raw) AND isfinite(alt_raw)""",
    )
)
