"""The batch dialect: archived log lines → typed, validated backfill documents.

A line is ``<topic> |k=v|k=v…``.  It is split on ``|``; only segments holding
``=`` are fields, which drops the topic prefix, bare words and empty segments.
Each field segment is split on ``=`` keeping empty pieces: the key is the first
piece and the value the second (``note=`` → ``""``, ``pair=1=2`` → ``"1"``).
A repeated key keeps its last occurrence.  Values are text; only ``s_*``
channels, coordinates, altitude and the GPS fix flag are typed, by Python's
number grammar.

Everything is a per-row expression except ``number_lines``, which numbers the
lines of each index across its files (see there for how it scales).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import geo, numbers, times
from tidemark.operators.stream_dialect import let, last_wins

REQUIRED_KEYS = ("gps_lat", "gps_lon", "gps_alt", "date", "time")
SENSOR_PREFIX = "s_"

# Lines per numbering chunk: one task ranks at most this many lines.
LINES_PER_CHUNK = 1_000_000


def parse_line(line: Column) -> Column:
    """``(key, value)`` entries of a log line, last duplicate winning."""
    segs = F.filter(F.split(line, r"\|", -1), lambda s: F.instr(s, "=") > 0)
    entries = F.transform(
        segs,
        lambda s: let(
            F.split(s, "=", -1), lambda p: F.struct(F.get(p, 0).alias("key"), F.get(p, 1).alias("value"))
        ),
    )
    return last_wins(entries)


def parse_lines(lines: DataFrame, line: str = "payload") -> DataFrame:
    """Add ``entries`` behind a generator, so filters on them are not pushed below the parse."""
    return lines.select("*", F.inline(F.array(F.struct(parse_line(F.col(line)).alias("entries")))))


def field_rows(parsed: DataFrame, keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    return parsed.select(*keep, F.inline("entries"))


def index_name_of(file_name: Column, prefix: str = "analysis-") -> Column:
    """``prefix`` + the second ``-``-separated piece of a file name; NULL without a ``-``."""
    return F.when(F.instr(file_name, "-") > 0, F.concat(F.lit(prefix), F.get(F.split(file_name, "-", -1), 1)))


def has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def altitude(text: Column) -> Column:
    """0.0 when the text holds no ASCII digit, else its Python float (NULL if none)."""
    return F.when(text.isNull(), F.lit(None).cast("double")).when(~has_digit(text), F.lit(0.0)).otherwise(
        numbers.py_double(text)
    )


def sensor_values(fields: Column) -> Column:
    """``s_*`` channels of a fields map, each as its Python float (NULL when not one)."""
    return F.transform_values(
        F.map_filter(fields, lambda k, v: k.startswith(SENSOR_PREFIX)), lambda k, v: numbers.py_double(v)
    )


def add_verdicts(parsed: DataFrame, prefix: str = "analysis-") -> DataFrame:
    """Type each parsed line and give it its first reject reason (NULL = accepted).

    Reasons, first one kept: bad_file_name, bad_sensor, missing_field,
    bad_coordinate, bad_fix, bad_datetime.
    """
    df = parsed.withColumn("fields", F.map_from_entries("entries"))
    f = F.col("fields")

    def val(key: str) -> Column:
        return F.try_element_at(f, F.lit(key))

    df = df.select(
        "*",
        index_name_of(F.col("file_name"), prefix).alias("index_name"),
        sensor_values(f).alias("sensors"),
        F.array_except(F.array(*[F.lit(k) for k in REQUIRED_KEYS]), F.map_keys(f)).alias("missing"),
        numbers.py_double(val("gps_lat")).alias("lat_raw"),
        numbers.py_double(val("gps_lon")).alias("lon_raw"),
        altitude(val("gps_alt")).alias("alt_raw"),
        numbers.py_int(val("gps_fix")).alias("gps_fix"),
        times.local_wall_clock(val("date"), val("time")).alias("wall_clock"),
    )
    reason = (
        F.when(F.col("index_name").isNull(), F.lit("bad_file_name"))
        .when(F.exists(F.map_values("sensors"), lambda v: v.isNull()), F.lit("bad_sensor"))
        .when(F.size("missing") > 0, F.lit("missing_field"))
        .when(
            F.col("lat_raw").isNull() | F.col("lon_raw").isNull() | F.col("alt_raw").isNull(),
            F.lit("bad_coordinate"),
        )
        .when(F.col("gps_fix").isNull(), F.lit("bad_fix"))
        .when(F.col("wall_clock").isNull(), F.lit("bad_datetime"))
    )
    verdict = F.struct(
        geo.dm_to_degrees(F.col("lat_raw")).alias("lat"),
        geo.dm_to_degrees(F.col("lon_raw")).alias("lon"),
        geo.dm_to_degrees(F.col("alt_raw")).alias("alt"),
        times.iso_text(F.col("wall_clock")).alias("datetime"),
        reason.alias("reject_reason"),
    )
    # A generator, so that filters on the verdict do not evaluate it a second time below.
    return df.select("*", F.inline(F.array(verdict)))


def document_json(entries: Column, sensors: Column, lat: Column, lon: Column, alt: Column,
                  gps_fix: Column, datetime: Column) -> Column:
    """The backfill document: typed channels, converted coordinates, integer fix, datetime."""

    def member(e: Column) -> Column:
        k = e["key"]
        value = (
            F.when(k.startswith(SENSOR_PREFIX), F.try_element_at(sensors, k).cast("variant"))
            .when(k == "gps_lat", lat.cast("variant"))
            .when(k == "gps_lon", lon.cast("variant"))
            .when(k == "gps_alt", alt.cast("variant"))
            .when(k == "gps_fix", gps_fix.cast("variant"))
            .otherwise(e["value"].cast("variant"))
        )
        return F.struct(k.alias("key"), value.alias("value"))

    kept = F.transform(F.filter(entries, lambda e: e["key"] != "datetime"), member)
    stamped = F.concat(kept, F.array(F.struct(F.lit("datetime").alias("key"), datetime.cast("variant").alias("value"))))
    return F.to_json(F.map_from_entries(stamped))


def add_documents(verdicts: DataFrame) -> DataFrame:
    """Add the JSON ``doc`` (meaningful for accepted lines)."""
    return verdicts.withColumn(
        "doc",
        document_json(
            F.col("entries"), F.col("sensors"), F.col("lat"), F.col("lon"), F.col("alt"), F.col("gps_fix"),
            F.col("datetime"),
        ),
    )


def number_lines(lines: DataFrame, index_name: str = "index_name") -> DataFrame:
    """Add ``doc_id``: 1, 2, 3… within each index, in (file_path, line_no) order.

    One aggregate per file (map-side combined, so it is tiny) gives each file
    its line count and line-number range, and a running total over the files of
    an index gives each file its first number.  A file whose line numbers run
    without gaps then numbers its lines arithmetically, with no sort and no
    shuffle of the lines themselves (the per-file table is joined by key and
    broadcast when small).  Lines of a file with gaps are ranked in chunks of
    ``LINES_PER_CHUNK`` consecutive line numbers, each chunk getting its first
    number from a running total of chunk sizes, so no task sorts more than one
    chunk however large a file or an index is.  Lines without an index get NULL.
    """
    indexed = lines.filter(F.col(index_name).isNotNull())
    files = indexed.groupBy(index_name, "file_path").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_lo"), F.max("line_no").alias("_hi")
    )
    before = Window.partitionBy(index_name).orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(
        "file_path",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_file_offset"),
        "_lo",
        (F.col("_hi") - F.col("_lo") + 1 == F.col("_n")).alias("_contiguous"),
    )
    tagged = lines.join(files, "file_path", "left")
    plain = tagged.filter(F.col("_contiguous").isNull() | F.col("_contiguous")).withColumn(
        "doc_id", (F.col("_file_offset") + F.col("line_no") - F.col("_lo") + 1).cast("bigint")
    )
    gappy = tagged.filter(~F.col("_contiguous")).withColumn(
        "_chunk", F.floor(F.col("line_no") / F.lit(LINES_PER_CHUNK))
    )
    chunks = gappy.groupBy("file_path", "_chunk").agg(F.count(F.lit(1)).alias("_c"))
    in_file = Window.partitionBy("file_path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("file_path", "_chunk", F.coalesce(F.sum("_c").over(in_file), F.lit(0)).alias("_chunk_offset"))
    ranked = gappy.withColumn("_rank", F.row_number().over(Window.partitionBy("file_path", "_chunk").orderBy("line_no")))
    ranked = ranked.join(chunks, ["file_path", "_chunk"]).withColumn(
        "doc_id", (F.col("_file_offset") + F.col("_chunk_offset") + F.col("_rank")).cast("bigint")
    )
    helpers = ["_file_offset", "_lo", "_contiguous", "_chunk", "_rank", "_chunk_offset"]
    return plain.drop(*helpers).unionByName(ranked.drop(*helpers))


def backfill_records(lines: DataFrame, prefix: str = "analysis-") -> DataFrame:
    """Archive view rows → numbered, parsed, typed lines with verdicts and documents.

    Parsing costs far more than moving a line, so lines are spread evenly over the tasks first: a
    well-compressed archive is read by a task or two, however many lines it holds.
    """
    named = lines.withColumn("index_name", index_name_of(F.col("file_name"), prefix))
    numbered = number_lines(named).drop("index_name").repartition("file_path", "line_no")
    return add_documents(add_verdicts(parse_lines(numbered), prefix))
