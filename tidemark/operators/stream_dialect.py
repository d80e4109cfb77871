"""The stream dialect: queue payloads → typed, validated sensor records.

A payload holds one or more messages separated by the space character.  A
message is ``|k=v|k=v…``: segments split on ``|`` (empty ones dropped), each
split on ``=`` with trailing empty pieces dropped.  Exactly two pieces give a
key and a value; one piece or more than two give the numeric filler 0.  A
segment made only of ``=`` has no key at all and makes the message a
``bad_pair``.  A key repeated in a message keeps its last occurrence.

Values are typed per value, not per key: a value is a number when the JVM's
float parser reads it (``1f``, ``0x1p3`` and ``007`` included), else text.

Splitting and parsing happen inside one generator, so later filters on the
parsed fields cannot be pushed below it and re-evaluate the parse.  Every step
is a narrow, per-row expression: nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import geo, numbers, times

REQUIRED_KEYS = ("gps_lat", "gps_lon", "date", "time")
DERIVED_KEYS = ("location", "datetime")


def message_tokens(payload: Column) -> Column:
    """Space-separated tokens, with trailing empty tokens dropped.

    An empty payload is one empty token; a payload of spaces only has none;
    inner empty tokens (two adjacent spaces) are kept.
    """
    trimmed = F.rtrim(payload)
    return (
        F.when(payload == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_messages(df: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per message token: adds ``token_pos`` (0-based) and ``message``."""
    return df.select("*", F.posexplode(message_tokens(F.col(payload))).alias("token_pos", "message"))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An ``aggregate`` over nothing hands its start value to its last step.  A ``transform`` would copy the result.
    """
    return F.aggregate(F.array().cast("array<int>"), value, lambda v, _: v, body)


def _entry(segment: Column) -> Column:
    def from_pieces(pieces: Column) -> Column:
        n = F.size(pieces)
        return F.struct(
            F.get(pieces, 0).alias("key"),
            F.when(n == 2, F.get(pieces, 1)).alias("value"),
            (n != 2).alias("is_filler"),
        )

    bare = F.when(segment.endswith("="), F.regexp_replace(segment, r"=+\z", "")).otherwise(segment)
    return let(F.split(bare, "=", -1), from_pieces)


def last_wins(entries: Column) -> Column:
    """Keep each entry whose key does not recur later in the array."""

    def dedup(es: Column) -> Column:
        def keep_last(ks: Column) -> Column:
            later = F.filter(es, lambda e, i: ~F.array_contains(F.slice(ks, i + 2, F.size(ks) + 1), e["key"]))
            # Only a message with a repeated key pays for the pairwise pass.
            return F.when(F.size(F.array_distinct(ks)) == F.size(ks), es).otherwise(later)

        return let(F.transform(es, lambda e: e["key"]), keep_last)

    return let(entries, dedup)


def parse_message(message: Column) -> Column:
    """``struct(bad_pair, entries)`` of one message.

    ``entries`` are the ``(key, value, is_filler)`` fields, last duplicate
    winning; ``bad_pair`` marks a segment made only of ``=``.
    """

    def from_segments(segs: Column) -> Column:
        return F.struct(
            F.exists(segs, lambda s: s.startswith("=") & s.rlike(r"^=+\z")).alias("bad_pair"),
            last_wins(F.transform(segs, _entry)).alias("entries"),
        )

    return let(F.filter(F.split(message, r"\|", -1), lambda s: s != ""), from_segments)


def parse_messages(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Split payloads into messages and parse each, in one generator.

    Adds ``token_pos``, ``message``, ``bad_pair`` and ``entries``.
    """
    tokens = message_tokens(F.col(payload))
    parsed = F.transform(
        tokens,
        lambda t, i: let(
            parse_message(t),
            lambda p: F.struct(
                i.alias("token_pos"), t.alias("message"), p["bad_pair"].alias("bad_pair"), p["entries"].alias("entries")
            ),
        ),
    )
    return df.select("*", F.inline(parsed))


def parse_single_messages(df: DataFrame, message: str = "message") -> DataFrame:
    """Parse a column that already holds one message per row (no space split)."""
    return df.select("*", F.inline(F.array(parse_message(F.col(message)))))


def fields_map(entries: Column) -> Column:
    """Entries as a map key → ``struct(value, is_filler)`` (keys are unique after parsing)."""
    return F.map_from_entries(
        F.transform(entries, lambda e: F.struct(e["key"], F.struct(e["value"].alias("value"), e["is_filler"].alias("is_filler"))))
    )


def entry_number(entry: Column, float32: bool = False) -> Column:
    """The entry's number: 0 for filler, the parsed float, else NULL for text."""
    parse = numbers.jvm_float32 if float32 else numbers.jvm_double
    return F.when(entry["is_filler"], F.lit(0.0)).otherwise(parse(entry["value"]))


def field_rows(parsed: DataFrame, keep: tuple[str, ...] = ("origin", "token_pos")) -> DataFrame:
    """One row per (message, key) of messages without a bad pair."""
    return parsed.filter(~F.col("bad_pair")).select(*keep, F.inline("entries"))


def field(fields: Column, key: str) -> Column:
    """The ``(value, is_filler)`` struct of ``key`` in a fields map, NULL if absent."""
    return F.try_element_at(fields, F.lit(key))


def field_text(fields: Column, key: str) -> Column:
    """Raw text of a field, with filler shown as '0'; NULL if absent."""
    f = field(fields, key)
    return F.when(f["is_filler"], F.lit("0")).otherwise(f["value"])


def field_number(fields: Column, key: str, float32: bool = False) -> Column:
    f = field(fields, key)
    return F.when(f.isNotNull(), entry_number(f, float32))


def add_verdicts(parsed: DataFrame, zone: str = "UTC") -> DataFrame:
    """Derive place, time and the first reject reason of each parsed message.

    Adds ``fields`` (map key → entry), ``device_id``, ``lat``/``lon`` (converted
    decimal degrees), ``location``, ``wall_clock`` (``TIMESTAMP_NTZ`` in
    ``zone``), ``datetime`` and ``reject_reason`` (NULL when accepted).
    Reasons, first one kept: bad_pair, missing_field, bad_coordinate, bad_datetime.
    """
    df = parsed.withColumn("fields", fields_map(F.col("entries")))
    f = F.col("fields")
    missing = F.array_except(F.array(*[F.lit(k) for k in REQUIRED_KEYS]), F.map_keys(f))
    lat_raw = field_number(f, "gps_lat")
    lon_raw = field_number(f, "gps_lon")
    wall = times.zoned_wall_clock(F.concat(field_text(f, "date"), F.lit(" "), field_text(f, "time")))
    df = df.select(
        "*",
        field(f, "device_id")["value"].alias("device_id"),
        missing.alias("missing"),
        lat_raw.alias("lat_raw"),
        lon_raw.alias("lon_raw"),
        wall.alias("wall_clock"),
    )
    lat = geo.dm_to_degrees(F.col("lat_raw"))
    lon = geo.dm_to_degrees(F.col("lon_raw"))
    reason = (
        F.when(F.col("bad_pair"), F.lit("bad_pair"))
        .when(F.size("missing") > 0, F.lit("missing_field"))
        .when(F.col("lat_raw").isNull() | F.col("lon_raw").isNull(), F.lit("bad_coordinate"))
        .when(F.col("wall_clock").isNull(), F.lit("bad_datetime"))
    )
    verdict = F.struct(
        lat.alias("lat"),
        lon.alias("lon"),
        geo.location_text(lat, lon).alias("location"),
        F.concat(times.iso_text(F.col("wall_clock")), times.zone_offset_text(F.col("wall_clock"), zone)).alias(
            "datetime"
        ),
        reason.alias("reject_reason"),
    )
    # A generator, so that filters on the verdict do not evaluate it a second time below.
    return df.select("*", F.inline(F.array(verdict)))


def merged_entries(entries: Column, location: Column, datetime: Column) -> Column:
    """Record fields with derived ``location`` and ``datetime`` replacing input keys."""
    kept = F.filter(entries, lambda e: ~e["key"].isin(*DERIVED_KEYS))
    derived = F.array(
        F.struct(F.lit("location").alias("key"), location.alias("value"), F.lit(False).alias("is_filler")),
        F.struct(F.lit("datetime").alias("key"), datetime.alias("value"), F.lit(False).alias("is_filler")),
    )
    return F.concat(kept, derived)


def document_json(entries: Column, float32: bool = False) -> Column:
    """A flat JSON object: numbers (filler 0 included) as JSON numbers, the rest as strings.

    ``location`` and ``datetime`` are always strings.
    """

    def member(e: Column) -> Column:
        text = e["value"].cast("variant")
        number = F.when(~e["key"].isin(*DERIVED_KEYS), entry_number(e, float32))
        # The cast of a missing number is NULL, so each value is read as a number only once.
        return F.struct(e["key"].alias("key"), F.coalesce(number.cast("variant"), text).alias("value"))

    return F.to_json(F.map_from_entries(F.transform(entries, member)))


def document_id(origin: Column, token_pos: Column, message: Column) -> Column:
    """A 128-bit hex id determined only by (origin, token_pos, message).

    The origin is length-prefixed so the hashed text is unambiguous; the same
    message at the same place always gets the same id, in any run or replay.
    """
    key = F.concat(
        F.length(origin).cast("string"), F.lit(":"), origin, F.lit(":"), token_pos.cast("string"), F.lit(":"), message
    )
    return F.substring(F.sha2(key, 256), 1, 32)


def add_documents(records: DataFrame, index_name: str = "sensor-geo", float32: bool = False) -> DataFrame:
    """Add ``index_name``, ``doc_id`` and the JSON ``doc`` to accepted records."""
    merged = merged_entries(F.col("entries"), F.col("location"), F.col("datetime"))
    return records.select(
        "*",
        F.lit(index_name).alias("index_name"),
        document_id(F.col("origin"), F.col("token_pos"), F.col("message")).alias("doc_id"),
        document_json(merged, float32).alias("doc"),
    )


def stream_records(payloads: DataFrame, zone: str = "UTC") -> DataFrame:
    """Payload rows → one verdict row per message (accepted and rejected)."""
    return add_verdicts(parse_messages(payloads), zone)


def accepted(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reject_reason").isNull())


def rejected(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reject_reason").isNotNull())
