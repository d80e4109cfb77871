"""Stream-dialect parsing, typing and verdicts on small rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import stream_dialect as sd

# A made-up sensor message for these tests.
CLEAN = "|device_id=D1|gps_lat=47.247407|gps_lon=8.322329|date=2024-03-05|time=17:04:55|s_d0=9.50"


def payloads(spark, *texts):
    rows = [(f"t:0:{i}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "origin string, payload string")


def tokens(spark, text):
    df = sd.split_messages(payloads(spark, text))
    return [r.message for r in df.orderBy("token_pos").collect()]


def fields(spark, message):
    parsed = sd.parse_messages(payloads(spark, message))
    rows = sd.field_rows(parsed).collect()
    return {r.key: (r.value, r.is_filler) for r in rows}


def test_split_only_on_space(spark):
    assert tokens(spark, "a  b ") == ["a", "", "b"]
    assert tokens(spark, "") == [""]
    assert tokens(spark, " ") == []
    assert tokens(spark, "a\tb\rc") == ["a\tb\rc"]


@pytest.mark.parametrize(
    "message, expected",
    [
        ("|a=1|a=2", {"a": ("2", False)}),
        ("|=5", {"": ("5", False)}),
        ("|a", {"a": (None, True)}),
        ("|a=", {"a": (None, True)}),
        ("|a==1", {"a": (None, True)}),
        ("|pair=1=2", {"pair": (None, True)}),
        ("|a=1=", {"a": ("1", False)}),
        ("||flag|note=", {"flag": (None, True), "note": (None, True)}),
    ],
)
def test_pairs(spark, message, expected):
    assert fields(spark, message) == expected


def test_bad_pair_message_has_no_fields(spark):
    parsed = sd.parse_messages(payloads(spark, "|a=1|=|b=2")).collect()
    assert parsed[0].bad_pair is True
    assert sd.field_rows(sd.parse_messages(payloads(spark, "|a=1|==|b=2"))).count() == 0


@pytest.mark.parametrize(
    "text, number",
    [("1e3", 1000.0), ("1f", 1.0), ("007", 7.0), ("0x1p3", 8.0), (" 2.5 ", 2.5), ("-Infinity", -math.inf),
     ("nan", None), ("inf", None), ("N/A", None), ("2.3.1", None), ("", None), ("0.7.10", None)],
)
def test_jvm_number_grammar(spark, text, number):
    row = spark.createDataFrame([(text,)], "v string").select(sd.numbers.jvm_double(F.col("v")).alias("n")).first()
    assert row.n == number


def test_numbers_may_have_control_characters_around_them(spark):
    df = spark.createDataFrame([("\x00 2.5\t",), ("\n1f\r\n",), ("\u00a02.5",), ("2 .5",)], "v string")
    for parse in (sd.numbers.jvm_double, sd.numbers.jvm_float32):
        assert [r.n for r in df.select(parse(F.col("v")).alias("n")).collect()] == [2.5, 1.0, None, None]


def test_float32_rounding(spark):
    df = spark.createDataFrame([("312345679",), ("23.517402",), ("1e40",)], "v string")
    got = [r.n for r in df.select(sd.numbers.jvm_float32(F.col("v")).alias("n")).collect()]
    assert got == [312345664.0, 23.517402648925781, math.inf]


def verdict(spark, message, zone="UTC"):
    return sd.stream_records(payloads(spark, message), zone).first()


def test_sample_message_place_and_time(spark):
    r = verdict(spark, CLEAN)
    assert r.reject_reason is None
    assert r.location == "47.412345,8.537215"
    assert r.datetime == "2024-03-05T17:04:55+0000"
    assert r.device_id == "D1"


def test_zone_offset_without_shifting_clock(spark):
    assert verdict(spark, CLEAN, "Asia/Taipei").datetime == "2024-03-05T17:04:55+0800"


@pytest.mark.parametrize(
    "date, time, expected",
    [("2015-02-30", "25:00:00", "2015-03-03T01:00:00+0000"), ("2024-13-01", "00:00:00", "2025-01-01T00:00:00+0000"),
     ("2024-03-05", "17:04:60", "2024-03-05T17:05:00+0000"), ("2024-3-5", "6:2:3Z", "2024-03-05T06:02:03+0000")],
)
def test_rollover(spark, date, time, expected):
    msg = f"|gps_lat=1|gps_lon=2|date={date}|time={time}"
    assert verdict(spark, msg).datetime == expected


@pytest.mark.parametrize(
    "message, reason",
    [
        ("|gps_lon=1|date=2024-01-01|time=00:00:00", "missing_field"),
        ("|gps_lat=abc|gps_lon=1|date=2024-01-01|time=00:00:00", "bad_coordinate"),
        ("|gps_lat=|gps_lon=1|date=2024-01-01|time=00:00:00", None),
        ("|gps_lat=1|gps_lon=1|date=x|time=00:00:00", "bad_datetime"),
        ("|gps_lat=1|gps_lon=1|date=2024-01-01|time=00:00:00|=", "bad_pair"),
        ("|gps_lat=1|gps_lon=1|date=2024-01-01|time=00:00:00|s_d0=err|gps_alt=n/a", None),
    ],
)
def test_first_reason(spark, message, reason):
    assert verdict(spark, message).reject_reason == reason


def test_derived_fields_override_input(spark):
    recs = sd.stream_records(payloads(spark, CLEAN + "|location=x|datetime=y"))
    merged = sd.merged_entries(F.col("entries"), F.col("location"), F.col("datetime"))
    rows = recs.select(F.inline(merged)).collect()
    keys = [r.key for r in rows]
    assert keys.count("location") == 1 and keys.count("datetime") == 1
    assert dict((r.key, r.value) for r in rows)["location"] == "47.412345,8.537215"


def test_document_numbers_and_strings(spark):
    import json

    docs = sd.add_documents(sd.accepted(sd.stream_records(payloads(spark, CLEAN + "|flag|ver=0.7.10"))))
    doc = json.loads(docs.first().doc)
    assert doc["s_d0"] == 9.5 and doc["flag"] == 0 and doc["ver"] == "0.7.10"
    assert doc["location"] == "47.412345,8.537215" and doc["device_id"] == "D1"


def test_document_id_is_stable_and_distinct(spark):
    df = payloads(spark, "a b a", "a")
    ids = sd.split_messages(df).select(sd.document_id(F.col("origin"), F.col("token_pos"), F.col("message")).alias("i"))
    first = [r.i for r in ids.collect()]
    again = [r.i for r in ids.collect()]
    assert first == again and len(set(first)) == len(first)


@pytest.mark.parametrize("date, time, expected", [
    ("2024-3-5", "0:0:10000000", "2024-06-28T17:46:40"),
    ("2024-00000000000000013-1", "0:0:0", "2025-01-01T00:00:00"),
    ("2024-1-1", "9999999:0:0", "3164-10-17T15:00:00"),
    ("2024-1-1", "0:0:99999999999999999999", None),
    ("999999999999-1-1", "0:0:0", None),
    ("294246-12-1", "9999999999999:0:0", None),
])
def test_parts_of_any_length_roll_over(spark, date, time, expected):
    from tidemark.functions import times

    got = spark.range(1).select(times.iso_text(times.zoned_wall_clock(F.lit(f"{date} {time}"))).alias("t")).first().t
    assert got == expected
