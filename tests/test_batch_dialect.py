"""Batch-dialect parsing, typing, numbering and verdicts on small rows built here."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import geo
from tidemark.operators import batch_dialect as bd
from tidemark.sources.logs import log_line_rows

# A made-up archived log line for these tests.
GOOD = ("AIR/Test/PM25 |device_id=ROOF_07|gps_lat=47.247407|gps_lon=8.322329|gps_alt=3|gps_fix=1"
        "|date=2024-03-05|time=17:04:55|s_t0=11.75")


def lines(spark, *rows):
    df = spark.createDataFrame(list(rows), "file_path string, line_no bigint, line string")
    return log_line_rows(df)


def verdicts(spark, *rows):
    return bd.add_verdicts(bd.parse_lines(lines(spark, *rows)))


def test_fields_keep_empty_and_first_two_pieces(spark):
    parsed = bd.field_rows(bd.parse_lines(lines(spark, ("/a/x.log-1", 1, "T |note=|pair=1=2|=5|=|flag|a=1|a=2\r"))))
    got = {r.key: r.value for r in parsed.collect()}
    assert got == {"note": "", "pair": "1", "": "", "a": "2\r"}


def test_sample_line_accepted_and_converted(spark):
    r = verdicts(spark, ("/a/gw.log-20240305", 1, GOOD)).first()
    assert r.reject_reason is None and r.index_name == "analysis-20240305"
    assert round(r.lat, 6) == 47.412345 and round(r.lon, 6) == 8.537215 and r.alt == pytest.approx(3.0)
    assert r.datetime == "2024-03-05T17:04:55" and r.gps_fix == 1


@pytest.mark.parametrize(
    "change, reason",
    [
        (("/a/nodash.log", GOOD), "bad_file_name"),
        (("/a/x.log-1", GOOD + "|s_x=1f"), "bad_sensor"),
        (("/a/x.log-1", GOOD.replace("|time=17:04:55", "")), "missing_field"),
        (("/a/x.log-1", GOOD.replace("gps_alt=3", "gps_alt=12m")), "bad_coordinate"),
        (("/a/x.log-1", GOOD.replace("gps_alt=3", "gps_alt=n/a")), None),
        (("/a/x.log-1", GOOD.replace("gps_fix=1", "gps_fix=1.0")), "bad_fix"),
        (("/a/x.log-1", GOOD.replace("time=17:04:55", "time=17:04:60")), "bad_datetime"),
        (("/a/x.log-1", GOOD.replace("|time=17:04:55", "") + "|time=17:04:55\r"), "bad_datetime"),
        (("/a/x.log-1", GOOD + "\r"), None),
        (("/a/x.log-1", GOOD.replace("date=2024-03-05", "date=2024-1-2").replace("17:04:55", "6:2:3")), None),
        (("/a/x.log-1", ""), "missing_field"),
    ],
)
def test_first_reason(spark, change, reason):
    path, text = change
    assert verdicts(spark, (path, 1, text)).first().reject_reason == reason


@pytest.mark.parametrize("name, index", [("data.log-20240305", "analysis-20240305"),
                                         ("air-2024-03-05.log", "analysis-2024"), ("x.log", None)])
def test_index_name(spark, name, index):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(bd.index_name_of(F.col("n")).alias("i")).first().i == index


def test_number_lines_across_files_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(bd, "LINES_PER_CHUNK", 2)
    rows = [("/a/g1.log-1", i, "x") for i in range(1, 6)] + [("/a/g0.log-1", i, "x") for i in (3, 7, 9)]
    rows += [("/a/g2.log-2", 1, "x"), ("/a/none.log", 1, "x")]
    df = lines(spark, *rows).withColumn("index_name", bd.index_name_of(F.col("file_name")))
    got = {(r.file_path, r.line_no): r.doc_id for r in bd.number_lines(df).collect()}
    assert [got[("/a/g0.log-1", n)] for n in (3, 7, 9)] == [1, 2, 3]
    assert [got[("/a/g1.log-1", n)] for n in range(1, 6)] == [4, 5, 6, 7, 8]
    assert got[("/a/g2.log-2", 1)] == 1 and got[("/a/none.log", 1)] is None


@settings(max_examples=30, deadline=None)
@given(st.floats(min_value=-179.99, max_value=179.99, allow_nan=False))
def test_dm_conversion_is_odd(spark_session_for_props, x):
    row = spark_session_for_props.createDataFrame([(x, -x)], "a double, b double").select(
        geo.dm_to_degrees(F.col("a")).alias("fa"), geo.dm_to_degrees(F.col("b")).alias("fb")
    ).first()
    assert row.fa == pytest.approx(-row.fb, abs=1e-12)


@pytest.fixture(scope="module")
def spark_session_for_props(spark):
    return spark


@pytest.mark.parametrize("x, y", [(-47.247407, -47.412345), (24.75, 25.25), (7.3, 7.5), (0.0, 0.0)])
def test_dm_examples(spark, x, y):
    got = spark.createDataFrame([(x,)], "x double").select(geo.dm_to_degrees(F.col("x")).alias("y")).first().y
    assert got == pytest.approx(y, abs=1e-9)


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (None, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0)],
                               "a double, b double, c double, d double")
    got = [r.k for r in df.select(geo.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("k")).collect()]
    assert got[0] == pytest.approx(111.19492664455873) and got[1] is None and got[2] == pytest.approx(0.0)


def test_lines_of_one_file_are_parsed_by_many_tasks(spark):
    rows = lines(spark, *[("/a/x-20240305.log", k + 1, GOOD) for k in range(200)]).coalesce(1)
    option = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(option)
    try:
        spark.conf.set(option, "false")
        got = bd.backfill_records(rows).select("doc_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(option, before)
    assert sorted(r.doc_id for r in got) == list(range(1, 201))
    assert len({r.task for r in got}) > 1
