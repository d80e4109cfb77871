"""Estimates stay close to exact results, and the anomaly model judges made-up readings as expected."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import numbers
from tidemark.operators import readings as rd
from tidemark.plans import readings_queries as rq


def test_distinct_devices_are_close(spark, sf001):
    exact = {r.day: (r.n, r.c) for r in rq.distinct_readings(spark, sf001).groupBy("day").agg(
        F.count_distinct("device_id").alias("n"), F.count("*").alias("c")).collect()}
    got = rq.approx_distinct_devices_daily(spark, sf001).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        assert r.n_readings == exact[r.day][1]
        assert r.n_devices_est == pytest.approx(exact[r.day][0], rel=0.05, abs=1)


def test_daily_quantiles_are_close(spark, sf001):
    values = rd.sensor_rows(rq.distinct_readings(spark, sf001)).filter((F.col("channel") == "s_d0") & numbers.is_finite(F.col("value")))
    exact = {}
    for r in values.select("day", "value").collect():
        exact.setdefault(r.day, []).append(r.value)
    got = rq.approx_pm25_quantiles_daily(spark, sf001).collect()
    assert {r.day: r.n for r in got} == {day: len(v) for day, v in exact.items()}
    for r in got:
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, upto = sum(v < value for v in exact[r.day]), sum(v <= value for v in exact[r.day])
            assert below - 1 <= share * r.n <= upto + 1


def test_anomalies(spark, tmp_path):
    # Made-up readings: A varies, B never does, C appears only at the end.
    message = "|device_id={}|gps_lat=1.0|gps_lon=2.0|date={:%Y-%m-%d|time=%H:%M:%S}|s_d0={}"
    start = dt.datetime(2024, 3, 1)
    readings = [("A", i, 10 + i % 3) for i in range(60)] + [("B", i, 5) for i in range(60)]
    readings += [("A", 61, 11), ("A", 62, 99), ("B", 61, 5), ("B", 62, 6), ("C", 61, 7)]
    rows = [(None, message.format(d, start + dt.timedelta(hours=h), v).encode(), "readings", 0, i, start, 0) for i, (d, h, v) in enumerate(readings)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
                          ).write.parquet(str(tmp_path / "queue_records.parquet"))
    late = rq.pm25_anomaly_model(spark, str(tmp_path)).filter(F.col("event_time") >= F.lit("2024-03-03 13:00:00").cast("timestamp"))
    got = {(r.device_id, r.value): r for r in late.collect()}
    assert {k for k, r in got.items() if r.is_anomaly} == {("A", 99.0), ("B", 6.0)}
    assert got["C", 7.0].baseline_median is None and got["C", 7.0].robust_z is None


@pytest.mark.parametrize("name", ["pm25_anomaly_model", "device_spatial_clusters"])
def test_models_do_not_parse_the_queue_again(spark, sf0001, name):
    assert not [f for f in getattr(rq, name)(spark, sf0001).inputFiles() if "queue_records" in f]


def test_gaps_of_any_length_are_filled(spark, monkeypatch):
    monkeypatch.setattr(rq, "HOURS_PER_PIECE", 7)
    hour = lambda h: dt.datetime(2024, 3, 1) + dt.timedelta(hours=h)
    means = spark.createDataFrame([("A", hour(0), 0.0), ("A", hour(40), 80.0), ("A", hour(41), 1.0), ("B", hour(3), 5.0)], "device_id string, hour timestamp, v double")
    got = sorted((r.device_id, r.hour, r.s_d0, r.filled) for r in rq.fill_hours(means).collect())
    want = [("A", hour(h), 2.0 * h, 0 < h < 40) for h in range(41)] + [("A", hour(41), 1.0, False), ("B", hour(3), 5.0, False)]
    assert [g[:2] + g[3:] for g in got] == [w[:2] + w[3:] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want])
