"""Rejected messages get their device's last place and the queue's time."""

import datetime as dt
import random
import tempfile

from tidemark.operators import documents as docs
from tidemark.operators.repair import carry_forward
from tidemark.plans import jobs, stream_queries


def test_last_value_is_carried_over_any_gap(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 3, 1)
    rows = [(rng.choice(["a", "b", None]), start + dt.timedelta(minutes=rng.choice([0, 1, 5, 9, 10, 11, 500, 5000])), i, rng.choice([None, None, i])) for i in range(400)]
    got = carry_forward(spark.createDataFrame(rows, "k string, at timestamp, n int, v int").repartition(5), "v", "k", "at", ("n",)).collect()
    known, expected = {}, {}
    for k, at, n, v in sorted(rows, key=lambda r: (r[1], r[2])):
        expected[n] = known.get(k)
        known[k] = v if v is not None else known.get(k)
    assert {r.n: r.before for r in got} == expected and len(got) == 400


def test_repairs(spark):
    """Messages are made up for the test; each comes a minute after the one before."""
    sound = "|date=2024-03-05|time=06:26:30|gps_lat=23.3|gps_lon=120.3"
    messages = [
        "|device_id=a|date=2024-03-05|time=06:26:30",  # no place known yet
        "|device_id=a" + sound,
        "|device_id=a|date=2024-03-05|time=06:26:31|gps_lat=abc|gps_lon=1.0",  # both parts of the place are replaced
        "|device_id=a|date=2024-03-05|gps_lat=10.3|gps_lon=20.3",  # own place, no time
        "|device_id=a|x=1",  # neither: the repaired message before it doesn't count as a place
        "|device_id=b|date=2024-13-05|time=06:26:31",
        "|date=2024-03-05|gps_lat=10.3|gps_lon=20.3",  # no device
        "|device_id=a|=|gps_lat=10.3",
    ]
    start = dt.datetime(2024, 3, 6, 12, 0, 0, 999999)
    rows = [(f"q:0:{i}", m, 0, i, start + dt.timedelta(minutes=i)) for i, m in enumerate(messages)]
    payloads = spark.createDataFrame(rows, "origin string, payload string, partition int, offset bigint, queued_at timestamp")
    store = tempfile.mkdtemp(prefix="repair-")
    for _ in range(2):
        jobs.repair_rejects(payloads, store)
        found = docs.read_current(spark, store)
        assert found.count() == 3
    got = {r.origin: tuple(r)[1:] for r in docs.read_committed(spark, store, "docs", "origin string, reject_reason string, location string, datetime string").drop("index_name").collect()}
    assert got == {
        "q:0:2": ("bad_coordinate", "23.500000,120.500000", "2024-03-05T06:26:31+0000"),
        "q:0:3": ("missing_field", "10.500000,20.500000", "2024-03-06T12:03:00+0000"),
        "q:0:4": ("missing_field", "23.500000,120.500000", "2024-03-06T12:04:00+0000"),
    }
    assert {r.origin for r in docs.read_rejects(spark, store).collect()} == {"q:0:0", "q:0:5", "q:0:6", "q:0:7"}


def test_all_messages_are_accounted_for(spark, sf0001):
    rejected = {(r.origin, r.token_pos): r.reject_reason for r in stream_queries.quarantine_stream_rejects(spark, sf0001).collect()}
    fixed = stream_queries.repair_stream_rejects(spark, sf0001).collect()
    assert fixed and len({(r.origin, r.token_pos) for r in fixed}) == len(fixed)
    assert all(rejected[r.origin, r.token_pos] == r.reject_reason != "bad_pair" and r.location and r.datetime and r.device_id for r in fixed)
