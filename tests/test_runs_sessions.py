"""Day-split runs and sessions agree with a brute-force pass over made-up readings."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.plans.readings_queries import maximal_runs, sessions_of

START = dt.datetime(2024, 3, 1, 22, 0, tzinfo=dt.timezone.utc)


def readings(seed):
    """Made-up readings of one device: random gaps (some over a day) and repeated values."""
    rng = random.Random(seed)
    rows, t = [], START
    for i in range(400):
        t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 90, 60 * 26]))
        rows.append(("dev", t, rng.choice([1.0, 1.0, 1.0, 2.0]), i))
    return rows


def brute_runs(rows, min_length):
    out, i = [], 0
    while i < len(rows):
        j = i
        while j + 1 < len(rows) and rows[j + 1][2] == rows[i][2]:
            j += 1
        if j - i + 1 >= min_length:
            out.append((rows[i][1], rows[j][1], j - i + 1, rows[i][2]))
        i = j + 1
    return sorted(out)


def brute_sessions(rows, gap):
    out, start, prev, n = [], rows[0][1], rows[0][1], 1
    for r in rows[1:]:
        if r[1] - prev > gap:
            out.append((start, prev, n))
            start, n = r[1], 0
        prev, n = r[1], n + 1
    out.append((start, prev, n))
    return sorted(out)


def frame(spark, rows):
    df = spark.createDataFrame(rows, "device_id string, event_time timestamp, value double, offset bigint")
    return df.select(
        "device_id", "event_time", "value", F.lit("s_d0").alias("channel"), F.lit(0).alias("partition"), "offset",
        F.lit(0).alias("token_pos"), times.utc_wall_clock(F.col("event_time")).cast("date").alias("day"),
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_runs_match_brute_force(spark, seed):
    rows = readings(seed)
    got = maximal_runs(frame(spark, rows), 3).collect()
    got = sorted((r.run_start.replace(tzinfo=dt.timezone.utc), r.run_end.replace(tzinfo=dt.timezone.utc), r.length,
                  r.value) for r in got)
    assert got == brute_runs(rows, 3)


@pytest.mark.parametrize("seed", [4, 5])
def test_sessions_match_brute_force(spark, seed):
    rows = readings(seed)
    got = sessions_of(frame(spark, rows), 30).collect()
    got = sorted((r.session_start.replace(tzinfo=dt.timezone.utc), r.session_end.replace(tzinfo=dt.timezone.utc),
                  r.n_readings) for r in got)
    assert got == brute_sessions(rows, dt.timedelta(minutes=30))


def live_rows():
    """Made-up queue records in arrival order: retries, late readings, one device with its clock ahead."""
    rng = random.Random(8)
    rows = []
    for i in range(600):
        event = START + dt.timedelta(minutes=rng.randrange(60 * 24 * 12))
        if i % 50 == 0:
            event += dt.timedelta(days=400)
        rows.append([event + dt.timedelta(minutes=rng.choice([0, 1, 30, 60 * 24 * 3, 60 * 24 * 6])), event, f"D{i % 3}", i])
    rows += [[r[0] + dt.timedelta(minutes=5), *r[1:]] for r in rows[::9]]
    return sorted(rows)


def test_live_sessions_admit_late_readings_and_survive_restarts(spark, tmp_path):
    from tidemark.plans.feed_queries import run_to_end
    from tidemark.plans.readings_queries import chained_sessions
    from tidemark.sources.queue import read_queue_table
    from tidemark.streaming import views

    rows, want = live_rows(), {}
    for queued, event, device, i in rows:
        if queued - event <= dt.timedelta(days=5):
            want.setdefault(device, {})[event, i] = (device, event, 0.0, i)
    expected = sorted((d, *s) for d, kept in want.items() for s in brute_sessions(sorted(kept.values(), key=lambda r: r[1]), dt.timedelta(minutes=30)))
    message = "|device_id={}|gps_lat=1.0|gps_lon=2.0|date={:%Y-%m-%d|time=%H:%M:%S}|tick={}"
    for cut in (1, 4):
        base = tmp_path / str(cut)
        size = -(-len(rows) // cut)
        for part in range(cut):
            made = [(None, message.format(d, e, i).encode(), "readings", 0, part * size + n, q, 0) for n, (q, e, d, i) in enumerate(rows[part * size:(part + 1) * size])]
            spark.createDataFrame(made, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
                                  ).coalesce(1).write.mode("append").parquet(str(base / "in"))
            stream = read_queue_table(spark, str(base / "in"), stream=True)
            run_to_end(views.start_device_activity(stream, str(base / "out"), str(base / "ck"), trigger={"availableNow": True}))
        got = chained_sessions(views.read_activity(spark, str(base / "out")), 30).collect()
        utc = lambda t: t.replace(tzinfo=dt.timezone.utc)
        assert sorted((r.device_id, utc(r.session_start), utc(r.session_end), r.n_readings) for r in got) == expected
