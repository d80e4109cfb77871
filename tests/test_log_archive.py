"""Daily log files hold every message once, in order, and can be backfilled."""

import datetime as dt
import os

from tidemark.operators.batch_dialect import index_name_of
from tidemark.plans import feed_queries
from tidemark.sinks.logs import archive_lines, write_log_files
from tidemark.sources.queue import read_queue_table
from tidemark.sinks.queue import write_queue
from pyspark.sql import functions as F


def expected_files(rows):
    """``rows``: (capture_id, topic, payload, received_at)."""
    files = {}
    for _, (capture, topic, payload, at) in sorted({r[0]: r for r in rows}.items(), key=lambda x: (x[1][3], x[0])):
        for token in payload.split(" "):
            if token:
                files.setdefault(f"feed.log-{at:%Y%m%d}", []).append(f"{topic} {token}".replace("\n", " "))
    return files


def test_files_are_replaced_day_by_day(spark, tmp_path):
    """Messages are made up for the test."""
    start = dt.datetime(2024, 3, 1, 23, 40)
    rows = [(i, "AIR/é" if i % 3 else "AIR/x\ny", f"|a={i}  |b=é{i}\n " if i % 5 else " ", start + dt.timedelta(minutes=(i * 7) % 45)) for i in range(60)]
    rows += rows[:9]
    write = lambda own: write_log_files(archive_lines(spark.createDataFrame(own, "capture_id long, topic string, payload string, received_at timestamp").repartition(4)), str(tmp_path / "logs"))
    read = lambda: {n: open(tmp_path / "logs" / n, encoding="utf-8", newline="").read() for n in os.listdir(tmp_path / "logs") if not n.startswith(".")}
    as_text = lambda files: {n: "".join(f"{line}\n" for line in lines) for n, lines in files.items()}
    write(rows)
    assert read() == as_text(expected_files(rows)) and len(read()) == 2
    later = [r for r in rows if r[3].day == 2][::2]
    write(later)
    assert read() == as_text(expected_files(rows) | expected_files(later))


def test_query_of_the_whole_feed(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/feed_captures.parquet")
    rows = [tuple(r) for r in feed.select("capture_id", "topic", "payload", "received_at").collect() if r.topic == "AIR" or r.topic.startswith("AIR/")]
    got = feed_queries.archive_feed_to_logs(spark, sf0001)
    assert got.where(index_name_of(F.col("file_name")) != F.concat(F.lit("analysis-"), F.right("file_name", F.lit(8)))).count() == 0
    want = {(n, i + 1, line) for n, lines in expected_files(rows).items() for i, line in enumerate(lines)}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want) and set(found) == want


def test_repeated_writes_to_a_topic_log_keep_origins_apart(spark, tmp_path):
    for text in ("a", "b"):
        write_queue(spark.createDataFrame([(text + str(i),) for i in range(5)], "value string").repartition(2), "t", path=str(tmp_path / "topic"))
    origins = [r.origin for r in read_queue_table(spark, str(tmp_path / "topic")).collect()]
    assert len(set(origins)) == len(origins) == 10
