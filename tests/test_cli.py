"""The command-line backfill over raw log files (made-up lines written here)."""

import os
import tempfile

from tidemark.cli import main
from tidemark.operators import documents as docs
from tidemark.sources.logs import read_log_files

# Made-up archived log lines, written to files by the test.
LINE = ("AIR/Test/PM25 |device_id=D1|gps_lat=47.247407|gps_lon=8.322329|gps_alt=3|gps_fix=1"
        "|date=2024-03-05|time={t}|s_t0=11.75")


def test_backfill_from_files_replaces_emptied_index(spark):
    base = tempfile.mkdtemp(prefix="cli-")
    logs = os.path.join(base, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "gw1.log-20240305"), "w") as f:
        f.write(LINE.format(t="17:04:55") + "\n\n" + LINE.format(t="17:04:56") + "\n")
    with open(os.path.join(logs, "gw1.log-20240306"), "w") as f:
        f.write(LINE.format(t="07:00:00") + "\n")
    store = os.path.join(base, "store")
    main(["backfill", "--logs", logs, "--store", store])
    first = sorted((r.index_name, r.doc_id) for r in docs.read_current(spark, store).collect())
    assert first == [("analysis-20240305", "1"), ("analysis-20240305", "3"), ("analysis-20240306", "1")]
    open(os.path.join(logs, "gw1.log-20240306"), "w").close()
    main(["backfill", "--logs", logs, "--store", store])
    second = sorted((r.index_name, r.doc_id) for r in docs.read_current(spark, store).collect())
    assert second == [("analysis-20240305", "1"), ("analysis-20240305", "3")]


def test_index_a_log_folder(spark):
    base = tempfile.mkdtemp(prefix="cli-")
    logs = os.path.join(base, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "gw1.log"), "w") as f:
        f.write(LINE.format(t="17:04:55").split(" ", 1)[1] + "\n" + LINE.format(t="17:04:56").split(" ", 1)[1] + "\n|a=1\n")
    args = ["index", "--logs", logs, "--store", f"{base}/store", "--checkpoint", f"{base}/checkpoint", "--once", "--float32"]
    main(args)
    main(args)
    assert docs.read_current(spark, f"{base}/store").count() == 2
    assert [r.reject_reason for r in docs.read_rejects(spark, f"{base}/store").collect()] == ["missing_field"]


def test_lines_are_numbered_across_pieces_of_a_file(spark):
    base = tempfile.mkdtemp(prefix="logs-")
    texts = {"a.log-1": [f"line {i}" + "\r" * (i % 7 == 0) for i in range(3000)], "b.log-1": ["", "x", ""], "c.log-1": ["no newline at the end"]}
    for name, lines in texts.items():
        with open(os.path.join(base, name), "w", newline="") as f:
            f.write("\n".join(lines) + "\n" * (name != "c.log-1"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        read = read_log_files(spark, base)
        assert read.rdd.getNumPartitions() > 3
        got = {(r.file_name, r.line_no): r.payload for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}
