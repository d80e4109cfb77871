"""Command-line runner for the jobs, for use with ``spark-submit``.

    spark-submit -m tidemark.cli relay    --feed-table DIR  --queue-dir DIR | --kafka HOSTS  --checkpoint DIR
    spark-submit -m tidemark.cli index    --queue-dir DIR | --kafka HOSTS | --logs DIR  --store DIR --checkpoint DIR
                                          [--zone UTC] [--float32]
    spark-submit -m tidemark.cli backfill --logs PATH [--logs PATH ...] --store DIR [--prefix analysis-]
    spark-submit -m tidemark.cli compact  --store DIR

Streaming jobs run with a 10-second trigger until stopped (``--once`` processes
what is available and exits).  The session's ``spark.checkpoint.dir`` must name
shared storage on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidemark.operators import documents as docs
from tidemark.plans import jobs
from tidemark.sources.feed import read_feed_table
from tidemark.sources.logs import read_log_files, read_log_stream
from tidemark.sources.queue import read_kafka, read_queue_table
from tidemark.streaming import indexing, relay

QUEUE_TOPIC = "readings"


def _trigger(once: bool) -> dict:
    return {"availableNow": True} if once else {"processingTime": "10 seconds"}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tidemark")
    sub = p.add_subparsers(dest="job", required=True)
    r = sub.add_parser("relay")
    r.add_argument("--feed-table", required=True)
    r.add_argument("--topic-filter", default="AIR/#")
    r.add_argument("--queue-dir")
    r.add_argument("--kafka")
    r.add_argument("--checkpoint", required=True)
    r.add_argument("--once", action="store_true")
    i = sub.add_parser("index")
    i.add_argument("--queue-dir")
    i.add_argument("--kafka")
    i.add_argument("--logs")
    i.add_argument("--float32", action="store_true")
    i.add_argument("--topic", default=QUEUE_TOPIC)
    i.add_argument("--store", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--zone", default="UTC")
    i.add_argument("--once", action="store_true")
    b = sub.add_parser("backfill")
    b.add_argument("--logs", action="append", required=True)
    b.add_argument("--store", required=True)
    b.add_argument("--prefix", default="analysis-")
    c = sub.add_parser("compact")
    c.add_argument("--store", required=True)
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    if args.job == "relay":
        feed = read_feed_table(spark, args.feed_table, None, stream=True)
        q = relay.start_relay(feed, args.checkpoint, servers=args.kafka, path=args.queue_dir,
                              topic_filter=args.topic_filter, trigger=_trigger(args.once))
        q.awaitTermination()
    elif args.job == "index":
        if args.kafka:
            stream = read_kafka(spark, args.kafka, args.topic)
        elif args.logs:
            lines = read_log_stream(spark, args.logs)
            stream = lines.select(F.concat_ws(":", "file_path", "line_no").alias("origin"), "payload")
        else:
            stream = read_queue_table(spark, args.queue_dir, stream=True)
        q = indexing.start_index_stream(stream, args.store, args.checkpoint,
                                        zone=args.zone, trigger=_trigger(args.once), float32=args.float32)
        q.awaitTermination()
    elif args.job == "backfill":
        from tidemark.sources.logs import read_log_file_list

        report = jobs.backfill(spark, read_log_files(spark, args.logs), args.store, prefix=args.prefix,
                               files=read_log_file_list(spark, args.logs))
        report.show(truncate=False)
    elif args.job == "compact":
        docs.compact(spark, args.store)


if __name__ == "__main__":
    main()
