"""Jobs over the captured tables: laws of the backfill, streams against batches, plan shapes."""

import tempfile

from pyspark.sql import functions as F

from tidemark.operators import documents as docs
from tidemark.operators import stream_dialect as sd
from tidemark.plans import backfill_queries as bq
from tidemark.plans import jobs
from tidemark.plans import stream_queries as sq
from tidemark.plans.feed_queries import run_to_end
from tidemark.session import read_table
from tidemark.sources.feed import read_feed_table
from tidemark.sources.logs import log_line_rows
from tidemark.sources.queue import queue_payloads, read_queue_table
from tidemark.streaming import indexing, relay


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_accepted_plus_rejected_equals_messages(spark, sf0001):
    v = sq.queue_verdicts(spark, sf0001)
    assert sd.accepted(v).count() + sd.rejected(v).count() == sq.split_messages(spark, sf0001).count()


def test_load_report_adds_up(spark, sf0001):
    rep = bq.backfill_load_report(spark, sf0001)
    assert rep.filter(F.col("n_accepted") + F.col("n_rejected") != F.col("n_lines")).count() == 0
    assert rep.agg(F.sum("n_lines")).first()[0] == read_table(spark, sf0001, "log_lines").count()


def test_backfill_twice_gives_same_store(spark, sf0001):
    store = tempfile.mkdtemp(prefix="backfill-")
    prior = read_table(spark, sf0001, "doc_versions")
    jobs.backfill(spark, bq.archive(spark, sf0001), store)
    first = rows(docs.read_current(spark, store, prior=prior).select("index_name", "doc_id", "doc"))
    jobs.backfill(spark, bq.archive(spark, sf0001), store)
    second = rows(docs.read_current(spark, store, prior=prior).select("index_name", "doc_id", "doc"))
    assert first == second


def test_stream_indexing_equals_batch_and_survives_restart(spark, sf0001):
    base = tempfile.mkdtemp(prefix="index-")
    read_table(spark, sf0001, "queue_records").repartitionByRange(4, "partition", "offset").write.parquet(f"{base}/in")
    store = f"{base}/store"

    def run():
        stream = read_queue_table(spark, f"{base}/in", stream=True, max_files_per_trigger=1)
        q = indexing.start_index_stream(stream, store, f"{base}/ck",
                                        trigger={"availableNow": True})
        run_to_end(q)

    run()
    run()
    streamed = rows(docs.read_current(spark, store).select("doc_id", "doc"))
    batch = rows(sq.indexed_queue_documents(spark, sf0001).select("doc_id", "doc"))
    assert streamed == batch


def test_stream_and_backfill_share_a_store(spark):
    """A stream resumed after a backfill and a load keeps their documents; a replayed batch replaces only itself."""
    base = tempfile.mkdtemp(prefix="shared-")
    message = "|device_id=d{0}|date=2024-03-05|time=06:26:{0}|gps_lat=23.5|gps_lon=120.5|gps_alt=1|gps_fix=1"

    def payloads(*seconds):
        return spark.createDataFrame([(f"readings:0:{s}", message.format(s)) for s in seconds], "origin string, payload string")

    def stream():
        source = spark.readStream.schema("origin string, payload string").parquet(f"{base}/in")
        run_to_end(indexing.start_index_stream(source, f"{base}/store", f"{base}/ck", trigger={"availableNow": True}))

    def content():
        return sorted((r.index_name, r.writer.split("-")[0]) for r in docs.read_current(spark, f"{base}/store").collect())

    payloads(10).write.mode("append").parquet(f"{base}/in")
    stream()
    lines = [("/a/gw.log-20240305", i, f"AIR/x {message.format(i + 20)}") for i in range(1, 4)]
    jobs.backfill(spark, log_line_rows(spark.createDataFrame(lines, "file_path string, line_no bigint, line string")), f"{base}/store")
    docs.bulk_load(spark.createDataFrame([(indexing.INDEX, "own", "{}")], "index_name string, doc_id string, doc string"), f"{base}/store")
    payloads(11, 12).write.mode("append").parquet(f"{base}/in")
    stream()
    everything = [("analysis-20240305", "backfill")] * 3 + [(indexing.INDEX, "load")] + [(indexing.INDEX, "stream")] * 3
    assert content() == everything
    writer = indexing.writer_name(spark, f"{base}/ck")
    indexing.index_batch(payloads(10), f"{base}/store", writer, 0)
    assert content() == everything
    docs.compact(spark, f"{base}/store")
    indexing.index_batch(payloads(11, 12), f"{base}/store", writer, 1)
    indexing.index_batch(payloads(13), f"{base}/store", writer, 2)
    assert content() == everything + [(indexing.INDEX, "stream")]


def test_relay_stream_equals_batch(spark, sf0001):
    base = tempfile.mkdtemp(prefix="relay-")
    stream = read_feed_table(spark, f"{sf0001}/feed_captures.parquet", None, stream=True)
    run_to_end(relay.start_relay(stream, f"{base}/ck", path=f"{base}/topic", trigger={"availableNow": True}))
    from tidemark.plans.feed_queries import read_topic_log

    got = rows(read_topic_log(spark, f"{base}/topic"))
    want = rows(relay.relay_tokens(read_table(spark, sf0001, "feed_captures")).drop("received_at"))
    assert got == want
    assert all(" " not in r[3] for r in got)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_and_no_shuffle_in_stream_indexing(spark, sf0001):
    payloads = queue_payloads(spark.read.parquet(f"{sf0001}/queue_records.parquet"))
    text = plan_text(indexing.indexed_rows(payloads))
    assert "Python" not in text and "ArrowEval" not in text
    assert "Exchange" not in text


def test_parse_expression_evaluated_once(spark, sf0001):
    text = sq.reading_place_and_time(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("=+\\z, , 1)") == 1


def test_backfill_writes_typed_columns(spark, sf0001):
    store = tempfile.mkdtemp(prefix="typed-")
    jobs.backfill(spark, bq.archive(spark, sf0001), store)
    written = docs.read_current(spark, store)
    row = written.filter(F.col("event_time").isNotNull()).first()
    assert row.geo.lat is not None and row.date is not None


def test_results_do_not_depend_on_session_zone(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        from tidemark.plans import feed_queries, readings_queries

        la = [rows(sq.reading_place_and_time(spark, sf0001)), rows(feed_queries.stamp_messages(spark, sf0001)),
              rows(readings_queries.hourly_device_means(spark, sf0001).selectExpr("device_id", "unix_seconds(hour)",
                                                                                  "n_readings"))]
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [rows(sq.reading_place_and_time(spark, sf0001)), rows(feed_queries.stamp_messages(spark, sf0001)),
               rows(readings_queries.hourly_device_means(spark, sf0001).selectExpr("device_id", "unix_seconds(hour)",
                                                                                   "n_readings"))]
        assert la == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_one_bad_date_does_not_stop_the_backfill(spark):
    # Made-up lines: the first date has 18 digits, the second line is fine.
    fields = "AIR/x |device_id=D1|gps_lat=1.0|gps_lon=2.0|gps_alt=3|gps_fix=1|time=01:02:03|date="
    lines = spark.createDataFrame([("/a/gw.log-1", 1, fields + "9" * 18), ("/a/gw.log-1", 2, fields + "2024-03-05")],
                                  "file_path string, line_no bigint, line string")
    store = tempfile.mkdtemp(prefix="backfill-")
    jobs.backfill(spark, log_line_rows(lines.filter("line_no = 1")), store)
    report = jobs.backfill(spark, log_line_rows(lines), store).first()
    assert (report.n_lines, report.n_accepted) == (2, 1)
    assert [r.doc_id for r in docs.read_current(spark, store).collect()] == ["2"]


def test_relayed_repeats_are_indexed_one_by_one(spark):
    # Made-up feed rows; the second repeats the first exactly.
    message = "|device_id=D1|gps_lat=1.0|gps_lon=2.0|date=2024-03-05|time=01:02:03"
    base = tempfile.mkdtemp(prefix="relay-")
    rows = [(1, "AIR", f"{message} {message}", 1, None), (1, "AIR", f"{message} {message}", 1, None), (2, "AIR", message, 0, None)]
    spark.createDataFrame(rows, "capture_id bigint, topic string, payload string, qos int, received_at timestamp").write.parquet(f"{base}/feed")
    feed = read_feed_table(spark, f"{base}/feed", None, stream=True)
    run_to_end(relay.start_relay(feed, f"{base}/ck", path=f"{base}/topic", trigger={"availableNow": True}))
    stream = read_queue_table(spark, f"{base}/topic", stream=True)
    run_to_end(indexing.start_index_stream(stream, f"{base}/store", f"{base}/ck2", trigger={"availableNow": True}))
    assert docs.read_current(spark, f"{base}/store").count() == 5


def test_tables_stored_as_folders_stream_alike(spark, sf0001):
    from tidemark.plans import feed_queries

    base = tempfile.mkdtemp(prefix="folders-")
    for table in ("queue_records", "feed_captures"):
        read_table(spark, sf0001, table).repartition(3).write.parquet(f"{base}/{table}.parquet")
    for query in (sq.index_queue_stream, feed_queries.relay_feed_to_queue, feed_queries.read_feed_stream, feed_queries.topic_volume_per_minute,
                  feed_queries.stream_latest_per_device, feed_queries.device_sessions):
        got, want = query(spark, base), query(spark, sf0001)
        assert want.count() > 0 and got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_verdicts_are_evaluated_once(spark, sf0001):
    plan = sq.reading_place_and_time(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_except") == 1
