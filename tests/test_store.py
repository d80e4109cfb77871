"""Document store semantics: upserts, replaces, replays and compaction."""

import tempfile

from pyspark.sql import functions as F

from tidemark.operators import documents as docs


def versions(spark, rows):
    """Made-up document versions for these tests."""
    return spark.createDataFrame(rows, "index_name string, doc_id string, batch_id bigint, doc string")


def content(df):
    return sorted((r.index_name, r.doc_id, r.doc) for r in df.collect())


def test_current_is_latest_batch_and_repeats_count_once(spark):
    v = versions(spark, [("i", "a", 1, "x"), ("i", "a", 2, "y"), ("i", "a", 2, "y"), ("j", "b", 5, "z")])
    cur = docs.current_documents(docs.as_versions(v))
    got = {(r.doc_id, r.doc, r.n_versions) for r in cur.collect()}
    assert got == {("a", "y", 2), ("b", "z", 1)}


def test_compaction_is_idempotent(spark):
    v = versions(spark, [("i", "a", 1, "x"), ("i", "a", 2, "y"), ("j", "b", 5, "z")])
    once = docs.current_documents(docs.as_versions(v))
    twice = docs.current_documents(docs.as_versions(once.select("index_name", "doc_id", "batch_id", "doc", "written_at")))
    assert content(once) == content(twice)


def test_replace_empties_index_without_documents_and_keeps_others(spark):
    target = tempfile.mkdtemp(prefix="store-")
    docs.bulk_load(versions(spark, [("i", "a", 0, "x"), ("j", "b", 0, "y"), ("k", "c", 0, "z")]), target, 1)
    new = versions(spark, [("j", "b2", 0, "y2")])
    replaced = spark.createDataFrame([("i",), ("j",)], "index_name string")
    docs.replace_indexes(new, replaced, target)
    assert content(docs.read_current(spark, target)) == [("j", "b2", "y2"), ("k", "c", "z")]


def test_replayed_batch_changes_nothing(spark):
    target = tempfile.mkdtemp(prefix="store-")
    batch = versions(spark, [("i", "a", 0, "x"), ("i", "b", 0, "y")])
    docs.bulk_load(batch, target, 3, "job")
    before = content(docs.read_current(spark, target))
    docs.bulk_load(batch, target, 3, "job")
    after = docs.read_current(spark, target)
    assert content(after) == before
    assert {r.n_versions for r in after.collect()} == {1}


def test_empty_bulk_load_writes_nothing(spark):
    target = tempfile.mkdtemp(prefix="store-")
    docs.bulk_load(versions(spark, []), target, 1)
    assert docs.read_current(spark, target).count() == 0


def test_canonical_doc_ignores_order_and_number_spelling(spark):
    df = spark.createDataFrame(
        [('{"a":3.0,"b":"x"}', '{"b":"x","a":3}'), ('{"a":"3"}', '{"a":3}')], "p string, q string"
    )
    got = [r.same for r in df.select((docs.canonical_doc(F.col("p")) == docs.canonical_doc(F.col("q"))).alias("same")).collect()]
    assert got == [True, False]


def test_uncommitted_batch_is_invisible_and_a_repeated_one_replaces_itself(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="store-")
    docs.bulk_load(versions(spark, [("i", "a", 0, "x")]), target, 1)
    with monkeypatch.context() as m:
        m.setattr(docs.F, "current_timestamp", lambda: 1 / 0)  # fails after the documents and markers are written
        try:
            docs.write_batch(target, "job", 2, docs.as_versions(versions(spark, [("i", "b", 2, "y")]).withColumn("written_at", F.lit(None).cast("timestamp"))),
                             spark.createDataFrame([("i",)], "index_name string"))
        except ZeroDivisionError:
            pass
    assert content(docs.read_current(spark, target)) == [("i", "a", "x")]
    assert [r.batch_id for r in docs.read_commits(spark, target).collect()] == [1]
    docs.bulk_load(versions(spark, [("i", "b", 0, "y"), ("i", "c", 0, "z")]), target, 2, "job")
    docs.bulk_load(versions(spark, [("i", "b", 0, "y")]), target, 2, "job")
    assert content(docs.read_versions(spark, target)) == [("i", "a", "x"), ("i", "b", "y")]


def test_compaction_keeps_typed_columns(spark):
    base = tempfile.mkdtemp(prefix="store-")
    typed = versions(spark, [("i", "a", 0, "x"), ("i", "b", 0, "y")]).selectExpr("*", "struct(1.0D AS lat, 2.0D AS lon) AS geo",
                                                                                 "timestamp_seconds(0) AS date", "timestamp_seconds(1) AS event_time")
    docs.bulk_load(typed, base, 3)
    docs.compact(spark, base)
    got = docs.read_current(spark, base)
    assert content(got) == [("i", "a", "x"), ("i", "b", "y")]
    assert {(r.geo.lat, r.geo.lon, r.batch_id) for r in got.collect()} == {(1.0, 2.0, 3)}


def test_compaction_in_place(spark):
    """Covered files are no longer read; writes before, during and after keep their order; compacting again changes nothing."""
    target = tempfile.mkdtemp(prefix="store-")
    prior = versions(spark, [("i", "a", 7, "old"), ("k", "z", 7, "old"), ("r", "gone", 7, "old")])
    docs.bulk_load(versions(spark, [("i", "a", 0, "x"), ("i", "b", 0, "y")]), target, 1, "job")
    docs.replace_indexes(versions(spark, [("r", "n", 0, "new")]), spark.createDataFrame([("r",)], "index_name string"), target)
    docs.bulk_load(versions(spark, [("i", "a", 0, "x2")]), target, 2, "job")
    before = docs.read_current(spark, target, prior).select("index_name", "doc_id", "batch_id", "doc", "writer", "moment").collect()
    docs.compact(spark, target, prior=prior)
    for _ in range(2):
        assert sorted(docs.read_current(spark, target).select("index_name", "doc_id", "batch_id", "doc", "writer", "moment").collect(), key=str) == sorted(before, key=str)
        assert docs.read_versions(spark, target).count() == len(before) == docs.read_compacted(spark, target).count()
        docs.compact(spark, target)
    docs.bulk_load(versions(spark, [("i", "a", 0, "x"), ("i", "b", 0, "y")]), target, 1, "job")  # repeated late: its place stays
    docs.bulk_load(versions(spark, [("i", "c", 0, "z")]), target)
    assert content(docs.read_current(spark, target)) == [("i", "a", "x2"), ("i", "b", "y"), ("i", "c", "z"), ("k", "z", "old"), ("r", "n", "new")]


def test_one_large_index_is_spread_over_tasks(spark):
    v = docs.as_versions(versions(spark, [("i", str(k), 1, "x") for k in range(200)])).withColumn("moment", F.current_timestamp())
    markers = spark.sql("SELECT 'i' AS index_name, TIMESTAMP '2024-03-05 00:00:00' AS moment")
    options = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in options}
    try:
        for k, value in options.items():
            spark.conf.set(k, value)
        cur = docs.current_documents(v, markers).select("doc_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, value in before.items():
            spark.conf.set(k, value)
    assert len(cur) == 200
    assert len({r.task for r in cur}) > 1
