"""The document store: versioned documents per index, and their current content.

The store is append-only, and several jobs may write to it at the same time.  Every write
adds document rows; replacing an index adds a *replace marker* for it as well.  The
current content of an index is, per ``doc_id``, the newest version written since the
index was last replaced.  So an upsert is an append, a replace is an append plus a
marker (an index replaced with no document reads back empty), and readers never see
a half-written batch.

A batch is known by its *writer* (one job, or one stream through all its restarts) and a number
that the writer gives it.  Written again, it takes the place of its first attempt and touches
no other writer's batches.  Batches count in the order in which they were first committed,
by the clocks of the jobs.

``compact`` rewrites the current content into few files; readers then skip the
files it replaces.

Every reader here is one hash aggregate on ``(index_name, doc_id)``, with map-
side partial aggregation; the marker table has one row per replaced index and
is broadcast.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_COLUMNS = ("index_name", "doc_id", "batch_id", "seq", "doc", "written_at")
# Typed view of declared fields, written next to each document when known.
TYPED_COLUMNS = ("geo", "date", "event_time")
# Which job stored a version, and when its batch was first committed.
ORIGIN_COLUMNS = ("writer", "moment")
DOCS_SCHEMA = (
    "doc_id STRING, batch_id BIGINT, seq BIGINT, doc STRING, written_at TIMESTAMP, index_name STRING, "
    "geo STRUCT<lat: DOUBLE, lon: DOUBLE>, date TIMESTAMP, event_time TIMESTAMP, writer STRING, moment TIMESTAMP"
)
COMMITS_SCHEMA = "writer STRING, batch_id BIGINT, attempt STRING, committed_at TIMESTAMP"
COMPACTIONS_SCHEMA = "attempt STRING, covered STRING"


def as_versions(df: DataFrame, batch_id=None, seq=None) -> DataFrame:
    """Normalise rows to the store's version columns (missing ones filled).

    Typed columns (``geo``, ``date``, ``event_time``) present in ``df`` are kept.
    """
    cols = {
        "index_name": F.col("index_name"),
        "doc_id": F.col("doc_id").cast("string"),
        "batch_id": F.col("batch_id") if batch_id is None else F.lit(batch_id).cast("bigint"),
        "seq": (F.col("seq") if "seq" in df.columns else F.lit(0)) if seq is None else seq,
        "doc": F.col("doc"),
        "written_at": F.col("written_at") if "written_at" in df.columns else F.current_timestamp(),
    }
    typed = [c for c in TYPED_COLUMNS if c in df.columns]
    return df.select(
        *[c.cast("bigint").alias(k) if k in ("batch_id", "seq") else c.alias(k) for k, c in cols.items()], *typed
    )


def current_documents(versions: DataFrame, markers: DataFrame | None = None) -> DataFrame:
    """One row per (index_name, doc_id): its newest version after the last replace.

    Versions are ordered by the ``moment`` of their commit, where they have one, then by
    ``(batch_id, seq)``; rows equal in all are identical copies, so repeats count once.
    Versions without a moment come first.  Adds ``n_versions``, the number of
    distinct batches that wrote the document (since the last replace).
    """
    v = versions
    if markers is not None:
        since = markers.groupBy("index_name").agg(F.max("moment").alias("_since"))
        # Broadcast, as a shuffle by index name alone would send a whole index to one task.
        v = v.join(F.broadcast(since), "index_name", "left").filter(
            F.col("_since").isNull() | (F.col("moment") >= F.col("_since"))
        )
    typed = [c for c in (*TYPED_COLUMNS, *ORIGIN_COLUMNS) if c in v.columns]
    batch = [c for c in ("moment", "batch_id") if c in v.columns]
    latest = F.max(F.struct(*batch, "seq", "doc", "written_at", *[c for c in typed if c not in batch]))
    agg = v.groupBy("index_name", "doc_id").agg(
        latest.alias("_v"), F.count_distinct(F.struct(*batch) if len(batch) > 1 else batch[0]).alias("n_versions")
    )
    return agg.select(
        "index_name",
        "doc_id",
        F.col("_v.batch_id").alias("batch_id"),
        F.col("_v.doc").alias("doc"),
        F.col("_v.written_at").alias("written_at"),
        "n_versions",
        *[F.col(f"_v.{c}").alias(c) for c in typed],
    )


# ---------------------------------------------------------------- physical store


def docs_path(target: str) -> str:
    return f"{target.rstrip('/')}/docs"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def new_writer(job: str) -> str:
    """A name for one run of a job, or for one stream, that no other writer has."""
    return f"{job}-{uuid.uuid4().hex}"


def write_batch(target: str, writer: str, batch_id: int, docs: DataFrame, replaced: DataFrame | None = None,
                rejects: DataFrame | None = None) -> None:
    """Write a batch's documents, replace markers and rejects, then commit them together.

    Every attempt to write a batch has a name of its own, and its rows count only once
    the commit record names it.  So a batch that fails half-way stays invisible, and one
    that the same writer writes again takes the place of its earlier attempt.
    """
    spark, root = docs.sparkSession, target.rstrip("/")
    attempt = uuid.uuid4().hex
    named = F.lit(attempt).alias("attempt")
    _write_docs(docs, target, attempt)
    if replaced is not None:
        replaced.select("index_name", named).write.mode("append").parquet(f"{root}/replaced")
    if rejects is not None:
        rejects.select("*", named).write.mode("append").partitionBy("attempt").parquet(f"{root}/rejects")
    commit = spark.range(1).select(F.lit(writer).alias("writer"), F.lit(batch_id).cast("bigint").alias("batch_id"), named, F.current_timestamp().alias("committed_at"))
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def _write_docs(docs: DataFrame, target: str, attempt: str) -> None:
    docs.select("*", F.lit(attempt).alias("attempt")).write.mode("append").partitionBy("attempt", "index_name").parquet(docs_path(target))


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else None


def read_commits(spark: SparkSession, target: str) -> DataFrame:
    """``writer``, ``batch_id``, the ``attempt`` that counts, and the ``moment`` of the first attempt, of every committed batch."""
    commits = _read_log(spark, f"{target.rstrip('/')}/commits", COMMITS_SCHEMA)
    if commits is None:
        commits = spark.createDataFrame([], COMMITS_SCHEMA)
    last = F.max(F.struct("committed_at", "attempt"))
    return (commits.groupBy("writer", "batch_id").agg(last.alias("_l"), F.min("committed_at").alias("moment"))
            .select("writer", "batch_id", F.col("_l.attempt").alias("attempt"), "moment"))


def read_committed(spark: SparkSession, target: str, part: str, schema: str) -> DataFrame:
    """The committed rows of a part of the store, ``docs`` or ``rejects``, as their jobs wrote them."""
    rows = _read_log(spark, f"{target.rstrip('/')}/{part}", f"{schema}, attempt STRING")
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.join(read_commits(spark, target).select("attempt"), "attempt", "left_semi").drop("attempt")


def _live_attempts(spark: SparkSession, target: str) -> DataFrame:
    """The attempts to read documents from: those that no compaction covers, and compactions themselves."""
    attempts = read_commits(spark, target).select("attempt", "writer", "moment")
    compactions = _read_log(spark, f"{target.rstrip('/')}/compactions", COMPACTIONS_SCHEMA)
    if compactions is None:
        return attempts
    nothing = [F.lit(None).cast("string").alias("writer"), F.lit(None).cast("timestamp").alias("moment")]
    return attempts.union(compactions.select("attempt", *nothing).distinct()).join(compactions.select(F.col("covered").alias("attempt")), "attempt", "left_anti")


def read_versions(spark: SparkSession, target: str) -> DataFrame:
    """All stored versions that may count, with the writer and the moment of each."""
    rows = _read_log(spark, docs_path(target), f"{DOCS_SCHEMA}, attempt STRING")
    if rows is None:
        return spark.createDataFrame([], DOCS_SCHEMA).select(*DOC_COLUMNS, *TYPED_COLUMNS, *ORIGIN_COLUMNS)
    batches = _live_attempts(spark, target).select("attempt", F.col("writer").alias("_writer"), F.col("moment").alias("_moment"))
    return rows.join(batches, "attempt").select(*DOC_COLUMNS, *TYPED_COLUMNS, *[F.coalesce(f"_{c}", c).alias(c) for c in ORIGIN_COLUMNS])


def read_rejects(spark: SparkSession, target: str, place: str = "origin STRING, token_pos INT, payload STRING") -> DataFrame:
    """Committed rejects: where they came from (columns of the job that wrote them) and ``reject_reason``."""
    return read_committed(spark, target, "rejects", f"{place}, reject_reason STRING")


def read_current(spark: SparkSession, target: str, prior: DataFrame | None = None) -> DataFrame:
    """Current content of a store folder, optionally layered over prior versions."""
    versions = read_versions(spark, target)
    if prior is not None:
        versions = as_versions(prior).unionByName(versions, allowMissingColumns=True)
    replaced = _read_log(spark, f"{target.rstrip('/')}/replaced", "index_name STRING, attempt STRING")
    if replaced is None:
        return current_documents(versions)
    return current_documents(versions, replaced.join(read_commits(spark, target), "attempt"))


def bulk_load(docs: DataFrame, target: str, batch_id: int = 0, writer: str | None = None) -> None:
    """Add a batch of documents to their indexes.

    Without ``writer`` the batch is new.  A job that may have to repeat a batch names itself and the batch's number.
    """
    write_batch(target, writer or new_writer("load"), batch_id, as_versions(docs, batch_id=batch_id))


def replace_indexes(docs: DataFrame, indexes: DataFrame, target: str, rejects: DataFrame | None = None, writer: str | None = None) -> None:
    """Replace each index in ``indexes`` wholly by its rows in ``docs`` (possibly none)."""
    write_batch(target, writer or new_writer("replace"), 0, as_versions(docs, batch_id=0), indexes, rejects)


def compact(spark: SparkSession, target: str, partitions: int | None = None, prior: DataFrame | None = None) -> None:
    """Rewrite a store's current content, in place of all its small files, into few large ones.

    Other jobs may go on writing: what is committed meanwhile is not covered, and every document keeps the
    moment of its version.  Files that are covered stay until someone removes them, but are no longer read for documents.
    ``prior`` versions are taken into the store, so later readers leave them out.

    Rows are range-partitioned by (index_name, doc_id), so a large index is
    spread over several tasks and a small one shares a task; each task writes
    one file per index it holds.  Typed columns and each document's number of versions are kept.
    """
    covered = [r["attempt"] for r in _live_attempts(spark, target).select("attempt").collect()]
    versions = read_current(spark, target, prior).withColumn("seq", F.lit(0).cast("bigint"))
    n, attempt = partitions or spark.sparkContext.defaultParallelism, uuid.uuid4().hex
    _write_docs(versions.repartitionByRange(n, "index_name", "doc_id").sortWithinPartitions("index_name", "doc_id"), target, attempt)
    record = spark.createDataFrame([(attempt, c) for c in covered or [None]], COMPACTIONS_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/compactions")


def read_compacted(spark: SparkSession, target: str) -> DataFrame:
    """The documents of a store's latest compaction; ``n_versions`` is the number of batches that wrote each before."""
    path = f"{target.rstrip('/')}/compactions"
    compactions = spark.read.schema(COMPACTIONS_SCHEMA).parquet(path)
    latest = compactions.select("attempt").distinct().join(compactions.select(F.col("covered").alias("attempt")), "attempt", "left_anti")
    schema = "index_name STRING, doc_id STRING, batch_id BIGINT, doc STRING, written_at TIMESTAMP, n_versions BIGINT, attempt STRING"
    return spark.read.schema(schema).parquet(docs_path(target)).join(latest, "attempt", "left_semi").drop("attempt")


# ---------------------------------------------------------------- document content


def canonical_doc(doc) -> "F.Column":
    """Order-free text form of a JSON document, numbers compared as doubles.

    Members are sorted by key; a number becomes ``n:<double>`` whatever its
    spelling (3, 3.0, 3e0), a string ``s:<json text>``, anything else its JSON.
    Two documents are equal as parsed JSON exactly when these texts are equal.
    """
    entries = F.map_entries(F.from_json(doc, "map<string,variant>"))

    def canon(v):
        kind = F.schema_of_variant(v)
        is_num = kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
        return (
            F.when(is_num, F.concat(F.lit("n:"), F.variant_get(v, "$", "double").cast("string")))
            .when(kind == "STRING", F.concat(F.lit("s:"), F.to_json(v)))
            .otherwise(F.to_json(v))
        )

    members = F.array_sort(F.transform(entries, lambda e: F.struct(e["key"].alias("k"), canon(e["value"]).alias("v"))))
    return F.to_json(members)
