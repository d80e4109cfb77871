"""Batch jobs: the archive backfill with its load report, and the repair of rejected messages.

``backfill`` rebuilds one analysis index per log-file date from a set of log
lines.  It parses, validates and numbers every line once, writes that verdict
table next to the store (which cuts the lineage, so the three outputs below do
not parse the archive three times), then from it:

* appends the accepted documents as a new store batch and marks every index
  named by an input file as replaced by that batch, so an index whose files
  hold no accepted line ends empty and other indexes are untouched;
* writes rejected lines with their reason to the batch's rejects;
* returns the per-file load report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import batch_dialect as bd
from tidemark.operators import documents as docs
from tidemark.operators import mappings
from tidemark.operators import stream_dialect as sd
from tidemark.operators.repair import repaired_records
from tidemark.session import work_dir
from tidemark.streaming import indexing


def load_report(verdicts: DataFrame) -> DataFrame:
    """Per file: ``n_lines`` (every line), ``n_accepted``, ``n_rejected`` and its index."""
    return verdicts.groupBy("file_path").agg(
        F.first("index_name", ignorenulls=True).alias("index_name"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("n_accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("n_rejected"),
    )


def typed_columns() -> list:
    """The declared types of accepted lines: a geo point from the converted coordinates,
    ``date`` and ``datetime`` as instants (zoneless text is read as UTC)."""
    accepted = F.col("reject_reason").isNull()
    return [
        F.when(accepted, F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"))).alias("geo"),
        F.when(accepted, mappings.date_value(F.try_element_at(F.col("fields"), F.lit("date")))).alias("date"),
        F.when(accepted, mappings.date_value(F.col("datetime"))).alias("event_time"),
    ]


def backfill(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    prefix: str = "analysis-",
    files: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the indexes of ``lines`` (archive view rows) in the store at ``target``.

    ``files`` lists the input files (``file_path``), so that a file with no line
    still replaces its index; it defaults to the files of ``lines``.  Returns
    the load report, read from the written verdict table.
    """
    writer = docs.new_writer("backfill")
    run = f"{target.rstrip('/')}/runs/{writer}"
    records = bd.backfill_records(lines, prefix).select(
        "file_path", "line_no", "payload", "index_name", "doc_id", "doc", "reject_reason", *typed_columns()
    )
    records.write.mode("errorifexists").parquet(run)
    staged = spark.read.parquet(run)

    accepted = staged.filter(F.col("reject_reason").isNull()).select(
        "index_name", F.col("doc_id").cast("string").alias("doc_id"), "doc", *docs.TYPED_COLUMNS
    )
    file_list = (files if files is not None else staged).select("file_path").distinct()
    names = bd.index_name_of(F.substring_index(F.col("file_path"), "/", -1), prefix)
    indexes = file_list.select(names.alias("index_name")).filter(F.col("index_name").isNotNull()).distinct()
    rejects = staged.filter(F.col("reject_reason").isNotNull()).select(
        "file_path", "line_no", F.col("payload").alias("line"), "reject_reason"
    )
    docs.replace_indexes(accepted, indexes, target, rejects, writer)
    return load_report(staged)


def repair_rejects(payloads: DataFrame, target: str, index_name: str = indexing.INDEX) -> None:
    """Index the messages of ``payloads`` (queue rows) that stream indexing rejects but that can be repaired.

    See :func:`tidemark.operators.repair.repaired_records`.  Documents keep the ids that the stream would give them, so a
    second run adds none.  What cannot be repaired is written to the store's rejects with its reason.
    """
    spark, staged = payloads.sparkSession, work_dir(payloads.sparkSession, "repaired-records")
    repaired_records(sd.stream_records(payloads)).write.parquet(staged)
    records = spark.read.parquet(staged)
    fixed = sd.add_documents(sd.accepted(records), index_name)
    rows = fixed.select("doc_id", F.lit(0).cast("bigint").alias("batch_id"), F.lit(0).cast("bigint").alias("seq"), "doc", F.current_timestamp().alias("written_at"),
                        *indexing.typed_columns("UTC"), "origin", "token_pos", "device_id", "location", "datetime",
                        F.col("rejected_for").alias("reject_reason"), "index_name")
    rejects = sd.rejected(records).select("origin", "token_pos", F.col("message").alias("payload"), "reject_reason")
    docs.write_batch(target, docs.new_writer("repair"), 0, rows, rejects=rejects)
