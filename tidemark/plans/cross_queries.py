"""Queries that compare or combine the stream and batch dialects.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import batch_dialect as bd
from tidemark.operators import stream_dialect as sd
from tidemark.plans import backfill_queries as bq
from tidemark.plans import stream_queries as sq
from tidemark.sources.logs import topic_prefix
from tidemark.plans.sql_common import BATCH_BASE, LINE_MESSAGES, STREAM_BASE, STREAM_RULES


def _share(verdicts: DataFrame, source: str) -> DataFrame:
    counts = verdicts.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("n_rejected"))
    total = F.sum("n_rejected").over(Window.partitionBy())
    return counts.select(
        F.lit(source).alias("source"), "reject_reason", "n_rejected", (F.col("n_rejected") / total).alias("share")
    ).filter(F.col("reject_reason").isNotNull())


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages by source (stream indexing, backfill) and reason, with their share."""
    stream = _share(sq.queue_verdicts(spark, tables_dir).select("reject_reason"), "stream")
    batch = _share(bd.add_verdicts(bq.parsed_archive(spark, tables_dir)).select("reject_reason"), "backfill")
    return stream.unionByName(batch)


def dialect_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived lines that the stream and batch dialects judge differently."""
    batch = bd.add_verdicts(bq.parsed_archive(spark, tables_dir)).select(
        "file_path", "line_no", "payload", F.col("reject_reason").alias("batch_reason")
    )
    prefix = topic_prefix(F.col("payload"))
    message = F.when(
        F.length(prefix) > 0, F.expr("substring(payload, instr(payload, ' ') + 1)")
    ).otherwise(F.col("payload"))
    stream = sd.add_verdicts(sd.parse_single_messages(batch.withColumn("message", message)), "UTC").select(
        "file_path", "line_no", "batch_reason", F.col("reject_reason").alias("stream_reason")
    )
    differ = (F.col("stream_reason").isNull() != F.col("batch_reason").isNull()) | (
        F.col("stream_reason").isNotNull() & (F.col("stream_reason") != F.col("batch_reason"))
    )
    return stream.filter(differ).select("file_path", "line_no", "stream_reason", "batch_reason")


# ---------------------------------------------------------------- reference SQL (DuckDB)


# Reference SQL: reject_reason_summary.
REJECT_REASON_SUMMARY_SQL = (
    "WITH " + STREAM_BASE.strip() + ", " + BATCH_BASE.strip() + """
    SELECT 'stream' AS source, reject_reason, count(*) AS n_rejected, count(*) / (SELECT count(*) FROM verdict) AS share
    FROM verdict WHERE reject_reason IS NOT NULL GROUP BY reject_reason
    UNION ALL
    SELECT 'backfill', reject_reason, count(*), count(*) / (SELECT count(*) FROM lverdict)
    FROM lverdict WHERE reject_reason IS NOT NULL GROUP BY reject_reason
    """
)

# Reference SQL: dialect_disagreements.
DIALECT_DISAGREEMENTS_SQL = (
    "WITH " + LINE_MESSAGES.strip() + ",\n" + STREAM_RULES.strip() + ",\n"
    + BATCH_BASE.strip() + """
    SELECT l.file_path, l.line_no, v.reject_reason AS stream_reason, l.reject_reason AS batch_reason
    FROM lverdict l JOIN verdict v ON v.origin = l.file_path AND v.token_pos = l.line_no
    WHERE (v.reject_reason IS NULL) <> (l.reject_reason IS NULL)
       OR (v.reject_reason IS NOT NULL AND l.reject_reason IS NOT NULL AND v.reject_reason <> l.reject_reason)
    """
)
