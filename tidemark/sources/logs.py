"""Archived log lines with file provenance.

Each line of a log file is ``<topic> <message>``; the topic is the text before
the first ``" |"``.  Lines keep every character, including a carriage return
before the newline: lines are split on ``\\n`` only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def topic_prefix(line: Column) -> Column:
    """Text before the first ``" |"`` of a line, or NULL when there is none."""
    return F.when(F.instr(line, " |") > 0, F.substring_index(line, " |", 1))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def log_line_rows(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` rows → the archive view with file name and topic."""
    return lines.select(
        "file_path",
        file_name(F.col("file_path")).alias("file_name"),
        "line_no",
        topic_prefix(F.col("line")).alias("topic"),
        F.col("line").alias("payload"),
    )


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """A table of archived lines (``file_path, line_no, line``) stored as Parquet."""
    return log_line_rows(spark.read.parquet(path))


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw log files → one row per line with ``file_path`` and 1-based ``line_no``.

    Large files are read in several pieces.  A line's number is its place within its piece plus
    the number of lines in the pieces before, which one row per piece tells.
    """
    place = F.col("_metadata")
    lines = (
        spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(paths)
        .select(place["file_path"].alias("file_path"), place["file_block_start"].alias("_piece"),
                F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    )
    before = Window.partitionBy("file_path").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("file_path", "_piece").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = lines.join(pieces, ["file_path", "_piece"])
    return log_line_rows(numbered.select("file_path", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line"))


def read_log_stream(spark: SparkSession, folder: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """New files in ``folder`` (and those already there) as a stream of lines.

    The file source records every file it has taken in the query checkpoint, so
    a restarted query reads no file twice.  A stream cannot look up the pieces of a file, so
    each file is read whole by one task, which numbers its lines; it must fit in that task's memory.

    A micro-batch is bounded by the size of its files, not by their number, so an archive of many small
    files takes few of them.
    """
    files = (
        spark.readStream.option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .text(folder, wholetext=True)
    )
    text = F.col("value")
    # A final newline ends the last line; it does not start an empty one.
    body = F.when(text.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(text)
    lines = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    split = files.select(F.col("_metadata.file_path").alias("file_path"), F.posexplode(lines).alias("pos", "line"))
    return log_line_rows(split.select("file_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


def read_log_file_list(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_path`` of every log file under ``paths``, empty files included.

    An emptied log file has no line but must still replace its index, and Spark's readers skip it.
    The paths come from the file index that the session's driver builds for any read; contents are not read.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).inputFiles()
    return spark.createDataFrame([(p,) for p in listed], "file_path STRING")
