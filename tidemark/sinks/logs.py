"""Archiving the topic feed as daily log files, in the form that the backfill reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.operators.stream_dialect import message_tokens
from tidemark.session import work_dir

#: The lines of a day are put in order in slices of this length.
SLICE_MINUTES = 10


def archive_lines(feed: DataFrame, name: str = "feed") -> DataFrame:
    """Feed rows as numbered lines ``file_name, line_no, line``: one file a UTC day, one line per message.

    Lines read ``<topic> <message>`` and are ordered by capture.  A row that was delivered repeatedly counts once.  Line breaks
    become spaces.  Numbers have no gaps: each slice of a day starts where the slices before it end.
    """
    once = feed.dropDuplicates(["capture_id"])
    line = lambda token: F.translate(F.concat("topic", F.lit(" "), token), "\n", " ")
    day = F.date_format(times.utc_wall_clock(F.col("received_at")).cast("date"), "yyyyMMdd")
    lines = once.select(F.concat(F.lit(f"{name}.log-"), day).alias("file_name"), "received_at", "capture_id",
                        F.posexplode(F.transform(F.filter(message_tokens(F.col("payload")), lambda t: t != ""), line)).alias("_pos", "line"),
                        F.floor(F.unix_micros("received_at") / (SLICE_MINUTES * 60_000_000)).alias("_slice"))
    earlier = Window.partitionBy("file_name").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy("file_name", "_slice").agg(F.count("*").alias("_n")).select("file_name", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("file_name", "_slice").orderBy("received_at", "capture_id", "_pos")
    return (lines.withColumn("_nth", F.row_number().over(within)).join(starts, ["file_name", "_slice"])
            .select("file_name", (F.col("_start") + F.col("_nth")).alias("line_no"), "line"))


def write_log_files(lines: DataFrame, folder: str) -> None:
    """Write each ``file_name`` of numbered lines as one UTF-8 text file in ``folder``.

    Files are written aside and then moved into place one by one, so a reader sees a whole
    day or the one before it.  A file of the same name is replaced, other files stay.  One task writes a whole file, sorting on disk if need be.
    """
    spark = lines.sparkSession
    staged = work_dir(spark, "log-files")
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line")
     .write.partitionBy("file_name").option("lineSep", "\n").text(staged))
    _move_into_place(spark, staged, folder)


def _move_into_place(spark: SparkSession, staged: str, folder: str) -> None:
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(staged), hadoop.Path(folder)
    target.getFileSystem(conf).mkdirs(target)
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    files = source.getFileSystem(conf)
    context = hadoop.FileContext.getFileContext(target.toUri(), conf)
    for day in files.listStatus(source):
        name = day.getPath().getName()
        if day.isDirectory() and name.startswith("file_name="):
            for part in files.listStatus(day.getPath()):
                if part.getPath().getName().startswith("part-"):
                    context.rename(files.makeQualified(part.getPath()), target.getFileSystem(conf).makeQualified(hadoop.Path(target, name.removeprefix("file_name="))), overwrite)
