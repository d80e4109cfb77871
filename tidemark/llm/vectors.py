"""Vectors of a stored table that can be computed with, and numbers to tell them apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.sharding import number_rows
from tidemark.session import work_dir


def finite(vector: Column) -> Column:
    """True for a vector with entries, all of them finite numbers; never NULL."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & sound, F.lit(False))


def numbered_vectors(table: DataFrame, column: str, stored: bool = False) -> tuple[DataFrame, int]:
    """Rows ``number``, ``vector`` and ``row`` (all columns) of the table's usable vectors, and their length.

    Vectors that are NULL or empty or hold NULL or infinite entries are left out, and so are those of another length
    than most (of equally frequent lengths, the greatest counts).  The length is 0 if none is left.
    ``stored`` says that ``table`` is a whole Parquet table as read; any other input is first written
    to the session's shared folder.
    """
    spark = table.sparkSession
    if not stored:
        folder = work_dir(spark, "vectors")
        table.write.parquet(folder)
        table = spark.read.parquet(folder)
    name = f"row.`{column.replace('`', '``')}`"
    rows = number_rows(table).where(finite(F.col(name))).select("number", F.col(name).alias("vector"), "row")
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = most["length"] if most else 0
    return rows.where(F.size("vector") == length), length
