"""A keyed table fed by streaming updates.

Each micro-batch's changed rows are appended with the batch id; the table's
content is, per key, the row of the largest batch id.  A replayed batch
appends rows identical to the first attempt, so reading stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def latest_by_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in keys and c != "_batch_id"]
    latest = F.max(F.struct("_batch_id", *values))
    return rows.groupBy(*keys).agg(latest.alias("_l")).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values])
