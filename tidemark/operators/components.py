"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The least member of each node's component: ``node``, ``component``.

    ``links`` has two columns of one type, in any direction; links with a NULL end
    are ignored, and a node linked only to itself is its own component.

    Every step links each node's neighbours to the least node of its
    neighbourhood, first the larger neighbours, then the smaller ones.  Chains shorten
    by about half in a step, so the number of steps grows with the logarithm of the
    longest one; steps go on until no link changes.  Neighbourhoods are only ever
    reduced to their minimum and never gathered, so a node may have any number
    of links.  Each step is written to the session's shared folder.
    """
    spark = links.sparkSession
    a, b = links.columns
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    nodes = pairs.select("u").union(pairs.select("v")).distinct()
    edges = _stored(spark, pairs.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        # Larger neighbours: link them to the least node of the neighbourhood.
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = _stored(spark, large)
        # Smaller neighbours: link them, and the node itself, to the least of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
        edges = _stored(spark, small.distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    return nodes.withColumnRenamed("u", "node").join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _stored(spark, df: DataFrame) -> DataFrame:
    folder = work_dir(spark, "links")
    df.write.parquet(folder)
    return spark.read.parquet(folder)
