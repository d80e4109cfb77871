"""From raw documents to shuffled shards of a clean training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is a stored Parquet table
with the columns of ``documents``, and returns what it keeps.  ``run`` applies all
stages to the documents of a folder of tables and stores every result in the
session's shared folder, so a failure later on loses no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, mixing, ngram_join, sharding, toxicity
from tidemark.llm.queries import REPEATS, SHARDS
from tidemark.session import read_table, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, does not reject."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < toxicity.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    folder = work_dir(spark, "repeated-rows")
    ngram_join.near_duplicates(docs, stored=True).where("NOT first").select("number").write.parquet(folder)
    kept = sharding.number_rows(docs).join(spark.read.parquet(folder), "number", "left_anti")
    return kept.select("row.*")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    found = decontamination.leaks(F.col("text"), read_table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mixing.mix_sources(docs, repeats=REPEATS, stored=True).drop("mix")


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard and slot where each belongs."""
    return sharding.shard_rows(docs, SHARDS, stored=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked_benchmarks),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
