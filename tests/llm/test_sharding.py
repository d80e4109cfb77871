"""Shuffling into shards is a permutation with even, gapless shards that anyone can recompute."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import sharding


@pytest.mark.parametrize("total", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_places_are_a_permutation(total):
    places = sharding.permute(np.arange(total), total, seed=7)
    assert sorted(places.tolist()) == list(range(total))
    if total > 100:
        assert abs(np.corrcoef(places, np.arange(total))[0, 1]) < 0.2
        assert (places != sharding.permute(np.arange(total), total, seed=8)).any()


def test_shards_are_even_and_recomputable(spark, tmp_path):
    rows = [(i % 5 if i % 7 else None, None if i % 3 else "", "extra", i) for i in range(101)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot string, number int").repartition(4)
    df.write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    out = sharding.shard_rows(table, 8, seed=3, stored=True)
    assert out.columns == ["doc_id", "text", "number", "shard", "slot"]
    got = out.collect()
    assert sorted(r.number for r in got) == list(range(101))
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (12, 13)
    again = sharding.shard_rows(table.coalesce(1), 8, seed=3, stored=True).collect()
    assert {(r.number, r.shard, r.slot) for r in again} == {(r.number, r.shard, r.slot) for r in got}
    numbered = sharding.number_rows(table).select("number", F.col("row.number").alias("id")).collect()
    places = sharding.permute(np.array([r.number for r in numbered]), 101, seed=3)
    assert {r.id: (p % 8, p // 8) for r, p in zip(numbered, places)} == {r.number: (r.shard, r.slot) for r in got}


def test_any_frame_and_the_empty_table(spark):
    df = spark.range(10).filter("id > 3")
    got = sharding.shard_rows(df, 4).collect()
    assert sorted(r.id for r in got) == list(range(4, 10))
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (3, 0)]
    assert sharding.shard_rows(df.limit(0), 4).collect() == []
