"""Every stage takes effect on what the one before it kept, and clean documents stay."""

import random

import corpus_pipeline

RUDE = ["blarg", "snotface", "grubworm", "muckling"]  # made up for the test


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n=120: [f"w{rng.randrange(3000)}" for _ in range(n)]
    docs, labels = [], []
    for i in range(240):
        words = text()
        if i % 6 == 0:
            for _ in range(5):
                words[rng.randrange(len(words))] = rng.choice(RUDE)
        docs.append((i, " ".join(words), "en", f"s{i % 3}", None))
        labels.append((i, 1, int(i % 6 == 0)))
    item = " ".join(text(40))
    docs.append((300, " ".join(text(50)) + " " + item, "en", "s0", 1))
    docs += [(301, docs[1][1] + " end", "en", "s1", 2), (1, docs[1][1], "en", "s1", 3)]
    docs += [(302, None, None, None, None), (303, "", "en", "s2", None), (None, " ".join(text()), "en", "s1", None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == {i for i in range(240) if i % 6} | {302, 303, None}
    assert sorted((r.shard, r.slot) for r in got) == sorted((p % 8, p // 8) for p in range(len(got)))


def test_no_documents(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.collect() == [] and got.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
