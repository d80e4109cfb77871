"""A log folder read as a stream is taken in few micro-batches, however many files it has."""

from tidemark.sources.logs import read_log_stream


def test_small_files_share_a_micro_batch(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(120):
        (tmp_path / "in" / f"{i}.log").write_text(f"a |n={i}\nb |n={i}\n")
    query = (read_log_stream(spark, str(tmp_path / "in")).writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
    assert spark.read.parquet(str(tmp_path / "out")).count() == 240
