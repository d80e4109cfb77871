"""Feed topic wildcards and index-mapping typing on small made-up values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.topics import literal_prefix, matches_topic


@pytest.mark.parametrize(
    "flt, topic, keep",
    [
        ("AIR/#", "AIR", True), ("AIR/#", "AIR/Test/PM25", True), ("AIR/#", "AIR/Test/PM25/live", True),
        ("AIR/#", "AIRX/Test/PM25", False), ("AIR/#", "air/Test/PM25", False), ("AIR/#", "OTHER/Test/PM25", False),
        ("AIR/+/PM25", "AIR/Test/PM25", True), ("AIR/+/PM25", "AIR/Test/x/PM25", False),
        ("AIR/+", "AIR/", True), ("AIR/Tëst/#", "AIR/Tëst/PM25", True), ("#", "anything/at/all", True),
        ("A.R/#", "AIR/x", False), ("AIR", "AIR/x", False),
    ],
)
def test_topic_wildcards(spark, flt, topic, keep):
    df = spark.createDataFrame([(topic,)], "topic string")
    assert df.select(matches_topic(F.col("topic"), flt).alias("k")).first().k is keep


def test_literal_prefix():
    assert literal_prefix("AIR/#") == "AIR" and literal_prefix("AIR/+/x") == "AIR" and literal_prefix("#") == ""
