"""Notices are found as by a plain word scan; expressions follow the operators' strength and brackets."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import licenses


def plain_scan(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


TEXTS = [None, "", " -- ", "Under the MIT License", "under the mit licenses", "xunder the mit license", "CC-BY-NC cc by nc by nc",
         "É under\nthe  MIT, license; Apache License, Version 2.0", "apache license version 2 " * 3, "\x80 cc by nc", "cc by nc" + " word" * 50_000 + " CC BY NC"]


def test_base_notices(spark):
    rng = random.Random(2)
    pieces = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "é", "x", "-", "\n"]
    texts = TEXTS + [" ".join(rng.choice(pieces) for _ in range(200)) + " cc by nc" * (i % 2) for i in range(50)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in df.select("text", licenses.licenses(F.col("text")).alias("f")).collect():
        assert (r.f.n_words, r.f.n_base, r.f.first_word, r.f.last_word, r.f.base_labels) == plain_scan(r.text)
        assert set(r.f.base_labels.split(",")) <= set(r.f.labels.split(",")) | {""} and 0 <= r.f.score <= 1


@pytest.mark.parametrize("text, postfix", [
    ("MIT", ["mit"]),
    ("MIT OR Apache-2.0 AND BSD-3-Clause", ["mit", "apache-2.0", "bsd-3-clause", "and", "or"]),
    ("(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0", ["mit", "apache-2.0", "or", "gpl-2.0-only", "classpath-exception-2.0", "with", "and"]),
    ("MIT */ int main", ["mit"]),
    ("MIT OR", ["mit"]),
    ("MIT OR (", ["mit"]),
    ("((MIT", ["mit"]),
    (") MIT", []),
    ("", []),
])
def test_expressions(text, postfix):
    assert licenses.parse_expression(text) == postfix


def test_freedom_of_expressions():
    value = lambda text: licenses.evaluate(licenses.parse_expression(text))[1]
    assert value("MIT OR CC-BY-NC-4.0") == 1.0
    assert value("MIT AND CC-BY-NC-4.0") == 0.2
    assert value("GPL-2.0-only") < value("GPL-2.0-only WITH Classpath-exception-2.0") < 1
    assert value("") == 0


def test_tags_add_labels():
    found = licenses.scan("// SPDX-License-Identifier: MIT OR GPL-2.0-only\ncode", licenses._automaton())
    assert found["labels"] == "gpl-2.0-only,mit" and found["base_labels"] == "" and found["score"] == 1.0
