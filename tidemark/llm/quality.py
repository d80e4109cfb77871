"""Document quality from the text itself and from the site that it comes from.

A logistic classifier, trained on labelled documents, judges each text by its form: letter
case, symbols, repetition, word lengths.  Its probabilities are then gathered by site
and by path within the site.  Hierarchical empirical Bayes estimates the share of
good documents of each: a site with many documents speaks for itself, a sparse one
is shrunk toward the global share, and a path toward its site.  How strongly
follows from how much sites really differ.  The document's odds are finally
multiplied by those of its path against the global ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words
from tidemark.llm.toxicity import training_sample
from tidemark.session import work_dir

#: At most so many labelled documents are used for training.
TRAINING_DOCUMENTS = 20_000
#: Documents with at least this probability of being good are kept.
GOOD = 0.5
#: Bounds of the prior's strength, in documents.
WEAKEST, STRONGEST = 2.0, 10_000.0
#: Probabilities are kept this far from 0 and 1, and a text without words has the lower bound.
LEAST = 0.01

_CLASSES = {"upper": range(65, 91), "digit": range(48, 58), "symbol": [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"()-?"],
            "mark": [ord(c) for c in ".,;:?!"], "line": [10]}


class Model(NamedTuple):
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the intercept


def describe(texts: pa.Array) -> np.ndarray:
    """Features of whole texts, one row each."""
    out = [np.empty((0, len(_CLASSES) + 6))]
    for _, data, offsets in words.text_slices(pa.record_batch({"text": texts})):
        size = np.maximum(np.diff(offsets), 1)
        columns = []
        for own in _CLASSES.values():
            member = np.zeros(256, bool)
            member[list(own)] = True
            columns.append(np.diff(np.concatenate([[0], np.cumsum(member[data])])[offsets]) / size)
        found = words.hash_words(data, offsets, words.SPACED)
        letters = words.hash_words(data, offsets, words.ALPHABETIC)
        n, own = np.diff(found.bounds), np.repeat(np.arange(len(size)), np.diff(found.bounds))
        same = np.zeros(len(found.hashes) + 1)
        same[2:] = np.cumsum((found.hashes[1:] == found.hashes[:-1]) & (own[1:] == own[:-1])) if len(own) else []
        distinct = np.array([len(np.unique(found.hashes[a:b])) for a, b in zip(found.bounds[:-1], found.bounds[1:])])
        columns += [(same[found.bounds[1:]] - same[found.bounds[:-1]]) / np.maximum(n, 1), np.log1p(n) - np.log1p(distinct), np.log1p(n), np.log1p(size / np.maximum(n, 1)),
                    np.diff(letters.bounds) / np.maximum(n, 1), (n == 0).astype(float)]
        out.append(np.column_stack(columns))
    return np.concatenate(out)


def fit(features: np.ndarray, good: np.ndarray, penalty: float = 1.0, steps: int = 30) -> Model:
    """Logistic regression by Newton's method.  Without both kinds of labels it gives their smoothed share."""
    center, scale = np.zeros(features.shape[1]), np.ones(features.shape[1])
    if len(features):
        center, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.column_stack([(features - center) / scale, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    weights[-1] = np.log((good.sum() + 1) / (len(good) - good.sum() + 1))
    if 0 < good.sum() < len(good):
        ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (good - p) - ridge @ weights)
    return Model(center, scale, weights)


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from the texts of at most ``limit`` documents with a ``quality`` label (1 is good).  Equal texts count once."""
    def features(batches):
        for batch in batches:
            yield pa.record_batch({"label": batch["label"], "features": pa.array(list(describe(batch["text"])), pa.list_(pa.float64()))})

    sample = F.broadcast(training_sample(labels, "quality", limit))
    found = docs.select("doc_id", "text").join(sample, "doc_id").select("label", "text").dropDuplicates(["text"]).mapInArrow(features, "label int, features array<double>").toArrow()
    rows = np.array(found["features"].to_pylist(), float).reshape(len(found), len(_CLASSES) + 6)
    return fit(rows, found["label"].to_numpy().astype(float))


def text_quality(text: Column, model: Model) -> Column:
    """The classifier's probability that a text is good.  NULL and texts without words have the least."""
    @F.arrow_udf("double")
    def judged(texts: pa.Array) -> pa.Array:
        features = describe(texts)
        z = ((features - model.center) / model.scale) @ model.weights[:-1] + model.weights[-1]
        return pa.array(np.where(features[:, -1] > 0, LEAST, np.clip(1 / (1 + np.exp(-np.clip(z, -30, 30))), LEAST, 1 - LEAST)))

    return judged(text)


def prior_strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior of a group weighs, by the method of moments.

    ``groups`` has the number ``n`` of documents and the sum ``good`` of their probabilities.  If
    groups differ no more than chance makes them, the prior is strong.
    """
    spread = mean * (1 - mean)
    got = groups.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - mean, 2)).alias("between"), F.count("*").alias("groups"),
                     F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares")).first()
    room = got["n"] - got["squares"] / got["n"]
    real = (got["between"] - (got["groups"] - 1) * spread) / room if room > 0 else 0.0
    return min(max(spread / real - 1, WEAKEST), STRONGEST) if real > 0 else STRONGEST


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def judge(docs: DataFrame, model: Model, site: str = "source", path: str = "lang") -> DataFrame:
    """The quality of every document.

    Returns ``doc_id``, ``site`` and ``path``, the ``text_quality`` by the classifier, the posterior shares
    ``site_quality`` and ``path_quality``, the final ``score`` and whether to ``keep`` the document.  NULL is a
    site or path of its own.  Other columns are not read.  An empty table gives none.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "text-quality")
    docs.select("doc_id", F.col(site).alias("site"), F.col(path).alias("path"), text_quality(F.col("text"), model).alias("text_quality")).write.parquet(folder)
    judged = spark.read.parquet(folder)
    mean = judged.agg(F.avg("text_quality")).first()[0]
    if mean is None:
        return judged.selectExpr("*", "0D AS site_quality", "0D AS path_quality", "0D AS score", "false AS keep")
    sums = [F.count("*").alias("n"), F.sum("text_quality").alias("good")]
    sites, paths = judged.groupBy("site").agg(*sums), judged.groupBy("site", "path").agg(*sums)
    own, within = prior_strength(sites, mean), prior_strength(paths, mean)
    sites = sites.select(F.col("site").alias("of"), ((F.col("good") + own * mean) / (F.col("n") + own)).alias("site_quality"))
    paths = (paths.join(sites, F.col("site").eqNullSafe(F.col("of")))
             .select("of", F.col("path").alias("under"), "site_quality", ((F.col("good") + within * F.col("site_quality")) / (F.col("n") + within)).alias("path_quality")))
    score = 1 / (1 + F.exp(-(_odds(F.col("text_quality")) + _odds(F.col("path_quality")) - _odds(F.lit(mean)))))
    return (judged.join(paths, F.col("site").eqNullSafe(F.col("of")) & F.col("path").eqNullSafe(F.col("under")))
            .select("doc_id", "site", "path", "text_quality", "site_quality", "path_quality", score.alias("score"), (score >= GOOD).alias("keep")))
