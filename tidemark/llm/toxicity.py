"""Toxic passages found as maximum-scoring segments of a text.

Training counts, in labelled documents, how many toxic and clean ones hold each
word and each word beginning.  Their log-odds with a small prior form the
scores: terms that are significantly commoner in toxic documents, by a
likelihood-ratio test, score above zero, every other word a little below.  A
linear-time scan then finds all maximal segments of a text, its candidate passages.

Scores are log-likelihood ratios, so by extreme-value theory a text of n words
holds about ``CHANCE * n * exp(-s)`` segments of score s by chance.  What a passage
scores beyond the level expected by chance is evidence; the evidence of all significant
passages and the share of toxic documents, up to a limit, give the document's probability.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words

#: At most so many labelled documents are used for training.
TRAINING_DOCUMENTS = 20_000
#: Beginnings of so many bytes count as terms beside whole words, so that inflected forms share evidence.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Every term counts as if it stood in so many more documents, toxic ones in their usual share.  So a rare term
#: needs a few toxic documents to score, however many labels there are.
PRIOR_DOCUMENTS = 2.0
#: Least z-score of a term's toxic documents against their usual share (signed root of the likelihood ratio).
SIGNIFICANT = 2.5
#: A toxic term is at least so many times commoner in toxic documents; weaker ones tell subjects and languages apart.
TELLING = 12.0
#: Starting points of chance segments per word of text.
CHANCE = 0.1
#: Documents with at least this probability are toxic.
TOXIC = 0.3
#: A text without evidence is at most this probably toxic, however many of the labelled documents are.  Less than ``TOXIC``.
UNPROVEN = 0.25

RESULT = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])


class Model(NamedTuple):
    terms: np.ndarray  # sorted hashes of toxic terms
    scores: np.ndarray  # the score of each
    other: float  # the score of any other word, below zero
    prior: float  # log-odds of a document being toxic, before any evidence


def training_sample(labels: DataFrame, label: str = "toxic", limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """One row per labelled document, at most ``limit`` of them, chosen by a hash of the id.

    Rows without id or label are ignored; a document labelled both ways counts as positive.
    """
    each = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
            .groupBy("doc_id").agg(F.max(F.col(label)).cast("int").alias("label")))
    return each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def _count_terms(batches):
    """Per batch and term, the clean and toxic documents that hold it; term NULL: documents and words."""
    for batch in batches:
        for rows, data, offsets in words.text_slices(batch):
            found = words.hash_words(data, offsets, words.ALPHABETIC, BEGINNINGS)
            toxic = rows.column("label").to_numpy(zero_copy_only=False) > 0
            own = [[], []]
            for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
                own[int(toxic[i])].append(np.unique(np.concatenate([found.hashes[a:b], *(h[a:b] for h in found.prefixes.values())])))
            sizes = np.diff(found.bounds)
            yield pa.record_batch({"term": pa.array([None], pa.int64()), "clean": [int((~toxic).sum())], "toxic": [int(toxic.sum())],
                                   "toxic_words": [int(sizes[toxic].sum())]})
            for k in (0, 1):
                terms, counts = np.unique(np.concatenate(own[k] or [np.empty(0, np.uint64)]), return_counts=True)
                none = np.zeros(len(terms), np.int64)
                yield pa.record_batch({"term": terms.view(np.int64), "clean": none if k else counts, "toxic": counts if k else none, "toxic_words": none})


def _surplus(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Twice the log-likelihood ratio of each term's own toxic share against the usual ``share``."""
    both = toxic + clean
    part = lambda count, expected: count * np.log(np.maximum(count, 1) / np.maximum(expected, 1e-300))
    return 2 * (part(toxic, both * share) + part(clean, both * (1 - share)))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """Learn term scores from the texts of at most ``limit`` labelled documents.

    Equal texts count once.  Without toxic training documents the model knows no
    toxic term and calls every text clean.
    """
    sample = F.broadcast(training_sample(labels, limit=limit))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(sample, "doc_id").select("text", "label")
    counted = (texts.dropDuplicates(["text"]).mapInArrow(_count_terms, "term long, clean long, toxic long, toxic_words long")
               .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.sum("toxic_words").alias("toxic_words")))
    counted = counted.where("term IS NULL OR toxic > 1").toArrow()  # bounded by the sample
    term, clean, toxic = counted["term"], counted["clean"].to_numpy(), counted["toxic"].to_numpy()
    total = np.flatnonzero(term.is_null().to_numpy())
    if not len(total) or not toxic[total[0]]:
        return Model(np.empty(0, np.uint64), np.empty(0), -1.0, -math.log(100))
    at = total[0]
    n_clean, n_toxic, n_words = int(clean[at]), int(toxic[at]), int(counted["toxic_words"][at].as_py())
    own = np.arange(len(toxic)) != at
    hashes, clean, toxic = term.filter(pa.array(own)).to_numpy().view(np.uint64), clean[own], toxic[own]
    share = n_toxic / (n_clean + n_toxic)
    log_rate = lambda count, total, part: np.log((count + PRIOR_DOCUMENTS * part) / (total + PRIOR_DOCUMENTS))
    odds = log_rate(toxic, n_toxic, share) - log_rate(clean, n_clean, 1 - share) if n_clean else np.zeros(len(toxic))
    keep = (odds >= math.log(TELLING)) & (_surplus(toxic, clean, share) >= SIGNIFICANT**2)
    order = np.argsort(hashes[keep])
    rate = min(0.5, max(toxic[keep].sum(), 1) / max(n_words, 1))
    prior = min(math.log((n_toxic + 1) / (n_clean + 1)), math.log(UNPROVEN / (1 - UNPROVEN)))
    return Model(hashes[keep][order], odds[keep][order], math.log1p(-rate), prior)


def maximal_segments(positions, scores, other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last, score) of a sequence, in linear time.

    Only the entries that score above zero are given, by position; every other entry
    scores ``other``, below zero.  This is the Ruzzo-Tompa algorithm.
    """
    segments: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, link
    total, previous = 0.0, -1
    for at, score in zip(positions, scores):
        total += other * (at - previous - 1)
        first, before, previous = at, total, at
        total += score
        link = len(segments) - 1
        while True:
            while link >= 0 and segments[link][2] >= before:
                link = segments[link][4]
            if link < 0 or segments[link][3] >= total:
                segments.append((first, at, before, total, link))
                break
            joined = link  # and all segments since
            first, _, before, _, link = segments[joined]
            del segments[joined:]
    return [(first, last, after - before) for first, last, before, after, _ in segments]


def _word_scores(found: words.Words, model: Model) -> np.ndarray:
    """The best score of any term of each word; 0 where none is toxic."""
    best = np.zeros(len(found.hashes))
    if len(model.terms):
        for hashes in (found.hashes, *found.prefixes.values()):
            at = np.minimum(np.searchsorted(model.terms, hashes), len(model.terms) - 1)
            best = np.maximum(best, np.where(model.terms[at] == hashes, model.scores[at], 0))
    return best


def score_texts(texts: pa.Array, model: Model) -> pa.Array:
    """Probability of being toxic, and the significant passages, of every text."""
    out = []
    for _, data, offsets in words.text_slices(pa.record_batch({"text": texts})):
        found = words.hash_words(data, offsets, words.ALPHABETIC, BEGINNINGS)
        scores = _word_scores(found, model)
        hits = np.flatnonzero(scores)
        bounds = np.searchsorted(hits, found.bounds)
        for i in range(len(offsets) - 1):
            first, last = found.bounds[i], found.bounds[i + 1]
            chance = math.log(CHANCE * max(last - first, 1 / CHANCE))
            evidence, passages = -chance, []
            own = hits[bounds[i]:bounds[i + 1]]
            if len(own):
                segments = maximal_segments((own - first).tolist(), scores[own].tolist(), model.other)
                strong = [s for s in segments if s[2] > chance]
                evidence = sum(s[2] - chance for s in strong) if strong else max(s[2] for s in segments) - chance
                text = data[offsets[i]:offsets[i + 1]].tobytes()
                for a, b, score in strong:
                    start = int(found.starts[first + a] - offsets[i])
                    end = int((found.starts[first + b + 1] if first + b + 1 < last else offsets[i + 1]) - offsets[i])
                    lead = len(text[:start].decode("utf-8", "replace"))
                    passages.append({"start": lead, "end": lead + len(text[start:end].decode("utf-8", "replace").rstrip()), "score": score})
            out.append({"score": 1 / (1 + math.exp(-max(min(evidence + model.prior, 700), -700))), "passages": passages})
    return pa.array(out, RESULT)


def toxicity(text: Column, model: Model) -> Column:
    """``score`` (0 to 1) and significant ``passages`` of a text column.

    Passages are spans of code points, end exclusive, with their score.  NULL and empty
    texts have no passage and the low score of a text without evidence.
    """
    kind = "struct<score: double, passages: array<struct<start: int, end: int, score: double>>>"

    @F.arrow_udf(kind)
    def scored(texts: pa.Array) -> pa.Array:
        return score_texts(texts, model)

    return scored(text)
