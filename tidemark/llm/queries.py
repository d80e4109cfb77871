"""Each corpus operator applied to its whole table, with the settings used in production."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, html_text, licenses, mixing, ngram_join, packing, quality, secrets, sharding, toxicity, vector_codes, vector_search, whitening
from tidemark.llm.vectors import finite
from tidemark.session import read_table

SHARDS = 8
#: No source is read more than this many times as often as another.
REPEATS = 2.0


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by at most one.

    ``size`` is the text's UTF-8 length plus 1 and ``text_crc32`` its checksum
    (those of an empty text for NULL).  The number of shards is part of the
    places, so there is no ``grown_shard``.
    """
    sized = sharding.shard_rows(read_table(spark, sf_dir, "documents").select("doc_id", "text"), SHARDS, stored=True)
    text = F.coalesce("text", F.lit(""))
    return sized.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from three quarters of the labelled ones.

    Documents whose id has remainder 2 (checksum of its digits, modulo 4) are held
    out of training.  ``passages`` are the significant toxic spans in code points.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= toxicity.TOXIC).cast("int").alias("predicted"), "found.passages")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents to train on, by source and pass, when small sources are read up to twice.

    Every document is drawn at least once; those of smaller sources may appear again in a second pass.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, repeats=REPEATS, stored=True)
    return mixed.select("doc_id", "source", "mix.pass", "mix.block", "mix.place", "mix.weight")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of shingles and the least doc_id of its group of near-duplicates."""
    found = ngram_join.near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"), stored=True)
    return found.select("doc_id", "n_shingles", "component_id")


def find_leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items: one row per document and item, with the place of the best match."""
    docs = read_table(spark, sf_dir, "documents")
    found = decontamination.leaks(F.col("text"), read_table(spark, sf_dir, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices and labels of every document, and how freely it may be reused."""
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", licenses.licenses(F.col("text")).alias("found")).select("doc_id", "found.*")


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The places of secrets in every document, as ``kind:start:end`` in code points.

    ``n_assign``, ``n_access``, ``n_hex`` and ``base_sha256`` sum up the kinds found by pattern;
    ``spans`` also lists other random strings, of kind ``random``.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs))).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    names = F.array(*map(F.lit, ("assign", "access", "hex", "random")))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, from its text, its source and its language within the source."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.judge(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))


def render_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every web page, laid out in lines."""
    return read_table(spark, sf_dir, "pages").select("page_id", "url", html_text.visible_text(F.col("html")).alias("text"))


def find_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    return vector_search.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, stored=True)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token sequences of at most 4096: which piece of a document stands where.

    The vocabulary is ``word_bpe_49k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    packed = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.col("checksum").alias("ids_crc32"), F.col("sequence").alias("sequence_id"), "offset")


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four widest whitened components of every embedding, whose entries count in whole 256ths, rounded down.

    ``n`` is the number of distinct vectors, which the components are learnt from.  ``deviation`` is the squared
    distance of ``n`` times the vector from their sum.  ``explained`` is the component's share of the variance.
    ``identity_error`` says how far the whitened vectors are from uncorrelated with variance one.
    """
    rows = read_table(spark, sf_dir, "embeddings").where(finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    found, model = whitening.whiten(rows.select("vec_id", whole.alias("vector")), "vector", components=4)
    count, sums = F.lit(model.count).cast("long"), F.array(*[F.lit(int(s)).cast("long") for s in model.sums])
    deviation = F.aggregate(F.zip_with("vector", sums, lambda x, total: count * x - total), F.lit(0).cast("long"), lambda all_, x: all_ + x * x)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return (found.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), count.alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.error).alias("identity_error")))


def compress_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A code of eight bytes for every embedding, whose entries count in whole 4096ths, rounded down.

    ``code`` has two hex digits a part, ``error`` is the squared distance to what the code stands for, and
    ``label_error`` its sum over all embeddings with the same label.  ``codebooks_sha256`` identifies the codebooks.
    """
    rows = read_table(spark, sf_dir, "embeddings").where(finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 4096).cast("long"))
    found, books = vector_codes.encode(rows.select("vec_id", "label", whole.alias("vector")), "vector", "vec_id")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    # A label may hold a large part of all rows: its sum is repeated, so that no task joins all of them.
    spread = 16
    totals = found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).withColumn("of_share", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    shared = found.withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(spread)).cast("int"))
    joined = shared.join(totals, F.col("label").eqNullSafe(F.col("of_label")) & (F.col("share") == F.col("of_share")))
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
