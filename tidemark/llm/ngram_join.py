"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least 0.8.  The join is a grouped prefix join:

1. Shingles are ordered from rare to common.  Two similar sets must then share one
   of the first fifth of their shingles, their prefixes.
2. Documents with equal sets form one class, and classes whose prefixes and sizes are
   equal form one group, so copies are joined once.
3. Groups that share a prefix shingle are paired, unless their sizes or the shingle's
   positions already rule the similarity out.
4. The pairs are expanded to their classes, and these are verified on the whole texts.

Copies come in families of any size, so pairs are not listed all at once.  First each
group is paired only with the leading group of each shingle, the one that has the
least before it.  Most families are connected then.  Only classes that share a
shingle but are still in different components are paired in full; pairs inside a
component could not change the result.  There the smaller set needs to be looked up only by the
first ninth of its shingles, and only among sets of about its size.  Texts that fill in one
template, each with so many words of its own that they are not similar, thus never meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words
from tidemark.llm.sharding import number_rows
from tidemark.operators.components import connected_components
from tidemark.session import work_dir

#: Shingle frequencies are counted in so many hash buckets.  Collisions only blur the order.
BUCKETS = 1 << 21
_BLOCK = 1 << 13

#: 100 * intersection >= 80 * union, with the sizes' sum for 180 * intersection >= 80 * sum.
SIMILAR = "9 * shared >= 4 * (n + m)"
#: Whether two sets may be similar whose first common shingle stands at these positions.
POSSIBLE = "5 * least(n, m) >= 4 * greatest(n, m) AND 9 * least(n - at, m - at_m) >= 4 * (n + m)"


def _text_sets(batch: pa.RecordBatch, column: str = "text"):
    """The sorted distinct shingles of each text, by slices of rows."""
    for rows, data, offsets in words.text_slices(batch, column):
        hashes, bounds = words.hash_shingles(words.hash_words(data, offsets))
        yield rows, [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(BUCKETS - 1)).astype(np.int64)


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """About how many documents hold each shingle, by hash bucket.

    Each task sends one count per bucket and the counts are added up in blocks, so what
    reaches the driver has a fixed size.
    """
    def count(batches):
        counts = np.zeros(BUCKETS, np.int32)
        for batch in batches:
            for _, sets in _text_sets(batch):
                counts += np.bincount(_bucket(np.concatenate(sets)), minlength=BUCKETS).astype(np.int32)
        yield from blocks({i: counts[i * _BLOCK:(i + 1) * _BLOCK] for i in range(BUCKETS // _BLOCK)})

    def blocks(found):
        if found:
            yield pa.record_batch({"block": pa.array(list(found), pa.int32()), "counts": [v.tobytes() for v in found.values()]})

    def add(batches):
        found = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(counts.as_buffer(), counts_type(len(counts.as_buffer())))
                found[block] = found.get(block, 0) + counts.astype(np.int64)
        yield from blocks(found)

    def counts_type(size):
        return np.int32 if size == 4 * _BLOCK else np.int64

    kind = "block int, counts binary"
    parts = docs.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind)
    total = np.zeros(BUCKETS, np.int64)
    for block, counts in parts.toLocalIterator():
        total[block * _BLOCK:(block + 1) * _BLOCK] = np.frombuffer(counts, np.int64)
    return total


def _fold(values: np.ndarray, size: int) -> int:
    """A hash of a set of hashes."""
    return int(words.mix(np.array([np.sum(words.mix(values), dtype=np.uint64) + np.uint64(size)]))[0])


def shingle_sets(rows: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``number``, ``doc_id``, set size ``n``, the ids of the document's class and group, and its prefix.

    A prefix shingle is given as its frequency (20 bits) and hash (44 bits), which sorts
    from rare to common.  Texts without words have no class.
    """
    shared = rows.sparkSession.sparkContext.broadcast(np.minimum(frequencies, (1 << 19) - 1).astype(np.uint64))

    def describe(batches):
        for batch in batches:
            for part, sets in _text_sets(batch):
                classes, groups, prefixes = [], [], []
                for s in sets:
                    n = len(s)
                    order = np.sort((shared.value[_bucket(s)] << np.uint64(44)) | (s >> np.uint64(20)))[:n - (4 * n + 4) // 5 + 1]
                    prefixes.append(order)
                    classes.append(_fold(s, n) if n else None)
                    groups.append(_fold(order, n) if n else None)
                ends = np.cumsum([0, *map(len, prefixes)])
                signed = lambda ids: pa.array([None if v is None else v - (1 << 64) if v >> 63 else v for v in ids], pa.int64())
                yield pa.record_batch({
                    "number": part["number"], "doc_id": part["doc_id"], "n": pa.array([len(s) for s in sets], pa.int64()),
                    "class": signed(classes), "group": signed(groups),
                    "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes).view(np.int64)))})

    return rows.select("number", "doc_id", "text").mapInArrow(describe, "number long, doc_id long, n long, class long, group long, prefix array<long>")


def _verify(batches):
    """Shared shingles of each pair of texts."""
    for batch in batches:
        for rows, sets in _text_sets(batch, "text_a"):
            others = [s for _, part in _text_sets(rows, "text_b") for s in part]
            shared = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(sets, others)]
            yield pa.record_batch({"a": rows["a"], "b": rows["b"], "shared": pa.array(shared, pa.int64()),
                                   "n": pa.array(map(len, sets), pa.int64()), "m": pa.array(map(len, others), pa.int64())})


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _pairs(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _open_pairs(spots: DataFrame) -> DataFrame:
    """Pairs of classes in different components that share a shingle which may be their first common one.

    Similar sets share eight ninths of the smaller one, so their first common shingle is within its
    first ninth.  Sizes differ by a quarter at most, so they fall into the same band or the next one.
    """
    band = F.floor(F.log(1.3, F.col("n"))).cast("int")
    smaller = spots.where("9 * at <= n").select("shingle", "n", "at", "class", "component", F.explode(F.array(band, band + 1)).alias("band"))
    larger = spots.select("shingle", F.col("n").alias("m"), F.col("at").alias("at_m"), F.col("class").alias("other"), F.col("component").alias("apart"), band.alias("band"))
    return (smaller.join(larger, ["shingle", "band"]).where("n <= m AND component != apart").where(POSSIBLE)
            .select(*_pairs("class", "other")))


def similar_classes(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Components of similar classes: ``node`` (a class) and ``component``; classes without links are left out."""
    classes = _stored(sets.where("class IS NOT NULL").groupBy("class", "group").agg(F.min("number").alias("number")), "classes")
    groups = (sets.where("class IS NOT NULL").groupBy("group").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
              .select("group", "n", F.posexplode("prefix").alias("at", "shingle")))
    leaders = (groups.groupBy("shingle").agg(F.count("*").alias("groups"), F.min(F.struct("at", "n", "group")).alias("lead"))
               .where("groups > 1").select("shingle", "lead"))
    shared = _stored(groups.join(leaders, "shingle"), "shared-shingles")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        pairs = _stored(pairs.where("a != b").distinct(), f"{name}-pairs")
        needed = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes, "class")
        texts = _stored(rows.join(needed, "number").select("class", "text"), f"{name}-texts")
        both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"))
        return _stored(both.mapInArrow(_verify, "a long, b long, shared long, n long, m long").where(SIMILAR).select("a", "b"), f"{name}-links")

    # Every group with the leader of each of its shingles, and every class with the first of its group.
    led = (shared.select("group", "n", "at", F.col("lead.group").alias("other"), F.col("lead.n").alias("m"), F.col("lead.at").alias("at_m"))
           .where("group != other").where(POSSIBLE).select(*_pairs("group", "other")).distinct())
    first = classes.groupBy("group").agg(F.min("class").alias("first"))
    member = classes.select("group", "class")
    pairs = (led.join(first.toDF("a", "first_a"), "a").join(member.toDF("b", "class_b"), "b").select(*_pairs("first_a", "class_b"))
             .union(led.join(first.toDF("b", "first_b"), "b").join(member.toDF("a", "class_a"), "a").select(*_pairs("first_b", "class_a")))
             .union(member.join(first, "group").select(*_pairs("first", "class"))))
    links = verified(pairs, "leader")

    # Classes that share a shingle or a group, but no component yet.
    found = _stored(connected_components(links), "components")
    placed = (classes.join(found.withColumnRenamed("node", "class"), "class", "left")
              .select("group", "class", F.coalesce("component", "class").alias("component")))
    spots = shared.select("shingle", "group", "n", "at").join(placed, "group")
    apart = spots.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most").select("shingle")
    spots = _stored(spots.join(apart, "shingle"), "open-shingles")
    within = placed.join(placed.toDF("group", "other", "apart"), "group").where("component < apart").select(*_pairs("class", "other"))
    more = verified(_open_pairs(spots).union(within), "other")
    return connected_components(links.union(more))


def near_duplicates(docs: DataFrame, stored: bool = False) -> DataFrame:
    """Every document's shingle count and group of near-duplicates.

    Returns ``number`` (the row's position), ``doc_id``, ``n_shingles``, ``component_id``, the
    least doc_id that links lead to, and ``first``: whether the row is the one to keep of its group,
    the least by doc_id, then by position.  Links connect groups of any length.  Texts that
    are NULL or without words are linked with nothing.  Rows that share a doc_id are separate
    documents; NULL ids count after all others.  Other columns are not read.

    ``stored`` says that ``docs`` is a whole Parquet table as read; any other input is first
    written to the session's shared folder.
    """
    if not stored:
        docs = _stored(docs.select("doc_id", "text"), "documents")
    rows = number_rows(docs).select("number", "row.doc_id", "row.text")
    sets = _stored(shingle_sets(rows, shingle_frequencies(docs)), "shingle-sets")
    components = similar_classes(rows.select("number", "text"), sets).withColumnRenamed("node", "class")
    own = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "number")
    classes = sets.where("class IS NOT NULL").groupBy("class").agg(F.min(own).alias("least"))
    placed = classes.join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = placed.groupBy("component").agg(F.min("least").alias("least"))
    named = placed.select("class", "component").join(least, "component").select("class", "least")
    return (sets.select("number", "doc_id", "n", "class").join(named, "class", "left")
            .select("number", "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
                    (F.col("least").isNull() | (F.col("least.number") == F.col("number"))).alias("first")))
