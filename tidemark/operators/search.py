"""Full-text and place search over documents, ranked by relevance (BM25).

``build_index`` writes an inverted index: for every word, the documents that hold it, sorted by word.
``search`` answers a table of requests from it at once.  A request may ask for words, for a place, or for both.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import geo
from tidemark.operators import mappings, nearby

WORD = r"([\p{L}\p{M}\p{Nd}_]+)"
#: These hold a place or a time, not text.
NOT_TEXT = ("location", "date", "datetime")
#: Grid for lookups by place.
CELLS_PER_DEGREE = 4
#: The best hits are first sought in parts of the documents.  One task holds the hits of one part, so a part is
#: so small that it has at most this many pairs of a request and a document.
PAIRS_PER_PART = 2_000_000


def words(text: Column) -> Column:
    """Runs of letters, marks, digits and underscores, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(1)), F.lower)


def document_words(doc: Column) -> Column:
    """The words in the top-level texts of a JSON object, repeated ones included; NULL if it is none."""
    members = F.map_entries(F.try_parse_json(doc).try_cast("map<string,variant>"))
    texts = F.transform(F.filter(members, lambda m: ~m["key"].isin(*NOT_TEXT) & (F.schema_of_variant(m["value"]) == "STRING")), lambda m: F.variant_get(m["value"], "$", "string"))
    return words(F.array_join(texts, " "))


def build_index(typed: DataFrame, folder: str) -> None:
    """Index documents typed by :func:`tidemark.operators.mappings.apply` into ``folder``.

    Documents that are no JSON object are left out.  The index keeps each document's place with its words,
    so a search needs no other table.
    """
    spark = typed.sparkSession
    found = typed.select("index_name", "doc_id", "lat", "lon", document_words(F.col("doc")).alias("words")).where("words IS NOT NULL")
    found.select("*", F.size("words").alias("n_words")).write.parquet(f"{folder}/documents")
    stored = spark.read.parquet(f"{folder}/documents")
    counted = F.transform(F.array_distinct("words"), lambda w: F.struct(w.alias("word"), F.size(F.filter("words", lambda x: x == w)).alias("times")))
    postings = stored.select("index_name", "doc_id", "lat", "lon", "n_words", F.inline(counted))
    # By document too, so that a word that most documents hold is spread over several files.
    postings.repartitionByRange("word", "doc_id").sortWithinPartitions("word").write.parquet(f"{folder}/postings")


def search(spark: SparkSession, folder: str, requests: DataFrame) -> DataFrame:
    """The best hits of every request, with ``rank``, ``score``, ``distance_km`` and the number of all hits.

    ``requests`` has ``request_id``, ``index_pattern``, ``query_text``, ``lat``, ``lon``, ``radius_km`` and ``max_hits``.  A hit holds at least
    one of the words asked for and lies within the radius of the place asked for.  A request with neither has
    no hits.  Hits are ranked by score, or by distance where no words are asked for.  The words asked for are
    sent to every task.
    """
    documents, postings = spark.read.parquet(f"{folder}/documents"), spark.read.parquet(f"{folder}/postings")
    size = documents.agg(F.count("*").alias("n"), F.avg("n_words").alias("length")).first()
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("radius_km").isNotNull()
    asked = requests.select("request_id", "index_pattern", "max_hits", F.coalesce(F.array_distinct(words(F.col("query_text"))), F.array()).alias("asked"),
                            *[F.when(placed, F.col(c)).alias(name) for c, name in (("lat", "at_lat"), ("lon", "at_lon"), ("radius_km", "radius_km"))])
    distance = geo.haversine_km(F.col("lat"), F.col("lon"), F.col("at_lat"), F.col("at_lon"))
    within = mappings.matches(F.col("index_name"), F.col("index_pattern")) & (F.col("radius_km").isNull() | (distance <= F.col("radius_km")))
    hit = ["request_id", "max_hits", "index_name", "doc_id"]
    parts = max(1, math.ceil(size["n"] * requests.count() / PAIRS_PER_PART))
    in_parts = lambda rows: rows.withColumn("_part", F.pmod(F.xxhash64("index_name", "doc_id"), F.lit(parts)).cast("int")).repartitionById(parts, "_part")

    by_word = asked.select("*", F.explode("asked").alias("word")).drop("asked")
    found = postings.join(F.broadcast(by_word.select("word").distinct()), "word", "left_semi")
    holding = found.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log1p((F.lit(size["n"]) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    share = 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("n_words") / F.lit(size["length"]))
    # Rows are moved before they are matched with requests, which multiplies them.
    worded = (in_parts(found).join(F.broadcast(by_word.join(holding, "word")), "word").where(within).groupBy("_part", *hit)
              .agg(F.sum(rarity * share).alias("score"), F.first(distance).alias("distance_km")))

    places = asked.where((F.size("asked") == 0) & F.col("radius_km").isNotNull()).drop("asked").withColumns({"lat": F.col("at_lat"), "lon": F.col("at_lon")})
    cells = nearby.near_cells(places, F.col("radius_km"), CELLS_PER_DEGREE).drop("lat", "lon")
    located = documents.where("lat IS NOT NULL AND lon IS NOT NULL").select("*", *nearby.cell(F.col("lat"), F.col("lon"), CELLS_PER_DEGREE))
    near = located.join(cells, ["cell_y", "cell_x"]).where(within).select(*hit, F.lit(None).cast("double").alias("score"), distance.alias("distance_km"))

    best = [F.round("score", 6).desc_nulls_last(), F.when(F.col("score").isNull(), F.round("distance_km", 6)), "index_name", "doc_id"]
    own = Window.partitionBy("_part", "request_id")
    first = lambda hits: hits.select("*", F.row_number().over(own.orderBy(*best)).alias("_place"), F.count("*").over(own).alias("_hits")).where("_place <= max_hits or _place = 1")
    of_request = Window.partitionBy("request_id")
    ranked = first(worded).unionByName(first(in_parts(near))).select(
        "*", F.row_number().over(of_request.orderBy(*best)).alias("rank"), F.sum(F.when(F.col("_place") == 1, F.col("_hits"))).over(of_request).alias("total_hits"))
    return ranked.where("rank <= max_hits").select("request_id", "rank", "index_name", "doc_id", "score", "distance_km", "total_hits")
