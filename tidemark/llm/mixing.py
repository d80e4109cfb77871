"""Mixing the documents of several sources to target weights.

Source s with a share p(s) of all words gets the weight p(s)**a, normalised.  An
exponent a of 1 keeps the corpus as it is, 0 gives all sources equal weight.  The
exponent is found by bisection, so that either the weights reach a target
entropy or the most repeated source is read no more than a given number of times.

The weights are realised within a budget of words.  Each source is read in
passes; in every pass its documents fall into blocks at random, blocks and their
documents are permuted anew, and reading stops where the source's budget ends.
Whole passes need no ordering at all, so only the last, partial pass sums words
over blocks, and then over the documents of the one block where the budget ends.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.sharding import number_rows
from tidemark.session import work_dir

#: Exponents tried by one pass over the sources; each pass narrows the range this many times.
TRIED = 32
PASSES = 5


def count_words(text: Column) -> Column:
    """Words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source``, its number of ``docs`` and its ``words`` (at least one per document)."""
    return docs.groupBy("source").agg(F.count("*").alias("docs"), F.sum("words").alias("words"))


def _entropy(share: Column, exponent: float) -> Column:
    """Entropy in nats of the weights share**exponent, as an aggregate."""
    power = F.pow(share, F.lit(exponent))
    return F.log(F.sum(power)) - exponent * F.sum(power * F.log(share)) / F.sum(power)


def _repeats(share: Column, exponent: float) -> Column:
    """Passes over the most repeated source if the least repeated one is read once, as an aggregate."""
    passes = F.pow(share, F.lit(exponent - 1.0))
    return F.max(passes) / F.min(passes)


def find_exponent(sizes: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """The exponent between 0 and 1 that meets a target, by bisection in parallel steps.

    With ``entropy`` (a share of the greatest possible, 0 to 1): the largest exponent
    whose weights have at least that entropy.  With ``repeats``: the smallest exponent
    at which no source is read more than so many times as often as another.  A target out
    of reach gives the nearest end of the range.  Every step is one aggregate over the
    sources that tries ``TRIED`` exponents at once.
    """
    if (entropy is None) == (repeats is None):
        raise ValueError("give either entropy or repeats")
    total = sizes.agg(F.sum("words").alias("total"))
    share = F.col("words") / F.lit(total.first()["total"])
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / TRIED for i in range(TRIED + 1)]
        if entropy is not None:
            tests = [_entropy(share, a) >= entropy * F.log(F.count("*")) - 1e-12 for a in tried]
        else:
            tests = [_repeats(share, a) <= repeats + 1e-12 for a in tried]
        met = list(sizes.agg(*[t.alias(f"t{i}") for i, t in enumerate(tests)]).first())
        if entropy is not None:  # met up to some exponent
            i = max((i for i, ok in enumerate(met) if ok), default=0)
            low, high = tried[i], tried[min(i + 1, TRIED)]
        else:  # met from some exponent on
            i = min((i for i, ok in enumerate(met) if ok), default=TRIED)
            low, high = tried[max(i - 1, 0)], tried[i]
    return low if entropy is not None else high


def source_budgets(sizes: DataFrame, exponent: float, budget: int | None = None) -> DataFrame:
    """``source``, its ``weight``, the ``passes`` read in whole and the words ``left`` for a last partial pass.

    ``budget`` is the number of words to draw in total.  Without it, it is the smallest
    that reads every source in whole at least once, so that no document is lost.
    """
    power = F.pow(F.col("words").cast("double"), F.lit(exponent))
    scale = sizes.agg(F.sum(power).alias("sum"), F.max(F.col("words") / power).alias("most")).first()
    total = float(budget) if budget is not None else scale["most"] * scale["sum"]
    weighted = sizes.withColumn("weight", power / F.lit(scale["sum"]))
    planned = weighted.withColumn("planned", F.round(F.lit(total) * F.col("weight")).cast("long"))
    return planned.select("source", "docs", "weight", F.expr("planned div words").alias("passes"), F.expr("planned % words").alias("left"))


def _kept(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """A small table written to the shared folder, so that joins know its size."""
    folder = work_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def _order(what: str, seed: int) -> Column:
    """A random number for a row in a pass."""
    return F.xxhash64(F.lit(seed), F.lit(what), "pass", "number")


def _block(seed: int) -> Column:
    """A source of n documents has about sqrt(n) blocks of about sqrt(n) documents."""
    return F.pmod(_order("block", seed), F.greatest(F.ceil(F.sqrt("docs")), F.lit(1)))


def partial_ends(rows: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Where each source's last pass ends: ``of`` (the source), ``end_block`` and ``end_place`` in it.

    First the block is found by running totals over block sizes, then the place within it.
    """
    last = (rows.join(budgets.where("left > 0").withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("pass", F.col("passes")).withColumn("block", _block(seed))
            .select("of", "left", "block", "words", _order("place", seed).alias("place")))
    before = Window.partitionBy("of").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (last.groupBy("of", "left", "block").agg(F.sum("words").alias("size"))
              .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .where("before < left AND before + size >= left")
              .select(F.col("of").alias("end_of"), F.col("block").alias("end_block"), (F.col("left") - F.col("before")).alias("rest")))
    earlier = Window.partitionBy("of").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (last.join(blocks, F.col("of").eqNullSafe(F.col("end_of")) & (F.col("block") == F.col("end_block")))
            .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .where("before < rest").groupBy("of", "end_block").agg(F.max("place").alias("end_place")))


def mix_sources(docs: DataFrame, entropy: float | None = None, repeats: float | None = None, budget: int | None = None,
                seed: int = 0, stored: bool = False) -> DataFrame:
    """Documents drawn so that the sources have their target weights.

    Returns the columns of ``docs``, which must include ``text`` and ``source``, and ``mix``:
    the ``pass`` (from 0) that read the document, the random ``block`` and ``place`` that order
    a source within a pass, and the source's ``weight``.  A document appears once per pass that
    reads it.  NULL is a source of its own.  Every document counts at least one word, so
    empty texts are drawn too.  The last pass of a source ends with the document that fills
    its budget.  Equal rows are drawn separately.  A column already named ``mix`` is replaced.
    An empty table gives none.

    ``stored`` says that ``docs`` is a whole Parquet table as read; any other input is
    first written to the session's shared folder, which tells equal rows apart.
    """
    spark = docs.sparkSession
    if not stored:
        docs = _kept(spark, docs, "mixed-rows")
    numbered = number_rows(docs)
    source = numbered.withColumn("source", F.col("row.source"))
    rows = source.select("source", "number", F.greatest(count_words(F.col("row.text")), F.lit(1)).alias("words"))
    sizes = _kept(spark, source_sizes(rows), "source-sizes")
    exponent = 1.0 if sizes.isEmpty() else find_exponent(sizes, entropy, repeats)
    plan = source_budgets(sizes, exponent, budget) if not sizes.isEmpty() else sizes.selectExpr(
        "source", "docs", "0D AS weight", "0L AS passes", "0L AS left")
    ends = partial_ends(rows, plan, seed)
    plan = _kept(spark, plan.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").withColumnRenamed("source", "of"), "source-plans")
    read = (source.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes"))))
            .withColumn("block", _block(seed)).withColumn("place", _order("place", seed)))
    before_end = (F.col("block") < F.col("end_block")) | ((F.col("block") == F.col("end_block")) & (F.col("place") <= F.col("end_place")))
    drawn = read.where((F.col("pass") < F.col("passes")) | before_end)
    return drawn.select(*[f"row.`{c.replace('`', '``')}`" for c in docs.columns if c != "mix"], F.struct("pass", "block", "place", "weight").alias("mix"))
