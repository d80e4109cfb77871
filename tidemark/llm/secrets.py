"""Secrets in texts: assigned passwords and keys, access keys, long hex strings, and random-looking strings.

The first three kinds follow patterns.  Other strings are judged by two character
Markov models: one of random strings, trained on the secrets that the patterns find, and
one of ordinary identifiers, trained on the remaining words of the same documents.  A
string whose likelihood under the first is far greater is reported as well.

All steps are Spark SQL functions.  Spark's functions return what a pattern
matches but not where, so positions are added up from the lengths of the matches and of
the text between them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: An assigned value has at least so many characters.  Shorter ones still use up their text.
ASSIGNED_LENGTH = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Strings that may be random.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"

#: The models are trained on about so many documents.
TRAINING_DOCUMENTS = 5_000
#: Least log-likelihood ratio of a random string, and least mean per character pair.
EVIDENCE, EVIDENCE_PER_PAIR = 14.0, 0.7
#: Added to the count of each character; the alphabet has so many.
SMOOTHING, ALPHABET = 0.5, 67
#: Until a character was seen this often, what follows it is judged mostly by how common the next one is anywhere.
PRIOR_PAIRS = 5.0

#: Lists are built in pieces of so many entries, because adding to a list copies it.
PIECE = 128

_SPAN = "struct<start: int, end: int, value: string>"
_PLACE = "struct<start: int, kind: int, end: int>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _scan(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through a list in order with a running state, and list what the steps return.

    ``step(state, item)`` gives the next state and an array of results of the type ``kind``.
    """
    def add(done: Column, item: Column) -> Column:
        after, found = step(done["state"], item)
        return F.struct(after.alias("state"), F.concat(done["found"], found.cast(f"array<{kind}>")).alias("found"))

    def add_piece(items: Column) -> Callable[[Column, Column], Column]:
        def add_items(done: Column, at: Column) -> Column:
            piece = F.aggregate(F.slice(items, at, F.lit(PIECE)), F.struct(done["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("found")), add)
            return _let(piece, lambda own: F.struct(own["state"].alias("state"), F.concat(done["found"], F.array(own["found"])).alias("found")))

        return add_items

    zero = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("found"))
    starts = lambda items: F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(PIECE))
    return F.flatten(_let(items, lambda items: F.aggregate(starts(items), zero, add_piece(items)))["found"])


def spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern: ``start``, ``end`` (code points, end exclusive) and the ``value`` of a group."""
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    values = F.regexp_extract_all(text, regex, F.lit(group)) if group else found
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("match"), values.alias("value"))

    def place(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.length(part["match"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))

    return F.when(F.rlike(text, regex), _scan(parts, F.lit(0), place, _SPAN)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def pattern_secrets(text: Column) -> Column:
    """The secrets that patterns find, as a struct of spans by kind."""
    assigned = F.filter(spans(text, ASSIGN, 2), lambda s: F.length(s["value"]) >= ASSIGNED_LENGTH)
    return F.struct(assigned.alias("assign"), spans(text, ACCESS).alias("access"), spans(text, HEX).alias("hex"))


def _codes(value: Column) -> Column:
    """The characters of an ASCII string as numbers."""
    return F.transform(F.split(value, ""), F.ascii)


def labelled_strings(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Training strings: ``value`` and whether it is ``random``.

    The random ones are all secrets that patterns find in any document.  The ordinary ones are words of
    four or more characters from about ``documents`` documents, chosen by a hash of their text, once
    the secrets are cut out.
    """
    texts = docs.select("text").where("text IS NOT NULL")
    secrets = texts.select(F.explode(F.concat(*[pattern_secrets(F.col("text"))[kind]["value"] for kind in ("assign", "access", "hex")])).alias("value"))
    one_in = max(docs.count() // documents, 1)
    rest = F.regexp_replace("text", f"{ASSIGN}|{ACCESS}|{HEX}", " ")
    ordinary = (texts.where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0)
                .select(F.explode(F.regexp_extract_all(rest, F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("value")))
    return secrets.select("value", F.lit(True).alias("random")).union(ordinary.select("value", F.lit(False).alias("random")))


def train(strings: DataFrame) -> Column:
    """The log-likelihood ratio of each pair of characters, as a constant array.

    Each model gives the chance of a character after another one.  Without training strings
    both models are even, and every ratio is 0.
    """
    codes = strings.select("random", _codes(F.col("value")).alias("codes"))
    followed = F.zip_with(F.expr("slice(codes, 1, size(codes) - 1)"), F.expr("slice(codes, 2, size(codes))"), lambda a, b: a * 128 + b)
    pairs = codes.where("size(codes) > 1").select("random", F.explode(followed).alias("pair")).groupBy("random", "pair").count()
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.collect()}  # at most 2 * 128 * 128
    first, second, total = Counter(), Counter(), Counter()
    for (random, pair), n in counts.items():
        first[random, pair // 128] += n
        second[random, pair % 128] += n
        total[random] += n

    def log_chance(random: bool, pair: int) -> float:
        alone = (second[random, pair % 128] + SMOOTHING) / (total[random] + SMOOTHING * ALPHABET)
        return math.log((counts.get((random, pair), 0) + PRIOR_PAIRS * alone) / (first[random, pair // 128] + PRIOR_PAIRS))

    ratios = ",".join(f"{log_chance(True, pair) - log_chance(False, pair):.6f}" for pair in range(128 * 128))
    return F.split(F.lit(ratios), ",").cast("array<double>")


def evidence(value: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of a string being random rather than an ordinary identifier."""
    def add(done: Column, code: Column) -> Column:
        ratio = F.when(done["last"] >= 0, F.get(ratios, done["last"] * 128 + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (done["total"] + ratio).alias("total"))

    return F.aggregate(_codes(value), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total")), add)["total"]


def find_secrets(docs: DataFrame, ratios: Column) -> DataFrame:
    """Adds ``secrets`` to the documents: spans in code points as ``start``, ``kind`` and ``end``, in order.

    ``kind`` is 0 for assigned values, 1 for access keys, 2 for hex strings and 3 for other random
    strings, which never overlap the first three.  NULL and empty texts hold none.  A column
    already named ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in docs.columns if c != "secrets"]).alias("row")
    found = docs.select(row, pattern_secrets(text).alias("known"), spans(text, CANDIDATE).alias("maybe"))

    def placed(of: str | Column, kind: int) -> Column:
        return F.transform(of, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    def is_random(s: Column) -> Column:
        return evidence(s["value"], ratios) >= F.greatest(F.lit(EVIDENCE), EVIDENCE_PER_PAIR * (F.length(s["value"]) - 1))

    kinds = [placed(f"known.{kind}", i) for i, kind in enumerate(("assign", "access", "hex"))]
    placed_all = found.select("row", F.array_sort(F.concat(*kinds, placed(F.filter("maybe", is_random), 3))).alias("places"))
    return placed_all.select("row.*", _without_overlaps(F.col("places")).alias("secrets"))


def _without_overlaps(places: Column) -> Column:
    """Leave out the strings of kind 3 that overlap a span of another kind.  Places come by start, then kind."""
    none = F.lit(None).cast(_PLACE)

    def step(state: Column, place: Column) -> tuple[Column, Column]:
        # A string waits until the next place shows whether it is overlapped from there.
        waiting, known = state["waiting"], place["kind"] < 3
        overlapped = known & (place["start"] < waiting["end"])
        passed = F.when(waiting.isNotNull() & ~F.coalesce(overlapped, F.lit(False)), F.array(waiting)).otherwise(F.array().cast(f"array<{_PLACE}>"))
        after = F.struct(F.when(known, F.greatest(state["reach"], place["end"])).otherwise(state["reach"]).alias("reach"),
                         F.when(~known & (place["start"] >= state["reach"]), place).otherwise(none).alias("waiting"))
        return after, F.concat(passed, F.when(known, F.array(place)).otherwise(F.array().cast(f"array<{_PLACE}>")))

    # A last place behind all others lets go of the string still waiting.
    end = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(4).alias("kind"), F.lit(2**31 - 1).alias("end"))
    return F.array_sort(_scan(F.concat(places, F.array(end)), F.struct(F.lit(0).alias("reach"), none.alias("waiting")), step, _PLACE))
