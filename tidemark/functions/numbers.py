"""Number grammars of the two message dialects, as Spark column expressions.

The stream dialect reads a value the way the JVM's float parser does; the batch
dialect reads it the way Python's ``float()`` does.  The two accept different
texts (``1f`` and ``0x1p3`` versus ``nan`` and ``inf``), so each cast is guarded
by a regular expression for its grammar before Spark's own cast does the work.
Everything here is a built-in expression and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JVM float syntax: decimal or hexadecimal float with an optional f/F/d/D
# suffix, or the words NaN and Infinity, each with an optional sign.  `\z` is
# used instead of `$`, which in Java also matches before a final line break.
# Around the number the parser, like Spark's cast, ignores every code point up to U+0020.
JVM_FLOAT_PATTERN = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)[\x00-\x20]*\z"
)

# Python float syntax (without digit-group underscores): decimal with optional
# exponent, or nan / inf / infinity in any letter case, each with optional sign.
PY_FLOAT_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"

# Integer text accepted for a GPS fix flag: optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# White space Python's float() ignores around a number (ASCII subset).
_PY_SPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f"


def py_trim(text: Column) -> Column:
    return F.btrim(text, F.lit(_PY_SPACE))


def is_jvm_float(text: Column) -> Column:
    """True when ``text`` parses as a JVM float; NULL stays NULL."""
    return text.rlike(JVM_FLOAT_PATTERN)


def jvm_double(text: Column) -> Column:
    """The double the JVM parser reads from ``text``, else NULL."""
    return F.when(text.rlike(JVM_FLOAT_PATTERN), text.try_cast("double"))


def jvm_float32(text: Column) -> Column:
    """The nearest 32-bit float to ``text`` (one rounding step), as a double."""
    return F.when(text.rlike(JVM_FLOAT_PATTERN), text.try_cast("float").cast("double"))


def py_double(text: Column) -> Column:
    """The double Python's ``float()`` reads from ``text``, else NULL.

    NaN and signed infinities are kept, as Python keeps them.
    """
    t = py_trim(text)
    body = F.lower(F.regexp_replace(t, r"^[+-]", ""))
    negative = t.startswith("-")
    special = (
        F.when(body == "nan", F.lit(float("nan")))
        .when(negative, F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return F.when(
        t.rlike(PY_FLOAT_PATTERN),
        F.when(body.isin("nan", "inf", "infinity"), special).otherwise(t.try_cast("double")),
    )


def py_int(text: Column) -> Column:
    """The integer Python's ``int()`` reads from ``text`` (64-bit range), else NULL."""
    t = py_trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
