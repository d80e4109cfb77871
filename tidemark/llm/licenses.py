"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton finds all notice phrases and all identifier tags in a
single scan of each whole text.  Texts are first reduced to lower-case words, so
line breaks and punctuation do not hide a phrase.  What follows a tag such as
``SPDX-License-Identifier:`` is read as a licence expression, for example
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``, which a
shunting-yard parser orders and evaluates.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Notice phrases and the label each stands for.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices that name their licence in words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}
#: A licence expression follows these words.
TAGS = ("spdx license identifier",)

#: How freely a text under each licence may be reused, by the start of its identifier; 0.5 for any other.
FREEDOM = {
    "all-rights-reserved": 0.0, "cc-by-nc": 0.2, "agpl": 0.4, "gpl": 0.5, "lgpl": 0.6, "mpl": 0.7,
    "cc-by-sa": 0.6, "cc-by": 0.9, "apache": 1.0, "bsd": 1.0, "mit": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0,
}
#: An exception closes this share of the gap to full freedom.
EXCEPTION = 0.5

#: Binding strength of the operators of an expression.
STRENGTH = {"or": 1, "and": 2, "with": 3}

_SEPARATORS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
#: The rest of the line after a tag in the original text.
_TAGGED = re.compile(r"spdx[^A-Za-z0-9\x80-\U0010FFFF]+license[^A-Za-z0-9\x80-\U0010FFFF]+identifier[\x20\t]*:?[\x20\t]*([^\r\n]*)", re.IGNORECASE)

RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])


def _automaton() -> ahocorasick.Automaton:
    """Finds phrases between word boundaries; texts are given as one character per UTF-8 byte."""
    found = ahocorasick.Automaton()
    for kind, phrases in (("base", PHRASES), ("notice", NOTICES), ("tag", dict.fromkeys(TAGS, ""))):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (kind, label, len(phrase) + 2))
    found.make_automaton()
    return found


def parse_expression(text: str) -> list[str]:
    """A licence expression in postfix order, by the shunting-yard method.

    Reading stops where the text no longer continues an expression, so a comment may
    follow it.  An expression that breaks off gives the part that is complete.
    """
    output, operators, operand_next = [], [], True

    def apply(least: int) -> None:
        while operators and operators[-1] != "(" and STRENGTH[operators[-1]] >= least:
            output.append(operators.pop())

    for token in _TOKEN.findall(text):
        token = token.lower()
        if token == "(" and operand_next:
            operators.append(token)
        elif token == ")" and not operand_next and "(" in operators:
            apply(0)
            operators.pop()
        elif token in STRENGTH and not operand_next:
            apply(STRENGTH[token])
            operators.append(token)
            operand_next = True
        elif token not in STRENGTH and token not in "()" and operand_next:
            output.append(token)
            operand_next = False
        else:
            break
    if operand_next:  # an operator or opening bracket without what should follow
        while operators and operators[-1] == "(":
            operators.pop()
        if operators:
            operators.pop()
    output += [o for o in reversed(operators) if o != "("]
    return output


def freedom(label: str) -> float:
    """How freely a licence lets a text be reused, 0 to 1."""
    return max(((len(start), value) for start, value in FREEDOM.items() if label.startswith(start)), default=(0, 0.5))[1]


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """The licences that an expression names, and its freedom.

    With ``or`` the reader may choose the freer side, with ``and`` the stricter one binds,
    and ``with`` an exception loosens its licence.
    """
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token not in STRENGTH:
            stack.append(({token}, freedom(token)))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, a + (1 - a) * EXCEPTION))
        else:
            stack.append((left | right, max(a, b) if token == "or" else min(a, b)))
    return stack[-1] if stack else (set(), 0.0)


def scan(text: str | None, automaton: ahocorasick.Automaton) -> dict:
    """Word count, notices and labels of one text."""
    tokens = (text or "").encode("utf-8", "replace").lower().translate(_SEPARATORS).split()
    joined = b" " + b" ".join(tokens) + b" "
    places, base, labels, freedoms, tagged = [], set(), set(), [], False
    at = word = 0
    for end, (kind, label, length) in sorted(automaton.iter(joined.decode("latin-1")), key=lambda hit: hit[0] - hit[1][2]):
        start = end - length + 1
        word += joined.count(b" ", at, start)
        at = start
        if kind == "tag":
            tagged = True
            continue
        if kind == "base":
            places.append(word)
            base.add(label)
        labels.add(label)
        freedoms.append(freedom(label))
    if tagged:
        for expression in _TAGGED.findall(text):
            named, value = evaluate(parse_expression(expression))
            if named:
                labels |= named
                freedoms.append(value)
    return {"n_words": len(tokens), "n_base": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": min(freedoms, default=0.0)}


def licenses(text: Column) -> Column:
    """Licence notices of a text column.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often and where the main phrases
    (``PHRASES``) stand, counting words from 0; ``base_labels``: their labels; ``labels``: those of
    all notices and expressions; ``score``: the freedom of the strictest licence found, 0 for none.
    NULL counts as an empty text, which has no words and no labels.
    """
    kind = "struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: string, labels: string, score: double>"

    @F.arrow_udf(kind)
    def scanned(texts: pa.Array) -> pa.Array:
        automaton = _automaton()
        return pa.array((scan(t.as_py(), automaton) for t in texts), RESULT)

    return scanned(text)
