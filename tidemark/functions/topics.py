"""Feed topic wildcards as a column predicate.

A filter is split into levels on ``/``.  ``#`` as the last level matches its
parent level itself and any number of further levels; ``+`` matches exactly one
level; any other level must be equal, character for character.  The filter is
compiled once into an anchored regular expression, so the predicate runs as a
built-in ``rlike`` inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column


def _quote(level: str) -> str:
    return r"\Q" + level.replace(r"\E", r"\E\\E\Q") + r"\E"


def topic_filter_regex(topic_filter: str) -> str:
    levels = topic_filter.split("/")
    if "#" in levels[:-1] or any("#" in lv and lv != "#" for lv in levels):
        raise ValueError(f"'#' must be a whole, last level: {topic_filter!r}")
    if any("+" in lv and lv != "+" for lv in levels):
        raise ValueError(f"'+' must be a whole level: {topic_filter!r}")
    multi = levels[-1] == "#"
    fixed = levels[:-1] if multi else levels
    parts = ["[^/]*" if lv == "+" else _quote(lv) for lv in fixed]
    if not multi:
        body = "/".join(parts)
    elif parts:
        body = "/".join(parts) + "(/.*)?"
    else:
        body = ".*"
    return "(?s)^" + body + r"\z"


def literal_prefix(topic_filter: str) -> str:
    """The filter's text before its first wildcard level."""
    levels = topic_filter.split("/")
    fixed = []
    for lv in levels:
        if lv in ("+", "#"):
            break
        fixed.append(lv)
    return "/".join(fixed)


def matches_topic(topic: Column, topic_filter: str) -> Column:
    """True where ``topic`` matches the feed wildcard ``topic_filter``.

    The literal prefix is tested first with ``startswith``, which Spark pushes
    into the Parquet scan (row groups whose topics cannot match are skipped).
    """
    exact = topic.rlike(topic_filter_regex(topic_filter))
    prefix = literal_prefix(topic_filter)
    return topic.startswith(prefix) & exact if prefix else exact
