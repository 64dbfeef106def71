"""Searching a text for any of many literal patterns."""

from __future__ import annotations

import functools
import itertools
import operator
import os
import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest regular expression that is sent to executors in one piece. Spark compiles it into a Java string constant,
# which can hold 65,535 bytes.
MAX_EXPRESSION = 20_000


def any_of(patterns: list[str]) -> str:
    """A regular expression for any of the sorted ``patterns``, branching like a trie.

    At each place of a text it tries one branch per next character instead of every pattern. A pattern that begins
    with another one is left out, since the shorter one is found wherever it is.
    """
    if patterns[0] == "":
        return ""
    branches = []
    for _, group in itertools.groupby(patterns, key=lambda pattern: pattern[0]):
        group = list(group)
        start = os.path.commonprefix(group)
        branches.append(re.escape(start) + any_of([pattern[len(start):] for pattern in group]))
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _pieces(patterns: list[str]) -> Iterator[list[str]]:
    """The sorted patterns cut into runs whose expressions stay below ``MAX_EXPRESSION``."""
    ends = itertools.accumulate(len(re.escape(pattern)) + 5 for pattern in patterns)
    for _, run in itertools.groupby(zip(ends, patterns), key=lambda item: item[0] // MAX_EXPRESSION):
        yield [pattern for _, pattern in run]


def contains_any(text: Column, patterns: list[str]) -> Column:
    """Whether ``text`` holds one of the patterns, literally; null for a null text."""
    if not patterns:
        return F.lit(False)
    return functools.reduce(operator.or_, (text.rlike(any_of(piece)) for piece in _pieces(sorted(set(patterns)))))
