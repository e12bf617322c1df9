"""Tokens and word counts of text lines.

A line is split at every single space (U+0020) only: an empty line is one
empty token, a line of only spaces has none, trailing spaces are dropped
first, and doubled or leading spaces give empty tokens.  Tabs, carriage
returns, case and punctuation stay inside tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """The token array of a line (see the module notes)."""
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def tokenize(df: DataFrame, col: str = "value", keep: Iterable[str] = (),
             with_position: bool = False) -> DataFrame:
    """One row per token of ``col`` (column ``word``), with ``keep`` columns.

    With ``with_position`` a 0-based ``position`` column comes before ``word``.
    """
    keep = [F.col(c) for c in keep]
    if with_position:
        return df.select(*keep, F.posexplode(tokens(F.col(col))).alias("position", "word"))
    return df.select(*keep, F.explode(tokens(F.col(col))).alias("word"))


def count_tokens(words: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Occurrences (64-bit) of each token, per ``keys`` groups if given."""
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Token frequencies of the lines: tokenize, then one aggregation."""
    return count_tokens(tokenize(lines, col))
