"""Word counts over lines of text split on single spaces.

Splitting follows Java's `String.split`: trailing empty tokens are dropped,
leading and inner ones stay, so " p  q " gives "", "p", "", "q"; an empty line
gives one empty token and a line of only spaces gives none. Tokens keep case,
punctuation and tabs. The same transform serves batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import split_dropping_trailing
from tributary.sources.files import read_table


def words(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per token: (word)."""
    return lines.select(F.explode(split_dropping_trailing(col, " ")).alias("word"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """(word, count) over all lines, repeated lines counting each time."""
    return words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def run_word_count(spark: SparkSession, base: str) -> DataFrame:
    return word_count(read_table(spark, base, "app_metadata"))
