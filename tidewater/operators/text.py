"""Splitting text into words and counting them.

Words are the pieces between single U+0020 spaces, kept exactly: no case
folding, trimming or normalisation, and empty pieces from leading, trailing
or doubled spaces are words too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordering import top_k


def with_words(df: DataFrame, col: str, name: str = "words") -> DataFrame:
    """Add the array of words of ``col``."""
    # A literal (non-regex) split on one space; limit -1 keeps trailing empties.
    return df.withColumn(name, F.split(F.col(col), r"\x20", -1))


def words(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """One row per word of ``col`` with its 0-based position ``pos``."""
    keep = keep if keep is not None else [c for c in df.columns if c != col]
    return with_words(df, col, "_words").select(*keep, F.posexplode("_words").alias("pos", "word"))


def word_counts(df: DataFrame, col: str) -> DataFrame:
    """Occurrences of each distinct word (a map-side combined count)."""
    exploded = with_words(df, col, "_words").select(F.explode("_words").alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def word_count(df: DataFrame, col: str, top: int = 5) -> DataFrame:
    """The ``top`` most frequent words, ties by word in code-point order."""
    return top_k(word_counts(df, col), [F.desc("occurrences"), F.asc("word")], top)


def vocabulary_size(df: DataFrame, col: str) -> DataFrame:
    """One row: the number of distinct words."""
    exploded = with_words(df, col, "_words").select(F.explode("_words").alias("word"))
    return exploded.agg(F.count_distinct("word").alias("words"))
