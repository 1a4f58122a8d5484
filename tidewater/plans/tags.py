"""Word statistics over the free-text film tags.

Tags are split on the single space character only, kept exactly as typed
(see :mod:`tidewater.operators.text`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ordering import top_k
from tidewater.operators.text import vocabulary_size, word_counts, words
from tidewater.sources.io import load_table, write_table
from tidewater.workspace import checkpoint_root, fresh_dir


def tags(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "film_tags")


def tag_tokens(film_tags: DataFrame) -> DataFrame:
    """One row per word of every tag, with its 0-based position."""
    out = words(film_tags, "tag", ["userid", "movieid", "tagged_at"])
    return out.select("userid", "movieid", "tagged_at", F.col("pos").cast("int"), "word")


def run_word_count(spark: SparkSession, root: str, top: int = 5, out: str | None = None) -> DataFrame:
    """Top words by occurrences; every word's count is also written as ``word<TAB>occurrences`` lines."""
    checkpoint_root(spark)
    counts = word_counts(tags(spark, root), "tag").checkpoint(eager=True)  # both results read it
    lines = counts.select(F.concat_ws("\t", "word", F.col("occurrences").cast("string")).alias("value"))
    write_table(lines, out or fresh_dir(spark, "tag-word-counts"), "text")
    best = top_k(counts, [F.desc("occurrences"), F.asc("word")], top)
    return best.select(F.col("position").cast("int"), "word", "occurrences")


def run_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary_size(tags(spark, root), "tag")


def run_tokens(spark: SparkSession, root: str) -> DataFrame:
    return tag_tokens(tags(spark, root))


def normalise_tag(c: F.Column) -> F.Column:
    """A tag as people mean it: no-break spaces as spaces, runs of spaces as
    one, no padding, lower case."""
    spaced = F.regexp_replace(F.regexp_replace(c, "\u00a0", " "), " +", " ")
    return F.lower(F.trim(spaced))


def tag_popularity(film_tags: DataFrame) -> DataFrame:
    """Per normalised tag: distinct taggings (user, film), films and users.

    A tag text holding two tags separated by a comma counts as both; empty
    tags are left out, and an exact repeat of a tagging counts once.
    """
    pieces = film_tags.select("userid", "movieid", F.explode(F.split(F.col("tag"), ",", -1)).alias("raw"))
    tagged = pieces.select("userid", "movieid", normalise_tag(F.col("raw")).alias("tag")).where(F.col("tag") != "")
    return tagged.dropDuplicates().groupBy("tag").agg(
        F.count(F.lit(1)).alias("taggings"),
        F.count_distinct("movieid").alias("films"),
        F.count_distinct("userid").alias("users"),
    )


def run_popularity(spark: SparkSession, root: str) -> DataFrame:
    return tag_popularity(tags(spark, root))
