"""Samples of any size, rare languages, signs that aren't letters, and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm import language_id, linear, mixing


def test_tiny_shares_still_draw_rows(spark):
    """Two thousand of ten billion rows: one in five million, here of forty million."""
    drawn = spark.range(40_000_000).where(linear.drawn(2000 / 10_000_000_000, "id")).count()
    assert 1 <= drawn <= 30
    assert spark.range(1000).where(linear.drawn(1.0, "id")).count() == 1000
    assert 200 < spark.range(1000).where(linear.drawn(0.3, "id")).count() < 400


def test_a_rare_language_is_learned(spark):
    """Made-up languages with letters of their own; one has a thousandth of the rows."""
    pick = random.Random(1)
    text = lambda letters: " ".join("".join(pick.choices(letters, k=5)) for _ in range(30))
    rows = [(i, text("abcdef"), "aa") if i % 2 else (i, text("klmnop"), "kk") for i in range(60_000)]
    rows += [(100_000 + i, text("uvwxyz"), "uu") for i in range(60)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "kk", "uu"]
    assert [model.predict(text(letters))[0] for letters in ("abcdef", "klmnop", "uvwxyz")] == model.languages
    assert {model.predict(signs) for signs in ("½ 12", "²", "Ⅷ_", "٣", "", None)} == {("und", 0.0)}


@pytest.mark.parametrize("share", [0.5, 1.0])
def test_mixing_keeps_columns_with_any_name(spark, share):
    docs = spark.range(300).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20).alias("text"), F.lit("en").alias("lang"),
        F.concat(F.lit("src"), F.col("id") % 20).alias("source"),
    )
    for name in ("rest_", "given0", "a.b", "mix_tokens"):
        docs = docs.withColumn(name, F.lit(-1))
    chosen = mixing.mix(docs, share=share, epochs=1)
    assert chosen.columns == [*docs.columns[:-1], "mix_domain", "mix_tokens", "mix_epoch"]
    rows = chosen.collect()
    assert abs(len(rows) - 300 * share) <= 20 and {(r.rest_, r["a.b"], r.mix_tokens) for r in rows} == {(-1, -1, 25)}
    assert mixing.mix(docs.limit(0)).count() == 0
