"""Quality rules on texts made up for the tests: plain counts, figures, ordinary sentences and odd rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, sentences):
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefghijklmnop", k=7))
    return [" ".join(word() for _ in range(12)) + "." for _ in range(sentences)]


def judged(spark, texts):
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    return {r.doc_id: r for r in quality_rules.judge(docs).collect()}


def plain(text):
    """The base measures, counted word by word."""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_base_measures_equal_a_plain_count(spark):
    pick = random.Random(1)
    part = lambda: pick.choice(["a", "b", "é#", "c|d", "\n", "\n", " ", "\t", "\r\n", "word", "<b>", "a b c d e f g h i ", "\x1f", "\xa0"])
    texts = ["".join(part() + pick.choice(["", " "]) for _ in range(pick.randrange(90))) for _ in range(400)]
    for i, row in judged(spark, texts).items():
        assert tuple(row)[1:7] == plain(texts[i]), repr(texts[i])


def test_tables_of_different_figures_stay_and_years_do_not_matter(spark):
    pick = random.Random(2)
    tables = ["\n".join(" ".join(str(pick.randrange(100, 999)) for _ in range(8)) for _ in range(10)) for _ in range(60)]
    notices = [f"Copyright {1950 + i} by the owners of this page and all of their friends\n" + "\n".join(prose(i, 4)) for i in range(60)]
    found = judged(spark, tables + notices)
    assert all(found[i].kept and found[i].n_words_left == 80 for i in range(60))
    assert all(found[i].kept and found[i].n_words_left == 48 for i in range(60, 120))


def test_ordinary_sentences_stay(spark):
    shared, notice = "He shook his head and said nothing.", " ".join(["All rights are reserved by the owners of this page."] * 3)
    texts = []
    for i in range(400):
        lines = prose(1000 + i, 6)
        if i < 30:
            lines.insert(3, shared)
        elif i < 60:
            lines.insert(3, notice)
        texts.append("\n".join(lines))
    found = judged(spark, texts)
    assert all(r.kept for r in found.values())
    assert {found[i].n_words_left for i in range(30)} == {79} and {found[i].n_words_left for i in range(30, 400)} == {72}


def test_odd_names_and_rows_without_an_id(spark):
    good = "\n".join(prose(7, 5))
    rows = [(None, good, "s", 1), (None, "two words", "s", 2), (None, None, None, 3), (4, good, "s", 4), (5, "few", "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, removed_now int")
    for name in ("judged_id", "doc", "a.b", "lines", "covered"):
        docs = docs.withColumn(name, F.lit(1))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.removed_now for r in kept.collect()) == [1, 4]
    assert quality_rules.judge(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [3])
def test_rows_that_share_an_id_are_judged_one_by_one(spark, rows):
    docs = spark.createDataFrame([(1, "\n".join(prose(9, 5)), "s")] * rows + [(1, "few", "s")], "doc_id long, text string, source string")
    assert sorted(r.kept for r in quality_rules.judge(docs).collect()) == [False] + [True] * rows


def test_passages_are_not_shuffled(spark, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(i, "\n".join(prose(i, 5)) + "\nHome | News | About | Contact us today", "h") for i in range(30)]
        quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert any(re.search(r"\blines#", columns) for columns in shuffled)
    assert not any(re.search(r"\bpassages#", columns) for columns in shuffled)
