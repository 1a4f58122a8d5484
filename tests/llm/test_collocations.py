"""Phrases against a plain count of every word, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tidewater.llm import collocations

TEXTS = "lang string, text string, f long, phrase string"


def expected(rows, least, best=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        text = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts.update((lang or "und", *words[i : i + n]) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    found = {}
    for phrase, a in frequent.items():
        lang, *words = phrase
        longer = [b for p, b in frequent.items() if p[0] == lang and len(p) == 4 and len(words) == 2 and tuple(words) in (p[1:3], p[2:])]
        if any(2 * b >= a for b in longer):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:best], 1)
    }


def made_up(seed):
    pick = random.Random(seed)
    vocabulary = ["a", "b", "C", "dé", "e'e", "中", "New", "York", "city", "of", "\x1f", "x-y"] + [f"w{i}" for i in range(40)]
    text = lambda n: "".join(pick.choices(vocabulary, range(len(vocabulary), 0, -1))[0] + pick.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ? "]) for _ in range(n))
    copied = text(400)
    texts = [text(pick.randrange(200)) for _ in range(300)] + [copied] * 40 + [copied[:700] + text(9)] * 5
    texts += [None, "", " ., ", "a", "a b", "new york city " * 900, "same " * 3000]
    return [(pick.choice(["en", "en", "de", None, "und"]), t) for t in texts]


@pytest.mark.parametrize("seed, batch, chunk", [(1, 1 << 24, 64), (2, 2000, 4), (3, 500, 1)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, seed, batch, chunk):
    monkeypatch.setattr(collocations, "BATCH_BYTES", batch)
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
    rows = made_up(seed)
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], TEXTS).repartition(4)
    found = collocations.collocations(docs).collect()
    assert {tuple(r) for r in found} == expected(rows, 10) and len(found) > 100
    few = collocations.collocations(docs, best=7).collect()
    assert {tuple(r) for r in few} == expected(rows, 10, 7)


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([("en", "too few words"), (None, None)], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0
