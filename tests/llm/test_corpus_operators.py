"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidewater.llm import byte_bpe, language_id, mixing, near_vectors, ngram_join, personal_data
from tidewater.llm import quality_model, quality_rules, url_filter, warc
from tidewater.llm.components import components
from tidewater.workspace import fresh_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(seed, words, start="w"):
    """Invented words, so that texts share nothing by accident."""
    pick = random.Random(seed)
    return " ".join(f"{start}{pick.randrange(10**6)}" for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, repeated, very long, copied and edited texts."""
    base = made_up(1, 120).split()
    edited = [" ".join(base[:i] + ["edited"] + base[i + 1 :]) for i in (5, 40, 90)]
    texts = [None, "", " \n\t", "one two", "One TWO", " ".join(base), *edited, " ".join(base).upper(), made_up(2, 60), made_up(3, 40_000)]
    rows = [(i, text, "en", f"src{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    rows += [rows[5], (50, "x", None, None, None)]
    return spark.createDataFrame(rows, DOCS).withColumn("component", F.lit("taken")).cache()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_ngram_groups_match_all_pairs(spark, docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    found = ngram_join.ngram_groups(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), label[i]) for i, s in sets.items()}
    assert len(found) == docs.count()
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if label[i] == i}
    assert ngram_join.ngram_groups(docs.limit(0)).count() == 0


def test_marks_never_lose_a_key(spark, monkeypatch):
    rows, keys = spark.range(-500, 5000).toDF("key"), spark.range(-500, 5000, 50).toDF("key")
    passed = ngram_join.likely_among(rows, "key", keys)
    assert keys.exceptAll(passed).isEmpty() and passed.count() < 200
    monkeypatch.setattr(ngram_join, "MARK_ROWS", 1)  # every place is marked: all rows pass, once
    assert passed.columns == ["key"] and ngram_join.likely_among(rows, "key", keys).count() <= rows.count()
    assert keys.exceptAll(ngram_join.likely_among(rows, "key", keys)).isEmpty()


def test_prefix_tree_finds_all_links():
    pick = np.random.default_rng(0)
    base = pick.integers(0, 10**9, 60)
    sets = [np.unique(np.concatenate([base[pick.random(60) < 0.9], pick.integers(0, 10**9, pick.integers(0, 12))])) for _ in range(60)]
    linked = lambda a, b: 175 * len(np.intersect1d(a, b)) >= 75 * (len(a) + len(b))
    for i in range(0, 60, 7):
        tree = ngram_join.PrefixTree(sets)
        tree.remove(i)
        assert sorted(tree.linked(i, 75)) == [j for j in range(60) if j != i and linked(sets[i], sets[j])]


def test_large_meetings_are_compared_across_blocks(spark, monkeypatch):
    base = made_up(4, 100).split()
    texts = [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(40)]
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 500)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in ngram_join.ngram_groups(docs).collect()} == {0}


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 40).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(90, 80), (7, 7)], "a long, b long"))
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 80: 80, 90: 80}


def test_quality_rules_on_odd_rows(spark, docs):
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert (found[0].n_words, found[0].base_failed, found[0].kept) == (0, True, False)
    assert found[5].kept and found[11].n_words == 40_000 and found[11].kept
    windows = spark.createDataFrame([(1, "a b c d e f g h " * 2 + made_up(5, 40)), (2, "\n".join(["same line here"] * 4))], "doc_id long, text string")
    repeated = {r.doc_id: r for r in quality_rules.judge(windows.withColumn("source", F.lit("s"))).collect()}
    assert repeated[1].n_repeat_words == 16 and not repeated[1].base_failed
    assert repeated[2].n_dup_lines == 3 and repeated[2].n_repeat_words == 12
    assert quality_rules.keep_good(docs.limit(0)).columns == docs.columns


def test_boilerplate_is_removed_and_copies_are_not(spark):
    notice = made_up(6, 30, "notice")
    article = made_up(7, 60)
    rows = [(i, f"{notice}\n{made_up(100 + i, 40)}") for i in range(90)]  # many pages with one notice
    rows += [(100 + i, f"{notice}\n{made_up(200 + i, 5)}") for i in range(3)]  # little but the notice
    rows += [(200 + i, article) for i in range(40)]  # one article copied 40 times
    docs = spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in rows], DOCS)
    kept = {r.doc_id: r for r in quality_rules.keep_good(docs).collect()}
    assert set(kept) == {i for i, _ in rows if not 100 <= i < 200}
    assert notice not in kept[3].text and kept[3].n_chars == len(kept[3].text)
    assert kept[210].text == article


def test_notice_that_fills_every_document_is_boilerplate(spark):
    letters = lambda seed, words: made_up(seed, words).translate(str.maketrans("0123456789", "abcdefghij"))
    notice, lines = letters(8, 60), [letters(400 + i, 12) for i in range(10)]
    rows = [(i, f"{notice}\n{letters(1000 + i, 15)}") for i in range(300)]  # little but the notice
    for i in range(60):  # one article, each copy with another word changed
        words = lines[i % 10].split()
        words[i // 10 * 2] = f"edited{i}"
        rows.append((1000 + i, "\n".join([*lines[: i % 10], " ".join(words), *lines[i % 10 + 1 :]])))
    found = quality_rules.judge(spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in rows], DOCS)).collect()
    assert {r.doc_id: (r.kept, r.n_words_left) for r in found} == {i: (False, 15) if i < 1000 else (True, 120) for i, _ in rows}


def test_menus_are_boilerplate_and_short_speech_is_not(spark):
    menu = "Home\n\nContact us\nAll our shops\nHelp"
    texts = [f"{menu}\n{made_up(2000 + i, 30)}\nYes.\n{made_up(3000 + i, 30)}" for i in range(60)]
    texts += ["\n".join([menu] * 3) + f"\n{made_up(4000 + i, 6)}" for i in range(5)]  # little but menus
    docs = spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in enumerate(texts)], DOCS)
    kept = {r.doc_id: r.text for r in quality_rules.keep_good(docs).collect()}
    assert kept == {i: "\n" + t.split("Help\n")[1] for i, t in enumerate(texts[:60])}


def test_boilerplate_limit_does_not_rise_with_the_host(spark):
    notice = made_up(9, 30, "notice")
    few = spark.range(25).selectExpr("id", f"concat('{notice}\\n', array_join(transform(sequence(1, 25), i -> md5(concat(id, '/', i))), ' ')) text")
    many = spark.range(100, 30_100).selectExpr("id", "array_join(transform(sequence(1, 25), i -> md5(concat(id, '/', i))), ' ') text")
    found = quality_rules.judge(few.union(many).selectExpr("id doc_id", "text", "'host' source"))
    assert {r.doc_id for r in found.where("n_words_left < n_words").collect()} == set(range(25))


def test_personal_data_spans_and_mask(spark, docs):
    text = "é a.b@mail.example.org, 10.0.0.300 10.0.0.30; +1 (555) 010-9999; 4111 1111 1111 1111; token = 'ab12cd34ef'"  # made up
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.span_digests(personal_data.find_personal_data(rows)).collect()}
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 1, 1, 1)
    assert found[1].spans.startswith("email:2:22,") and found[1].spans.endswith(f"account:{text.index('ab12')}:{len(text) - 1}")
    assert found[2].spans == found[3].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows).collect()}
    assert masked[1] == "é <EMAIL>, 10.0.0.300 <IP>; <PHONE>; <CARD>; token = '<ACCOUNT>'" and masked[2] is None
    assert personal_data.mask_personal_data(docs).columns == docs.columns


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    """The checks that follow the patterns, written out digit by digit."""
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_anchors_find_what_whole_patterns_find():
    """Random texts (made up) from the characters that matter, against plain regular expressions."""
    pick, anchors = random.Random(8), personal_data._anchors()
    pieces = ["@", ".", "-", "+", " ", "(", ")", "a", "b.c", "é", "٣", "\n", "1", "25", "300", "4111 1111 1111 1111", "10.0.0.7", "x@y.z", "+1 555 010 999"]
    for _ in range(20_000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(1, 25)))
        expected = {(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if passes(k, m[0])}
        assert {s for s in personal_data.find_spans(text, anchors) if s[0] in PATTERNS} == expected, text


def test_encoding_equals_tiktoken_and_decodes(spark, docs):
    vocabulary = byte_bpe.load_vocabulary()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {token: i for i, token in vocabulary.by_id.items()}
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    odd = [(90, "Ünïcode 中文  　 it's 12345\x1c\x85 aaaaaaaaaaaaaaaa <|endoftext|> \U00016ea7a")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    for r in byte_bpe.decode(byte_bpe.encode(rows, vocabulary), vocabulary).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id] and r.n_tokens == len(r.ids) // 4


def test_budgets_pass_shortages_to_siblings_first(spark):
    sources = [("web", "en", "a", 10, 1000), ("web", "en", "b", 10, 100), ("web", "fr", "c", 10, 1000), ("books", "en", "d", 10, 1000)]
    found = mixing.budgets(spark.createDataFrame(sources, "domain string, tongue string, origin string, docs long, tokens long"), {}, 1240 / 3100, 1)
    # Each domain gets 620; in web each language 310, of which b can give only 100 and a takes over the rest.
    assert {r.origin: round(r.budget, 6) for r in found.collect()} == {"a": 210, "b": 100, "c": 310, "d": 620}


def test_mixing_stays_within_budget_and_repeats(spark, docs):
    rows = [(i, "x" * 40, "en", "src1" if i < 900 else "src15", 40) for i in range(1000)]
    table = spark.createDataFrame(rows, DOCS)
    chosen = mixing.mix(table, weights={}, share=0.5, epochs=4)
    counts = {r.mix_domain: r["count"] for r in chosen.groupBy("mix_domain").count().collect()}
    assert counts == {"web": 250, "books": 250}  # the books are used two and a half times
    assert chosen.where("mix_epoch = 3").count() == 50 and chosen.exceptAll(mixing.mix(table, weights={}, share=0.5, epochs=4)).isEmpty()
    assert mixing.mix(docs).columns[: len(docs.columns)] == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_near_vectors_match_all_pairs(spark):
    pick = np.random.default_rng(3)
    centre = pick.standard_normal(16)
    rows = [(i, (centre + 0.15 * pick.standard_normal(16)).tolist(), 1) for i in range(60)]
    rows += [(100 + i, pick.standard_normal(16).tolist(), i % 2) for i in range(300)]
    rows += [(500, rows[0][1], 1), (501, rows[0][1], None), (502, None, 1), (503, [0.0] * 16, 1), (504, [float("nan")] * 16, 1), (505, [1.0, None], 1)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label == 1 and i not in (502, 503, 504, 505)}
    units |= {i: np.append(np.array(v) / np.linalg.norm(v), 0) for i, v, label in rows if label == 0}
    links = {i: sum(len(v) == len(w) and v @ w >= 0.93 for j, w in units.items() if j != i) for i, v in units.items()}
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: links.get(i, 0) for i, _, _ in rows}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_tight_groups_with_links_between_them_are_one(spark):
    pick = np.random.default_rng(5)
    centres = np.eye(32)[0], 0.95 * np.eye(32)[0] + np.sqrt(1 - 0.95**2) * np.eye(32)[1]
    rows = [(20 * g + i, (centre + 0.002 * pick.standard_normal(32)).tolist(), 1) for g, centre in enumerate(centres) for i in range(20)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(39, 0)}


def test_audit_finds_rare_links_beside_a_large_group(spark, monkeypatch):
    """Neighbour lists that find nothing: only the audit can connect the pairs."""
    monkeypatch.setattr(near_vectors, "_connected", lambda vectors, total, partitions: vectors)
    monkeypatch.setattr(near_vectors, "DRAWN", 100)
    pick = np.random.default_rng(6)
    centre, singles = pick.standard_normal(32), pick.standard_normal((40, 32))
    rows = [(i, (centre + 0.02 * pick.standard_normal(32)).tolist(), 1) for i in range(150)]
    rows += [(1000 + 2 * i + k, (single + 0.02 * k).tolist(), 1) for i, single in enumerate(singles) for k in (0, 1)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (149, 0) if i < 1000 else (1, i - i % 2) for i, _, _ in rows}


def test_archives_round_trip(spark):
    same = "é" * 80
    rows = [(5, "http://a/x y", same), (2, "http://b/", same), (9, None, None), (7, "u", "short"), (8, "u", "short"), (10, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    whole, single = fresh_dir(spark, "streams"), fresh_dir(spark, "records")
    warc.write_archives(pages, whole)
    warc.normalise_archives(spark, whole, single)
    found = {r.page_id: r for r in warc.read_archives(spark, single).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {**{i: ("response", None) for i in (2, 7, 8, 9, 10)}, 5: ("revisit", 2)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert i == 5 or bytes(found[i].payload) == data


def test_url_rules_and_models(spark):
    urls = ["http://WWW.Example.net/en/1?q", "https://example.net", "http://a.org/fr/2#x", "x.example.com/de/", "http://b.example.com/de/", None, ""]
    urls += [f"http://good{i}.org/fr/{i}" for i in range(60)] + [f"http://spam{i}.net/win/{i}" for i in range(60)] + ["http://spam7.info/win/7", "http://good7.info/fr/7"]
    found = {r.url: r for r in url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    judged = [(found[u].host, found[u].path, found[u].rule) for u in urls[:7]]
    assert judged == [
        ("www.example.net", "/en/1", "example.net/en/"), ("example.net", "", None), ("a.org", "/fr/2", "org/fr/"),
        ("", "", None), ("b.example.com", "/de/", "example.com/de/"), ("", "", None), ("", "", None),
    ]
    assert found["http://spam7.info/win/7"].verdict == "block" and found["http://good7.info/fr/7"].verdict == "allow"


def test_language_model_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = language_id.run_language_id(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = rows.where("held_out").select((F.col("lang") == F.col("lang_pred")).alias("right"), "score").collect()
    assert np.mean([r.right for r in held]) > 0.97 and all(0 <= r.score <= 1 for r in held)
    model = language_id.LanguageModel([], np.zeros((1, 0)), 1.0)
    assert model.predict("text") == model.predict(None) == ("und", 0.0)


def test_quality_model_agrees_with_labels_it_never_saw(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = quality_model.run_quality_model(spark, folder).withColumnRenamed("quality", "chance")
    kept = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, kept))
    assert kept[1] > 0.97 and kept[0] < 0.1
    odd = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    assert [r.kept for r in quality_model.score(odd, quality_model.fit_scorer(odd.limit(0))).collect()] == [False, False]
