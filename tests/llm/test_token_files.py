"""Token files against the tokenizer and plain codes, on texts made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import token_files
from tidewater.workspace import fresh_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
ODD = [
    "", " ", "  a   b ", "\n\n x\n", "a\x1c b　 c\x85d", "don't  'tis <|endoftext|> x", "é ñ́ 中文 字", "x" * 5000,
    "   z", "\t\t tab", "1 234 5,6", "end  ", "end \n\n", "🙂 🙂🙂", "word " * 3000,
]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(VOCABULARY)
    found.encode_special_tokens = True
    return found


def test_parts_encode_like_whole_texts(tokenizer):
    pick = random.Random(1)
    letters = " \n\t\x0b\x1c\x85 aB'sé中1,.-🙂́"
    texts = ODD + ["".join(pick.choices(letters, k=pick.randrange(40))) for _ in range(3000)]
    encoder = token_files.TextEncoder(VOCABULARY)
    for _ in range(2):  # the second time from memory
        for text, packed in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(packed, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_repeated_word_is_looked_up_once():
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

        def __getitem__(self, part):
            self.lookups += 1
            return super().__getitem__(part)

    encoder = token_files.TextEncoder(VOCABULARY)
    first = encoder.encode(["a" + " word" * 1000])
    encoder.known = Counted(encoder.known)
    assert encoder.encode(["a" + " word" * 1000]) == first and encoder.known.lookups == 1


@pytest.mark.parametrize("size", [0, 1, 2, 255, 256, 257, 70_000])
def test_codes_round_trip(size):
    pick = np.random.default_rng(size)
    ids = np.minimum(pick.zipf(1.2, size), 60_000).astype("<u4")
    code = token_files.Code(token_files.code_lengths(np.bincount(ids, minlength=5)))
    assert np.array_equal(code.unpack(*code.pack(ids), size), ids)


def test_code_lengths_are_the_best_within_the_limit():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34])
    free, tight = (token_files.code_lengths(counts, longest) for longest in (18, 4))
    assert free.tolist() == [0, 8, 8, 7, 6, 5, 4, 3, 2, 1]
    assert tight.max() == 4 and (0.5 ** tight[1:].astype(float)).sum() <= 1

    def cheapest(rest, room):  # all ways to give out lengths of at most four bits
        if not rest:
            return 0
        costs = [rest[0] * n + cheapest(rest[1:], room - 2 ** (4 - n)) for n in range(1, 5) if room >= 2 ** (4 - n)]
        return min(costs, default=10**9)

    assert (counts * tight).sum() == cheapest(counts[1:].tolist(), 16)
    with pytest.raises(ValueError):
        token_files.code_lengths(np.ones(9), 3)


def test_files_hold_all_documents_in_order(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME", 3000)
    monkeypatch.setattr(token_files, "FILE_BYTES", 5000)
    rows = [(7 * i % 101, text, "x") for i, text in enumerate(ODD * 6)] + [(500, None, "x"), (None, "no id", "x"), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    folder = fresh_dir(spark, "token-files-test")
    token_files.write_ids(token_files.encode_in_order(docs, VOCABULARY), folder)
    found = token_files.read_ids(spark, folder).withColumn("crc", F.crc32("ids")).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    expected = sorted((-1 if i is None else i, tokenizer.encode(text or "", add_special_tokens=False).ids + [2]) for i, text, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    start = 0
    for r in found:
        assert (r.start, r.n_tokens, r.crc) == (start, len(r.ids) // 4, zlib.crc32(r.ids))
        start += r.n_tokens


def test_an_empty_table_has_no_ids(spark):
    folder = fresh_dir(spark, "token-files-test")
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_ids(token_files.encode_in_order(docs, VOCABULARY), folder)
    assert token_files.read_ids(spark, folder).count() == 0
