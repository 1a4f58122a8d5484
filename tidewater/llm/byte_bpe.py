"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens.  Most of them are tokens themselves: a minimal
perfect hash over the vocabulary resolves those with two hashes and one
comparison.  The rest are merged from single bytes, with the possible merges in
a heap and the bytes in a linked list.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: File of the vocabulary in the tokenizer folder.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Letters and digits that Unicode gained after version 16; the vocabulary's split treats them as symbols.
_NEWER = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011de9"
    r"\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U000191d2"
    r"\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
#: White space as Unicode defines it.
_WHITE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _pattern(letter: str, digit: str) -> regex.Pattern:
    """The vocabulary's split pattern with the given sets of letters and digits."""
    other = rf"[^{_WHITE}{letter}{digit}]" if letter == r"\p{L}" else rf"(?:[^{_WHITE}\p{{L}}\p{{N}}]|[{_NEWER}])"
    white = rf"[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
    return regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?{other}+|{white}")


_SPLIT = _pattern(r"\p{L}", r"\p{N}")
_SPLIT_NEWER = _pattern(rf"(?:(?![{_NEWER}])\p{{L}})", rf"(?:(?![{_NEWER}])\p{{N}})")
_MAY_HAVE_NEWER = re.compile("[\u0558-\U0010ffff]")
#: Pre-tokens whose ids a task remembers before it starts afresh.
REMEMBERED = 400_000


class Vocabulary:
    """Token ids by token bytes through a minimal perfect hash."""

    def __init__(self, ranks: dict[bytes, int]):
        size = len(ranks)
        self.seeds = np.zeros(size // 2 + 1, np.int32).tolist()
        self.tokens: list[bytes | None] = [None] * size
        self.ids = [0] * size
        buckets = defaultdict(list)
        for token in ranks:
            buckets[xxhash.xxh3_64_intdigest(token) % len(self.seeds)].append(token)
        free = 0
        for bucket, tokens in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(tokens) == 1:  # placed last, wherever there is room; the seed then names the slot
                while self.tokens[free] is not None:
                    free += 1
                slots, self.seeds[bucket] = [free], -free - 1
            else:
                seed = 1
                while True:
                    slots = [xxhash.xxh3_64_intdigest(token, seed) % size for token in tokens]
                    if len(set(slots)) == len(slots) and all(self.tokens[s] is None for s in slots):
                        break
                    seed += 1
                self.seeds[bucket] = seed
            for slot, token in zip(slots, tokens):
                self.tokens[slot], self.ids[slot] = token, ranks[token]
        self.by_id = {i: token for token, i in ranks.items()}
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        #: Which two tokens merge into which; the two ids are packed into one number.
        self.merged: dict[int, int] = {}
        for token, i in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merged[left << 32 | right] = i

    def id_of(self, token: bytes) -> int | None:
        """The id of ``token``, or None if it isn't in the vocabulary."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(token) % len(self.seeds)]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(token, seed) % len(self.tokens)
        return self.ids[slot] if self.tokens[slot] == token else None

    def merge(self, word: bytes) -> list[int]:
        """The ids of ``word`` after merging its bytes, lowest id first and leftmost among equals."""
        ids = [self.bytes[b] for b in word]
        size, merged = len(ids), self.merged.get
        after, before = list(range(1, size + 1)), list(range(-1, size))
        # A possible merge is the new id and the place of its left part, packed into one number.
        heap = [i << 32 | at for at in range(size - 1) if (i := merged(ids[at] << 32 | ids[at + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            best = heapq.heappop(heap)
            i, at = best >> 32, best & 0xFFFFFFFF
            middle = after[at]
            if ids[at] < 0 or middle == size or merged(ids[at] << 32 | ids[middle]) != i:
                continue  # one of the two parts has changed since
            ids[at], ids[middle] = i, -1
            end = after[at] = after[middle]
            before[end] = at
            if end < size and (new := merged(i << 32 | ids[end])) is not None:
                heapq.heappush(heap, new << 32 | at)
            last = before[at]
            if last >= 0 and (new := merged(ids[last] << 32 | i)) is not None:
                heapq.heappush(heap, new << 32 | last)
        return [i for i in ids if i >= 0]


def load_vocabulary(folder: str | None = None) -> Vocabulary:
    """Read the ranks file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)})


class Encoder:
    """Encodes texts and remembers the pre-tokens it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def _pack(self, word: str) -> bytes:
        data = word.encode()
        whole = self.vocabulary.id_of(data)
        ids = [whole] if whole is not None else self.vocabulary.merge(data)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        text, known = text or "", self.known
        words = (_SPLIT_NEWER if _MAY_HAVE_NEWER.search(text) else _SPLIT).findall(text)
        return b"".join([known.get(word) or self._pack(word) for word in words])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens and ids, packed as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text.  Null and empty texts have no ids.  Other
    columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a fixed 50,000 tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py()) for text in batch.column("text")]
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the packed ``ids`` of each row stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.by_id.__getitem__
        for batch in batches:
            packed = [ids.as_py() for ids in batch.column("ids")]
            texts = [None if p is None else b"".join(map(token, np.frombuffer(p, "<u4").tolist())) for p in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")


def run_byte_bpe(spark, sf_dir: str) -> DataFrame:
    """Encode every text of the documents table, decode it again, and return digests of both."""
    vocabulary = load_vocabulary()
    encoded = encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
    return decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
