"""Phrases whose words stand together more often than chance.

Corpora repeat themselves.  Texts are cut into chunks where their content says
so, at word pairs with a certain hash, so equal passages give equal chunks
wherever they stand.  The distinct chunks with their frequencies are the corpus
in short, and phrases are counted in them once, times the frequency.  A chunk
begins with the two words that end the one before it, so every phrase of up to
three words lies in a chunk; it counts where its last word isn't such a repeat.

Phrases are counted by length.  A phrase can only be frequent if its parts are,
so a table of bits of bounded size lets a task leave out most others.  The bits
may let a rare phrase pass, never lose one; the counts themselves are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import saved
from tidewater.llm.words import word_hashes

MIN_COUNT, BEST, INSIDE_PERCENT = 10, 2000, 50
UNKNOWN = "und"
#: Words between two cuts on average.
CHUNK_WORDS = 64
#: Text that is counted at a time, and bits (as a power of two) of the table of frequent parts.
BATCH_BYTES, MARK_BITS = 1 << 24, 27

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(10 if b in _BREAKS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _spans(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the piece that it lies in."""
    codes = np.frombuffer(data, np.uint8)
    breaks = codes == 10
    edges = np.flatnonzero(np.diff(~breaks & (codes != 32), prepend=False, append=False))
    return edges[::2], edges[1::2], np.cumsum(breaks, dtype=np.int32)[edges[::2]]


def _chunks(text: str, every: int) -> Iterator[tuple[bool, bytes]]:
    """Cut a text after one in ``every`` word pairs; only the first chunk has no repeated words."""
    data = text.encode().translate(_PLAIN)
    starts, ends, _ = _spans(data)
    if not len(starts):
        return
    hashes = word_hashes(data.decode())
    pairs = (hashes[:-1] * _ODD[0] ^ hashes[1:]) * _ODD[1] >> np.uint64(40)
    cuts = (np.flatnonzero(pairs % np.uint64(every) == 0) + 1).tolist()
    if not cuts or cuts[-1] != len(starts) - 1:
        cuts.append(len(starts) - 1)
    begin, first = 0, True
    for cut in cuts:
        yield first, data[starts[begin] : ends[cut]]
        begin, first = cut - 1, False


def parse(docs: DataFrame) -> DataFrame:
    """The distinct chunks of ``docs`` (lang, text) per language: lang, first, chunk and times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 500) for at in range(0, whole.num_rows, 500)):
                langs, firsts, chunks = [], [], []
                for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                    for first, chunk in _chunks(text, CHUNK_WORDS):
                        langs.append(lang)
                        firsts.append(first)
                        chunks.append(chunk)
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(firsts, pa.bool_()), pa.array(chunks, pa.binary())], ["lang", "first", "chunk"])

    text = lambda name, default: F.coalesce(F.col(name).cast("string"), F.lit(default)).alias(name)
    found = docs.select(text("lang", UNKNOWN), text("text", "")).mapInArrow(run, "lang string, first boolean, chunk binary")
    return saved(found.groupBy("lang", "first", "chunk").agg(F.count("*").alias("times")), "chunks")


def _numbered(words: np.ndarray, langs: np.ndarray) -> np.ndarray:
    """Places of a phrase in the table of bits, from the hashes of its words (a row each) and its language's."""
    total = langs.copy()
    for place, hashes in enumerate(words):
        total = (total ^ hashes * _ODD[place]) * _ODD[2]
        total ^= total >> np.uint64(29)
    return total >> np.uint64(64 - MARK_BITS)


def _lang_hashes(langs: list[str]) -> np.ndarray:
    return np.array([zlib.crc32(lang.encode()) for lang in langs], np.uint64) * _ODD[0]


def marks(phrases: DataFrame, length: int) -> np.ndarray:
    """The table of bits (16 MB) in which all ``phrases`` (lang, phrase) of ``length`` words are marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = word_hashes("\n".join(batch.column("phrase").to_pylist())).reshape(-1, length).T
            places = np.unique(_numbered(words, _lang_hashes(batch.column("lang").to_pylist())))
            rows, firsts = np.unique(places >> np.uint64(6), return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (places & np.uint64(63)), firsts) if len(firsts) else places
            yield pa.RecordBatch.from_arrays([pa.array(rows.view(np.int64)), pa.array(bits.view(np.int64))], ["at", "bits"])

    found = phrases.select("lang", "phrase").mapInArrow(run, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (MARK_BITS - 6), np.int64)
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint64)


def _count(rows: pa.Table, length: int, marked: np.ndarray | None) -> pa.RecordBatch:
    """Count the phrases of some chunks exactly; a null phrase counts all words of a language."""
    chunks = rows.column("chunk").to_pylist()
    data = b"\n".join(chunks)
    starts, ends, pieces = _spans(data)
    first_byte = np.cumsum([0] + [len(chunk) + 1 for chunk in chunks[:-1]])
    chunk = np.searchsorted(first_byte, starts, "right") - 1
    in_chunk = np.arange(len(starts)) - np.searchsorted(starts, first_byte)[chunk]
    lang = rows.column("lang").combine_chunks().dictionary_encode()
    lang_of, langs = lang.indices.to_numpy()[chunk], lang.dictionary.to_pylist()
    times = rows.column("times").to_numpy()[chunk]

    # The words alone, one after another, as an Arrow array: equal words get equal numbers.
    codes = np.frombuffer(data, np.uint8)
    letters = codes[(codes != 10) & (codes != 32)]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    coded = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    word, words = coded.indices.to_numpy(), coded.dictionary

    last = np.flatnonzero(rows.column("first").to_numpy()[chunk] | (in_chunk >= 2))  # words that no earlier chunk has
    total = np.bincount(lang_of[last], times[last], len(langs)).astype(np.int64)
    last = last[last >= length - 1]
    last = last[pieces[last - length + 1] == pieces[last]]
    if marked is not None and len(last):
        hashes = word_hashes(b"\n".join(words.to_pylist()).decode())[word]
        by_lang = _lang_hashes(langs)[lang_of]
        for back in (1, 0):  # both parts that are one word shorter
            ends_at = last - back
            places = _numbered(np.stack([hashes[ends_at - i] for i in range(length - 2, -1, -1)]), by_lang[ends_at])
            is_marked = marked[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1) == 1
            last, places = last[is_marked], None
    number = lang_of[last].astype(np.int64)
    for back in range(length - 1, -1, -1):
        number = np.unique(number * len(words) + word[last - back], return_inverse=True)[1]
    found, example = np.unique(number, return_index=True)
    counts = np.bincount(number, times[last], len(found)).astype(np.int64)
    parts = [words.take(pa.array(word[last[example] - back])) for back in range(length - 1, -1, -1)]
    phrases = pc.binary_join_element_wise(*parts, b" ").cast(pa.string()) if length > 1 else parts[0].cast(pa.string())
    langs_found = pa.array(langs, pa.string()).take(pa.array(lang_of[last[example]]))
    if length == 1:
        phrases = pa.concat_arrays([phrases, pa.nulls(len(langs), pa.string())])
        langs_found, counts = pa.concat_arrays([langs_found, pa.array(langs, pa.string())]), np.concatenate([counts, total])
    return pa.RecordBatch.from_arrays([langs_found, phrases, pa.array(counts)], ["lang", "phrase", "f"])


def count_phrases(chunks: DataFrame, length: int, parts: DataFrame | None = None, least: int = MIN_COUNT) -> DataFrame:
    """Phrases of ``length`` words that occur ``least`` times or more: lang, phrase and f.

    ``parts`` are the phrases with one word less that are frequent enough.  Single
    words come with a null phrase per language, which counts all words.
    """
    spark = chunks.sparkSession
    shared = spark.sparkContext.broadcast(None if parts is None else marks(parts, length - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("chunk").nbytes
            if size >= BATCH_BYTES:
                yield _count(pa.Table.from_batches(held), length, shared.value)
                held, size = [], 0
        if size:
            yield _count(pa.Table.from_batches(held), length, shared.value)

    found = chunks.mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return saved(found.where((F.col("f") >= least) | F.col("phrase").isNull()), "phrases")


def _score(a: str, left: str, right: str) -> str:
    wide = lambda name: f"CAST({name} AS DECIMAL(19, 0))"
    return f"1000000 * {wide(a)} * {wide(a)} div ({wide(left)} * {wide(right)})"


def collocations(docs: DataFrame, best: int = BEST, least: int = MIN_COUNT, inside_percent: int = INSIDE_PERCENT) -> DataFrame:
    """The ``best`` phrases of two and three words per language of ``docs`` (lang, text).

    A phrase is cut where that makes its parts most common; the score compares
    its frequency ``a`` with theirs, ``l`` and ``r``.  Phrases that mostly occur
    inside a longer one are left out.  Null texts are empty and a null language
    is ``und``.  Returns lang, rank, phrase, a, l, r, n (all words) and score.
    """
    chunks = parse(docs)
    single = count_phrases(chunks, 1, None, least)
    words = single.where("phrase IS NOT NULL")
    pairs = count_phrases(chunks, 2, words, least)
    triples = count_phrases(chunks, 3, pairs, least)
    known = words.union(pairs)

    def with_part(phrases: DataFrame, part: str, name: str) -> DataFrame:
        other = known.select(F.col("lang").alias("_l"), F.col("phrase").alias("_p"), F.col("f").alias(name))
        return phrases.join(other, (F.col("lang") == F.col("_l")) & (F.expr(part) == F.col("_p"))).drop("_l", "_p")

    first, last, first_two, last_two = (f"substring_index(phrase, ' ', {n})" for n in (1, -1, 2, -2))
    around = triples.select("lang", F.explode(F.array(F.expr(first_two), F.expr(last_two))).alias("_p"), F.col("f").alias("longer"))
    around = around.groupBy(F.col("lang").alias("_l"), "_p").agg(F.max("longer").alias("longer"))
    alone = pairs.join(around, (F.col("lang") == F.col("_l")) & (F.col("phrase") == F.col("_p")), "left")
    alone = alone.where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("f"), F.lit(True))).select("lang", "phrase", "f")
    two = with_part(with_part(alone, first, "l"), last, "r").withColumn("score", F.expr(_score("f", "l", "r")))
    three = triples
    for part, name in ((first, "l"), (last_two, "r"), (first_two, "l2"), (last, "r2")):
        three = with_part(three, part, name)
    three = three.withColumns({"score": F.expr(_score("f", "l", "r")), "score2": F.expr(_score("f", "l2", "r2"))})
    later = F.col("score2") < F.col("score")
    three = three.select("lang", "phrase", "f", *(F.when(later, F.col(f"{c}2")).otherwise(F.col(c)).alias(c) for c in ("l", "r", "score")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    ranked = two.union(three).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = single.where("phrase IS NULL").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")


def run_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases per language of the documents table."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
