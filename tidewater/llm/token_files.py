"""Token ids of a corpus in compact files that can be read in pieces.

Frequent ids get short codes: a canonical Huffman code of limited length, built
from the counts of the whole corpus.  A file holds frames of whole documents.
The bit offset of every 256th id is noted, so the blocks between these
checkpoints decode side by side, each id with one look into a table.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.storage import open_store, saved
from tidewater.workspace import fresh_dir

#: File of the vocabulary in the tokenizer folder, and the id that ends every document.
VOCABULARY = "byte_bpe_50k.json"
END = 2
#: Longest code in bits; up to 2 ** LONGEST different ids can have one.
LONGEST = 18
#: Ids between two checkpoints, and ids after which a frame is closed.
BLOCK = 256
FRAME = 1 << 20
#: Bytes after which a file is closed, and characters that a worker remembers the ids of.
FILE_BYTES = 1 << 28
REMEMBERED = 1 << 23
SUFFIX = ".ids"
LENGTHS = "code-lengths"

_HEADER = "<5q"
_GAP = re.compile(r" (?=\S)")
_ODD_GAP = re.compile(r" (?:\s|\Z)")


class TextEncoder:
    """Encodes texts with a byte-level tokenizer and remembers the parts it has met.

    No token reaches over a space that a visible character follows, so the parts
    between these places are encoded once each.  Strings of special tokens are
    ordinary text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token)  # the vocabulary writes every byte as one character
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts together and cut their ids apart by the bytes that the tokens stand for."""
        ids = self._ids(" " + " ".join(parts))
        ends = np.cumsum([len(part.encode()) + 1 for part in parts])
        cuts = np.searchsorted(np.cumsum(self.sizes[ids]), ends).tolist()
        packed, start = ids.tobytes(), 0
        for part, cut in zip(parts, cuts):
            self.known[part] = packed[start : 4 * cut + 4]
            start = 4 * cut + 4

    def _recall(self, parts: list[str]) -> list[bytes]:
        """The ids of every part; those not met before are encoded first."""
        found = list(map(self.known.get, parts))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new, size = [], 0
        for i in missing:
            new.append(parts[i])
            size += len(parts[i])
            if size > FRAME or i == missing[-1]:
                self._learn(new)
                self.remembered += size
                new, size = [], 0
        for i in missing:
            found[i] = self.known[parts[i]]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        if not texts:
            return []
        if self.remembered > REMEMBERED:
            self.known, self.remembered = {}, 0
        if any(map(_ODD_GAP.search, texts)):
            cut = pa.array([_GAP.split(text) for text in texts], pa.list_(pa.large_string()))
        else:
            cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        # Each different part is looked up once, then Arrow puts the ids of all parts in a row.
        coded, bounds = cut.flatten().dictionary_encode(), cut.offsets.to_numpy()
        places, firsts = coded.indices.to_numpy().copy(), bounds[:-1]
        first_parts = coded.dictionary.take(pa.array(places[firsts])).to_pylist()
        places[firsts] = len(coded.dictionary) + np.arange(len(texts))  # these follow no space
        inner = np.bincount(places, minlength=len(coded.dictionary))[: len(coded.dictionary)] > 0
        parts = coded.dictionary.filter(pa.array(inner)).to_numpy(zero_copy_only=False).tolist()
        places = np.concatenate([np.cumsum(inner) - 1, len(parts) + np.arange(len(texts))])[places]
        ids = self._recall(parts) + [self._ids(part).tobytes() for part in first_parts]
        row = pa.array(ids, pa.large_binary()).take(pa.array(places))
        ends = np.frombuffer(row.buffers()[1], np.int64)[bounds].tolist()
        packed = memoryview(row.buffers()[2] or b"")
        return [packed[start:end].tobytes() for start, end in zip(ends, ends[1:])]


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process, which keeps what it remembers from one task to the next."""
    return TextEncoder(path)


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code length per id that makes the counted ids shortest in total, none above ``longest``; 0 for ids without a count.

    Pairs of the rarest items are packed and merged with the single ids again,
    once per bit; an id's length is the number of packings that take it in.
    """
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit into codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    single = items = counts[order].astype(np.int64)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    levels = [np.ones(len(single), bool)]
    for _ in range(longest - 1):
        packed = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        items = np.concatenate([single, packed])
        places = np.argsort(items, kind="stable")
        items = items[places]
        levels.append(places < len(single))
    taken = 2 * len(single) - 2
    for is_single in reversed(levels):
        ids = int(is_single[:taken].sum())
        lengths[order[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


class Code:
    """The canonical prefix code with the given length per id: shorter codes first, then lower ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = max(1, int(self.lengths.max(initial=0)))
        used = np.flatnonzero(self.lengths)
        used = used[np.argsort(self.lengths[used], kind="stable")]
        spans = 1 << (self.longest - self.lengths[used])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = (np.cumsum(spans) - spans) >> (self.longest - self.lengths[used])
        #: Per possible next bits the id and, in the low five bits, the length of its code.
        self.table = np.zeros(1 << self.longest, np.int64)
        self.table[: spans.sum()] = np.repeat(used << 5 | self.lengths[used], spans)

    def pack(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of ``ids`` as 32-bit words, and the bit offset of every block."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        words = np.zeros((int(ends[-1]) >> 5) + 3 if len(ids) else 2, np.uint64)
        if len(ids):
            # A code touches at most two words: move it to its place in both, and add up those of one word.
            value = self.codes[ids] << (64 - lengths - (starts & 31)).astype(np.uint64)
            word = starts >> 5
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[firsts]] = np.add.reduceat(value >> np.uint64(32), firsts)
            words[word[firsts] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), firsts)
        return words.astype("<u4"), starts[::BLOCK]

    def unpack(self, words: np.ndarray, checkpoints: np.ndarray, size: int) -> np.ndarray:
        """The ``size`` ids that :meth:`pack` packed; all blocks advance by one id at a time."""
        wide = words.astype(np.uint64)
        wide = wide[:-1] << np.uint64(32) | wide[1:]
        at, rest = checkpoints.copy(), np.uint64(64 - self.longest)
        ids = np.zeros((len(at), BLOCK), "<u4")
        for place in range(min(BLOCK, size)):
            live = len(at) - (place >= (size - 1) % BLOCK + 1)  # the last block can be shorter
            here = at[:live]
            found = self.table[(wide[here >> 5] << (here & 31).astype(np.uint64)) >> rest]
            ids[:live, place] = found >> 5
            here += found & 31
        return ids.reshape(-1)[:size]


def encode_in_order(docs: DataFrame, path: str, end: int = END) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending order of doc_id, nulls first.

    Returns the written rows (slice, doc_id, before, n_tokens, ids): slices follow
    the order of the ids, and ``before`` counts the ids of the slice's earlier
    documents.  Each document ends with ``end``; a null text has no other id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, last = text_encoder(path), 0, struct.pack("<I", end)
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, whole.num_rows, 1000)):
                ids = [packed + last for packed in encoder.encode(batch.column("text").to_pylist())]
                counts = np.array([len(packed) // 4 for packed in ids], np.int64)
                firsts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                columns = [batch.column("slice"), batch.column("doc_id"), pa.array(firsts), pa.array(counts), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["slice", "doc_id", "before", "n_tokens", "ids"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered = ordered.withColumn("slice", F.spark_partition_id())
    return saved(ordered.mapInArrow(run, "slice int, doc_id long, before long, n_tokens long, ids binary"), "token-ids")


def count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in the packed ``ids``; as long as the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"))
            counts, found = sorted((counts, found), key=len, reverse=True)
            counts[: len(found)] += found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    found = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = (found.column(name).to_numpy() for name in ("id", "n"))
    counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    counts[ids] = n
    return counts


def _frame(code: Code, start: int, doc_ids: list[int | None], sizes: list[int], packed: list[bytes]) -> bytes:
    ids = np.frombuffer(b"".join(packed), "<u4")
    words, checkpoints = code.pack(ids)
    given = np.array([i is not None for i in doc_ids], np.int64)
    numbers = np.array([i or 0 for i in doc_ids], np.int64)
    header = struct.pack(_HEADER, start, len(doc_ids), len(ids), len(checkpoints), len(words))
    return b"".join([header, given.tobytes(), numbers.tobytes(), np.array(sizes, np.int64).tobytes(), checkpoints.tobytes(), words.tobytes()])


def write_ids(encoded: DataFrame, folder: str) -> None:
    """Write rows of :func:`encode_in_order` into files under ``folder``, a new folder that all executors share.

    A file holds consecutive documents and is named by the number of ids before
    them, so names and documents have the same order.  It gets its name only when
    it is whole; a task that runs again leaves the same files.
    """
    lengths = code_lengths(count_ids(encoded))
    store, inner = open_store(folder)
    store.create_dir(inner)
    with store.open_output_stream(f"{inner}/{LENGTHS}", compression=None) as out:
        out.write(lengths.tobytes())
    # One row per slice, of which there are as many as tasks.
    ends = encoded.groupBy("slice").agg(F.max(F.col("before") + F.col("n_tokens"))).collect()
    offsets, total = {}, 0
    for number, size in sorted(ends):
        offsets[number], total = total, total + size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, (store, inner) = Code(lengths), open_store(folder)
        out = attempt = name = None
        following, files, frame, held = -1, 0, ([], [], []), 0

        def close_frame():
            nonlocal frame, held
            if frame[0]:
                out.write(_frame(code, following - held, *frame))
                frame, held = ([], [], []), 0

        def close_file():
            if out is not None:
                close_frame()
                out.close()
                store.move(attempt, name)

        for batch in batches:
            rows = (batch.column(c).to_pylist() for c in ("slice", "doc_id", "before", "n_tokens", "ids"))
            for number, doc_id, before, size, ids in zip(*rows):
                start = offsets[number] + before
                if start != following or out.tell() > FILE_BYTES:
                    close_file()
                    name, attempt = f"{inner}/{start:020}{SUFFIX}", f"{inner}/_{uuid.uuid4().hex}"
                    out, following, files = store.open_output_stream(attempt, compression=None), start, files + 1
                for column, value in zip(frame, (doc_id, size, ids)):
                    column.append(value)
                following, held = following + size, held + size
                if held >= FRAME:
                    close_frame()
        close_file()
        yield pa.RecordBatch.from_arrays([pa.array([files])], ["files"])

    encoded.mapInArrow(run, "files long").agg(F.sum("files")).collect()


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files of :func:`write_ids`: doc_id, start, n_tokens and ids, packed as little-endian unsigned 32-bit integers."""
    lengths = np.frombuffer(spark.read.format("binaryFile").load(f"{folder}/{LENGTHS}").first()["content"], np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            store, inner = open_store(path)
            with store.open_input_stream(inner, compression=None) as file:
                while header := file.read(struct.calcsize(_HEADER)):
                    start, docs, size, blocks, words = struct.unpack(_HEADER, header)
                    given, doc_ids, sizes = (np.frombuffer(file.read(8 * docs), np.int64) for _ in range(3))
                    checkpoints = np.frombuffer(file.read(8 * blocks), np.int64)
                    ids = code.unpack(np.frombuffer(file.read(4 * words), "<u4"), checkpoints, size).tobytes()
                    ends = np.cumsum(sizes)
                    packed = [ids[4 * (end - n) : 4 * end] for n, end in zip(sizes.tolist(), ends.tolist())]
                    columns = [pa.array(doc_ids, mask=given == 0), pa.array(start + ends - sizes), pa.array(sizes), pa.array(packed, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(folder).select("path")
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return files.repartition(tasks).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the documents table, write its ids and return where each document lies in the files, with a checksum."""
    folder = fresh_dir(spark, "token-files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_ids(encode_in_order(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), folder)
    return read_ids(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
