"""Documents that share most of their word n-grams, joined through prefix trees.

The join finds every pair of texts whose shingle sets have a Jaccard similarity
of at least a threshold, and groups documents by such links:

1. Texts with equal shingle sets form one class with one representative.
2. Each representative is sketched by its ``SKETCH`` smallest shingle hashes.
   Sketch entries are put into one global order, rare ones first.  Two sets that
   reach the threshold share so many entries that they must share one among the
   first few of that order, so only those few make two documents meet.
3. Documents that meet are compared on their whole sets.  A block of them is
   stored as a prefix tree and searched with subtrees pruned by the overlap
   that is still possible.

Sets of up to three quarters of ``SKETCH`` shingles are sketched whole.  For
longer ones the sketch is a random sample of the union, and ``needed`` is set so
low that a pair at the threshold falls below it with a chance under 1e-12.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.storage import saved
from tidewater.llm.words import shingle_set

#: Smallest hashes kept of each set.
SKETCH = 64
#: Fewest sketch entries that a long pair at the threshold shares, but for a chance under 1e-12.
LEAST_SHARED = 20
#: Shingles that one task compares at once; larger meetings are split into blocks.
BLOCK_SHINGLES = 300_000
#: Two documents link from this percentage of shared shingles on.
PERCENT = 75
#: Most rows of the broadcast table that keeps needless rows out of a shuffle; each marks 64 places.
MARK_ROWS = 1 << 18


def shingle_sketches(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, set_key (equal for equal sets, null if empty), sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "sketch"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def likely_among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` is in the same column of ``keys``, and some others.

    Every key marks one bit of a table of at most ``MARK_ROWS`` rows, which is
    small enough to broadcast however many keys there are.  The more keys, the
    more other rows pass, so an exact join has to follow.
    """
    place = F.xxhash64(F.lit(7), column)
    marks = {
        "mark_row": F.pmod(place, F.lit(MARK_ROWS)),
        "mark": F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftrightunsigned(place, 32), F.lit(64)).cast("int")),
    }
    marked = keys.select(column).withColumns(marks).groupBy("mark_row").agg(F.bit_or("mark").alias("marked"))
    found = rows.withColumns(marks).join(F.broadcast(marked), "mark_row")
    return found.where(F.col("marked").bitwiseAND(F.col("mark")) != 0).select(*rows.columns)


def needed(n: Column) -> Column:
    """Sketch entries that a set of ``n`` shingles shares with any set it links to."""
    whole = F.ceil(n * PERCENT / 100)
    return F.least(whole, F.greatest(F.lit(SKETCH) - F.floor(n / 3), F.lit(LEAST_SHARED)))


def meetings(sketches: DataFrame) -> DataFrame:
    """Where documents meet: rows (place, node, n_shingles), from sketches (node, n_shingles, sketch).

    Any two documents that can link share at least one place.  Entries found in
    the same smallest document make one place, so close copies meet only a few
    times.
    """
    entries = sketches.select("node", "n_shingles", F.explode("sketch").alias("entry"))
    shared = entries.groupBy("entry").agg(F.count("*").alias("docs"), F.min("node").alias("place")).where("docs > 1")
    shared = saved(shared, "shared")
    known = likely_among(entries, "entry", shared).join(shared, "entry").groupBy("node", "n_shingles")
    known = known.agg(F.sort_array(F.collect_list(F.struct("docs", "entry", "place"))).alias("known"))
    first = F.size("known") - needed(F.col("n_shingles")) + 1
    return (
        known.where(first > 0)
        .select("node", "n_shingles", F.explode(F.array_distinct(F.slice("known", 1, first.cast("int"))["place"])))
        .toDF("node", "n_shingles", "place")
    )


class PrefixTree:
    """Sets over ordered items as a tree in which sets with equal beginnings share a path."""

    def __init__(self, sets: list[np.ndarray]):
        """``sets``: hashes, each sorted and distinct."""
        items, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(items), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(items))  # common items first: long shared paths
        common = int((counts > 1).sum())  # an item of one set alone only adds to that set's size
        self.sizes = np.array([len(s) for s in sets])
        self.paths = [np.sort(p[p < common]) for p in np.split(rank[at], np.cumsum(self.sizes)[:-1])]
        self.marks = np.zeros(common + 1, bool)
        order = sorted(range(len(sets)), key=lambda i: self.paths[i].astype(">i4").tobytes())
        # Per node: items of its own, children, sets that end here, parent, smallest set, longest rest, sets left.
        self.nodes: list[list] = []
        self.end_of = [0] * len(sets)
        todo = [(order, 0, -1)]
        while todo:
            inside, depth, parent = todo.pop()
            low, high = self.paths[inside[0]], self.paths[inside[-1]]
            both = min(len(low), len(high))
            differ = np.flatnonzero(low[depth:both] != high[depth:both])
            stop = depth + int(differ[0]) if len(differ) else both
            me = len(self.nodes)
            ends = [i for i in inside if len(self.paths[i]) == stop]
            self.nodes.append(
                [low[depth:stop], [], ends, parent, min(self.sizes[i] for i in inside), max(len(self.paths[i]) for i in inside) - stop, len(inside)]
            )
            if parent >= 0:
                self.nodes[parent][1].append(me)
            for i in ends:
                self.end_of[i] = me
            rest = inside[len(ends) :]  # a set that ends here sorts before those that go on
            begin = 0
            for k in range(1, len(rest) + 1):
                if k == len(rest) or self.paths[rest[k]][stop] != self.paths[rest[begin]][stop]:
                    todo.append((rest[begin:k], stop, me))
                    begin = k

    def remove(self, i: int) -> None:
        """Take set ``i`` out of later searches."""
        node = self.end_of[i]
        self.nodes[node][2].remove(i)
        while node >= 0:
            self.nodes[node][6] -= 1
            node = self.nodes[node][3]

    def linked(self, i: int, percent: int) -> list[int]:
        """The sets left in the tree whose Jaccard similarity with set ``i`` is at least ``percent`` / 100."""
        path, size, found = self.paths[i], int(self.sizes[i]), []
        self.marks[path] = True
        todo = [(0, 0)]
        while todo:
            node, overlap = todo.pop()
            own, children, ends, _, smallest, rest, left = self.nodes[node]
            if not left:
                continue
            if len(own):
                overlap += int(np.count_nonzero(self.marks[own]))
                rest = min(rest, len(path) - int(np.searchsorted(path, own[-1], "right")))
            if (100 + percent) * (overlap + rest) < percent * (size + int(smallest)):
                continue
            found += [j for j in ends if (100 + percent) * overlap >= percent * (size + int(self.sizes[j]))]
            todo += [(child, overlap) for child in children]
        self.marks[path] = False
        return found


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set the index of the first set that it is connected to by links, itself included."""
    tree, first = PrefixTree(sets), [-1] * len(sets)
    for start in range(len(sets)):
        if first[start] >= 0:
            continue
        first[start] = start
        tree.remove(start)
        todo = [start]
        while todo:
            for j in tree.linked(todo.pop(), percent):
                first[j] = start
                tree.remove(j)
                todo.append(j)
    return first


def _block_links(group: pa.Table) -> pa.Table:
    nodes = group.column("node").to_pylist()
    sets = [shingle_set(text.as_py()) for text in group.column("text")]
    first = link_sets(sets)
    pairs = [(nodes[i], nodes[f]) for i, f in enumerate(first) if i != f]
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})


def _compare(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that connect the documents of each (place, block) of ``members``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").alias("text"))
    return (
        likely_among(texts, "node", members)
        .join(members.select("node", "place", "block"), "node")
        .groupBy("place", "block")
        .applyInArrow(_block_links, "a long, b long")
    )


def _spread(column: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(column), blocks).cast("long")


def _across_blocks(members: DataFrame, found: DataFrame) -> DataFrame:
    """Block pairs that bring together documents of one place that nothing connects yet.

    Documents outside the largest connected part of their place are few.  They
    are dealt into rows of a grid, all documents of the place into columns, and
    each cell is compared like a block.
    """
    split = members.where("blocks > 1").select("place", "node", "n_shingles").distinct()
    split = split.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = split.groupBy("place", "component").agg(F.sum("n_shingles").alias("size"))
    largest = parts.groupBy("place").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"), F.sum("size").alias("all"), F.max("size").alias("most")
    )
    left = split.join(largest.where("all > most"), "place")
    rows = F.ceil((F.col("all") - F.col("most")) * 2 / BLOCK_SHINGLES)
    columns = F.ceil(F.col("all") * 2 / BLOCK_SHINGLES)
    left = left.withColumns({"rows": rows, "columns": columns})
    cell = lambda r, c: (r * F.col("columns") + c).alias("block")
    as_row = left.where("component <> largest").withColumn("c", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
    as_column = left.withColumn("r", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
    return (
        as_row.select("place", "node", cell(_spread("node", F.col("rows")), F.col("c")))
        .union(as_column.select("place", "node", cell(F.col("r"), _spread("node", F.col("columns")))))
        .distinct()
    )


def ngram_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose five-word shingle sets overlap by 75 percent or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to.  Null, empty and blank texts have no shingles and link to nothing.
    Rows that share a doc_id count as one document.  A row without doc_id gets
    the component of the equal texts that have one, else null.  Extra columns are
    ignored; an empty table gives an empty result.
    """
    sets = saved(shingle_sketches(docs), "shingles")
    classes = sets.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    classes = saved(classes.where("node is not null"), "classes")
    sketches = sets.join(classes.select("set_key", F.col("node").alias("doc_id")), ["set_key", "doc_id"])
    sketches = sketches.select(F.col("doc_id").alias("node"), "n_shingles", "sketch")
    met = saved(meetings(sketches), "meetings")
    places = met.groupBy("place").agg(
        F.count("*").alias("docs"), F.min("node").alias("anchor"), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")
    )
    blocks = F.when(F.col("node") == F.col("anchor"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    blocks = blocks.otherwise(F.array(_spread("node", F.col("blocks"))))  # the anchor is compared in every block
    members = met.join(places.where("docs > 1"), "place").withColumn("block", F.explode(blocks))
    members = saved(members, "members")
    links = saved(_compare(members, docs), "links")
    found = components(links)
    if not members.where("blocks > 1").isEmpty():
        cells = saved(_across_blocks(members, found), "cells")
        if not cells.isEmpty():
            found = components(links.union(_compare(cells, docs)))
    labels = classes.join(found, "node", "left").where("copies > 1 or component is not null")
    labels = labels.select("set_key", F.coalesce("component", "node").alias("component_id"))
    return sets.join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` less all but the one with the smallest doc_id of each group.

    Rows without doc_id stay, as does every column.
    """
    extra = ngram_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti")


def run_ngram_groups(spark, sf_dir: str) -> DataFrame:
    """Group the documents table by shared five-word shingles."""
    return ngram_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
