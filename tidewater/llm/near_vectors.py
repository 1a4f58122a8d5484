"""Near-duplicate embeddings found by refining a neighbour graph.

NN-descent rests on one idea: a neighbour of a neighbour is likely a neighbour.
Equal vectors are merged first.  A few random partitions give every vector its
first neighbours; rounds of comparing the neighbours of each vector with each
other improve them.  Vectors that links connect form a group, inside which all
pairs are compared.  Lists then start again with neighbours outside the own
group, until none of those is near: a tight group can't hide its surroundings.
An audit compares drawn vectors with all others.  It goes on, in the end through
all vectors, until enough groups were seen and hardly any had missed a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.storage import saved

#: Vectors link from this cosine on.
THRESHOLD = 0.93
#: Neighbours listed per vector while the graph is refined.
NEIGHBOURS = 8
#: Vectors that are compared with each other at once.
BLOCK = 256
#: Vectors that one task holds per side when a group is compared as a whole.
GROUP_BLOCK = 2_000
#: Rounds end when less than this share of the lists changes.
SETTLED = 0.02
MOST_ROUNDS = 4
#: Random partitions at first; doubled while the audit finds too many missed links.
PARTITIONS = 6
MOST_PARTITIONS = 48
#: Vectors that the audit compares with all others at once, on average.
DRAWN = 10_000
#: Groups with links that it must see, each counted once per draw, and the share without a missed link.
GROUPS_SEEN = 400
RECALL = 0.99

_EDGES = "a long, b long, cosine double"


def _units(vectors: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision; all vectors of a block have one length."""
    found = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _nearest(nodes: np.ndarray, groups: np.ndarray, units: np.ndarray) -> list[tuple[int, int, float]]:
    """For each vector its nearest ones of other groups among those given."""
    cosines = units @ units.T
    cosines[groups[:, None] == groups] = -2
    count = min(NEIGHBOURS, len(nodes) - 1)
    best = np.argpartition(-cosines, count - 1, axis=1)[:, :count] if count > 0 else np.zeros((len(nodes), 0), int)
    return [(nodes[i], nodes[j], float(cosines[i, j])) for i, row in enumerate(best) for j in row if groups[i] != groups[j]]


def _compare(groups: DataFrame) -> DataFrame:
    """Nearest neighbours inside each row's ``members`` (node, component, vector)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for members in batch.column("members"):
                fields = members.values
                edges += _nearest(fields.field("node").to_numpy(), fields.field("component").to_numpy(), _units(fields.field("vector")))
            columns = list(zip(*edges)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["a", "b", "cosine"])

    return groups.select("members").mapInArrow(run, _EDGES)


def _grouped(members: DataFrame, *keys: str) -> DataFrame:
    """Collect (node, component, vector) by ``keys``; groups beyond ``BLOCK`` are dealt into several."""
    sizes = members.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    dealt = members.join(sizes, list(keys)).withColumn("part", F.pmod(F.xxhash64("node", *keys), F.col("parts")))
    return dealt.groupBy(*keys, "part").agg(F.collect_list(F.struct("node", "component", "vector")).alias("members"))


def _best(edges: DataFrame) -> DataFrame:
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return edges.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= NEIGHBOURS).drop("place")


def _first_neighbours(vectors: DataFrame, total: int, partitions: int, turn: int) -> DataFrame:
    """Neighbours from random partitions: vectors on the same side of several random planes."""
    planes = max(0, int(np.ceil(np.log2(max(total, 1) / BLOCK))))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals: dict[int, np.ndarray] = {}  # by length of the vectors
        for batch in batches:
            codes = []
            for row in batch.column("vector").to_pylist():
                if len(row) not in normals:
                    normals[len(row)] = np.random.default_rng([len(row), turn]).standard_normal((partitions * planes, len(row)))
                bits = (normals[len(row)] @ np.array(row, float) > 0).reshape(partitions, planes)
                codes.append((bits @ (1 << np.arange(planes))).astype(np.int64).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int64()))], [*batch.schema.names, "codes"])

    rows = vectors.select("kind", "node", "component", "vector")
    rows = rows.mapInArrow(sides, "kind string, node long, component long, vector array<double>, codes array<long>")
    rows = rows.select("kind", "node", "component", "vector", F.posexplode("codes").alias("partition", "code"))
    return _best(_compare(_grouped(rows, "kind", "partition", "code")))


def _refined(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """One round: compare the neighbours of each vector, in both directions, with each other."""
    both = graph.select("a", "b").union(graph.select("b", "a")).distinct().union(vectors.select("node", "node"))
    near = both.toDF("centre", "node").join(vectors.select("node", "component", "vector"), "node")
    return _best(graph.union(_compare(_grouped(near, "centre"))))


def neighbour_graph(vectors: DataFrame, total: int, partitions: int, turn: int = 0) -> DataFrame:
    """The refined lists (a, b, cosine) of ``vectors`` (kind, node, component, vector).

    Neighbours are of one kind and of different components; every ``turn`` has random partitions of its own.
    """
    graph = saved(_first_neighbours(vectors, total, partitions, turn), "neighbours")
    for _ in range(MOST_ROUNDS):
        better = saved(_refined(graph, vectors), "neighbours")
        new = better.join(graph, ["a", "b"], "left_anti").count()
        graph = better
        if new <= SETTLED * NEIGHBOURS * total:
            break
    return graph


def _joined(vectors: DataFrame, links: DataFrame) -> DataFrame:
    """Unite the components of ``vectors`` that ``links`` (a, b) connect."""
    found = components(links.select("a", "b").union(vectors.where("node <> component").select("node", "component")))
    vectors = vectors.withColumnRenamed("component", "before").join(found, "node", "left")
    return saved(vectors.withColumn("component", F.coalesce("component", "before")).drop("before"), "vectors")


def _connected(vectors: DataFrame, total: int, partitions: int) -> DataFrame:
    """Unite components until no vector lists a near one of another component."""
    turn = 0
    while True:
        links = neighbour_graph(vectors, total, partitions, partitions + turn).where(F.col("cosine") >= THRESHOLD)
        if links.isEmpty():
            return vectors
        vectors, turn = _joined(vectors, links), turn + 1


def _group_links(vectors: DataFrame) -> DataFrame:
    """Links per vector inside its group: (node, links), every copy counted.

    Large groups are compared in a grid of blocks, so no task holds more than two.
    """
    sizes = vectors.groupBy("component").agg(F.count("*").alias("size")).where("size > 1")
    sizes = sizes.select("component", F.ceil(F.col("size") / GROUP_BLOCK).alias("blocks"))
    members = vectors.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["component", "node", "vector", "copies"]
    rows = members.select(*columns, F.col("own").alias("row"), every.alias("column"), F.lit(True).alias("counts"))
    others = members.select(*columns, every.alias("row"), F.col("own").alias("column"), F.lit(False).alias("counts"))

    def count(cell: pa.Table) -> pa.Table:
        counts = np.array(cell.column("counts").to_pylist(), bool)
        units, copies = _units(cell.column("vector").combine_chunks()), cell.column("copies").to_numpy()
        links = (units[counts] @ units[~counts].T >= THRESHOLD) @ copies[~counts]
        return pa.table({"node": pa.array(cell.column("node").to_numpy()[counts], pa.int64()), "links": pa.array(links, pa.int64())})

    cells = rows.union(others).groupBy("component", "row", "column").applyInArrow(count, "node long, links long")
    return cells.groupBy("node").agg(F.sum("links").alias("links"))


def _drawn_links(vectors: DataFrame, drawn: DataFrame) -> DataFrame:
    """Components (a, b) with a link from a vector of ``drawn`` to another one of ``vectors``; a and b can be the same."""
    asked = drawn.select("kind", "node", "component", "vector").toArrow().combine_chunks()  # about DRAWN vectors
    kinds = np.array(asked.column("kind").to_pylist(), object)
    parts = {k: asked.filter(pa.array(kinds == k)) for k in set(kinds)}
    units = {k: (p["node"].to_numpy(), p["component"].to_numpy(), _units(p["vector"].combine_chunks())) for k, p in parts.items()}
    shared = vectors.sparkSession.sparkContext.broadcast(units)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1_000) for i in range(0, len(batch), 1_000)):
                kind = np.array(part.column("kind").to_pylist(), object)
                for k in set(kind) & set(shared.value):
                    nodes, groups, asked = shared.value[k]
                    rows = part.filter(pa.array(kind == k))
                    near = asked @ _units(rows.column("vector")).T >= THRESHOLD
                    a, b = np.nonzero(near & (nodes[:, None] != rows.column("node").to_numpy()))
                    pairs = np.unique(np.stack([groups[a], rows.column("component").to_numpy()[b]]), axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[0], pa.int64()), pa.array(pairs[1], pa.int64())], ["a", "b"])

    return vectors.select("kind", "node", "component", "vector").mapInArrow(compare, "a long, b long").distinct()


def _audited(vectors: DataFrame, total: int) -> DataFrame:
    """Unite all components that links connect, as far as the audit can tell.

    Vectors are drawn without repeats, so an audit that never sees enough groups
    ends as an exact search.
    """
    partitions, seen, missed = PARTITIONS, 0, 0
    vectors = _connected(vectors, total, partitions)
    draws = -(-total // DRAWN)
    for draw in range(draws):
        links = saved(_drawn_links(vectors, vectors.where(F.pmod(F.xxhash64("node", F.lit(3)), F.lit(draws)) == draw)), "audit")
        groups, wrong = links.agg(F.countDistinct("a"), F.countDistinct(F.when(F.col("a") != F.col("b"), F.col("a")))).first()
        seen, missed = seen + groups, missed + wrong
        if wrong:
            vectors = _joined(vectors, links)
        if missed <= (1 - RECALL) * seen:
            if seen >= GROUPS_SEEN:
                break
        elif partitions < MOST_PARTITIONS and draw < draws - 1:
            partitions, seen, missed = 2 * partitions, 0, 0
            vectors = _connected(vectors, total, partitions)
    return vectors


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """Link vectors of one label whose cosine is at least 0.93.

    ``embeddings``: vec_id, embedding, label.  Returns vec_id, n_links,
    component_id (the smallest vec_id reachable by links) and kept (vec_id is
    that one).  Vectors without a label, null, all zero or with null or
    non-finite components link to nothing, and vectors of different lengths
    aren't compared.  Equal rows link to each other.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), vector.alias("vector"))
    kind = F.when(usable(F.col("vector")) & F.col("vec_id").isNotNull(), F.concat_ws("/", F.size("vector"), "label"))
    rows = rows.withColumn("kind", F.when(F.col("label").isNotNull(), kind))
    same = rows.where("kind is not null").groupBy("kind", "vector")
    vectors = saved(same.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn("component", F.col("node")), "vectors")
    vectors = _audited(vectors, vectors.count())
    known = vectors.join(_group_links(vectors), "node", "left").select(
        "kind", "vector", "component", (F.coalesce("links", "copies") - 1).alias("links")
    )
    known = known.where("links > 0")
    joined = rows.join(known, ["kind", "vector"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def run_near_vectors(spark, sf_dir: str) -> DataFrame:
    """Find near duplicates among the embeddings table."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
