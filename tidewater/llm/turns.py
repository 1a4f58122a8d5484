"""Repair of conversations whose turns were emptied, repeated, cut short or given the wrong role.

A repaired conversation alternates between user and assistant, after at most
one system turn.  Each turn is kept, given another role or deleted.  The choice
is a shortest path: the weight of an edit is one integer whose high digits hold
its cost and whose low digits hold its letter at the turn's place, so the
smallest sum is the cheapest repair and, among these, the first in ASCII order.

A new turn costs more than deleting two.  Instead of adding one, it is always
cheaper to delete the turn beside it, and a system turn left alone by that, so
the graph needs no edge for it.

Turns are read in order by many tasks.  A conversation that spans several tasks,
or is very long, is weighed piece by piece for every role it may go on from,
and the pieces' weights are put together.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import saved

DELETE, REROLE, TRUNCATED = 2, 1, 5
#: Turns and characters after which a conversation goes on in another piece.
PIECE_TURNS, PIECE_TEXT = 5000, 1 << 23
SPACE = " \t\n\x0b\x0c\r"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

# What a conversation ends with so far; it may end after nothing or an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ENDS = (_START, _ASSISTANT)
_BEFORE = {_SYSTEM: (_START,), _USER: (_START, _SYSTEM, _ASSISTANT), _ASSISTANT: (_USER,)}
_INITIAL = {_SYSTEM: "s", _USER: "u", _ASSISTANT: "a"}
_ROLES = ("user", "assistant")
_NEVER = 1 << 62


def _weigh(initials: list[str], faults: list[str], start: int) -> list[int]:
    """The least weight per state after these turns, coming from ``start``."""
    size = len(faults)
    edge = lambda cost, letter, place: (cost << 8 * size) + (ord(letter) << 8 * (size - 1 - place))
    best = [0 if state == start else edge(_NEVER, "\0", 0) for state in range(4)]
    for place, (initial, fault) in enumerate(zip(initials, faults)):
        delete = edge(DELETE, "D", place)
        now = [weight + delete for weight in best]
        if fault in ("", "T"):
            extra = TRUNCATED if fault else 0
            for state, before in _BEFORE.items():
                if initial == _INITIAL[state]:
                    change = edge(extra, "K", place)
                elif state != _SYSTEM:
                    change = edge(extra + REROLE, "R", place)
                else:
                    continue
                now[state] = min(now[state], min(best[b] for b in before) + change)
        best = now
    return best


def _split(weight: int, size: int) -> tuple[int, bytes]:
    """Cost and letters of a weight over ``size`` turns."""
    return weight >> 8 * size, (weight & (1 << 8 * size) - 1).to_bytes(size, "big")


def _chain(left: tuple[int, list[list[int]]], right: tuple[int, list[list[int]]]) -> tuple[int, list[list[int]]]:
    """Turns and weights (from state, to state) of two pieces that follow each other."""
    (a, first), (b, then) = left, right
    low = (1 << 8 * b) - 1
    moved = [[((w >> 8 * b) << 8 * (a + b)) + (w & low) for w in row] for row in then]
    return a + b, [[min((row[via] << 8 * b) + moved[via][to] for via in range(4)) for to in range(4)] for row in first]


class _Digest:
    """SHA-256 of the repaired turns as ``role:text`` lines, fed piece by piece."""

    def __init__(self):
        self.sha, self.lines, self.next = hashlib.sha256(), 0, 0

    def add(self, letters: bytes, roles: list[str], texts: list[str]) -> None:
        for letter, role, text in zip(letters.decode(), roles, texts):
            if letter == "D":
                continue
            line = f"{role if letter == 'K' else _ROLES[self.next]}:{text}"
            self.next = self.next if role[:1] == "s" and letter == "K" else 1 - self.next
            self.sha.update((("\n" if self.lines else "") + line).encode())
            self.lines += 1


def _measure(turns: list[int | None], initials: list[str], faults: list[str]) -> dict:
    """What the turns of a piece count by themselves, and its ends, which the next piece needs."""
    given = [t for t in turns if t is not None]
    return {
        "first_turn": given[0] if given else None,
        "last_turn": given[-1] if given else None,
        "distinct": len(set(given)),
        "blank": faults.count("B"),
        "duplicate": faults.count("L"),
        "truncated": faults.count("T"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "first_role": initials[0],
        "last_role": initials[-1],
    }


def _add(left: dict, right: dict) -> dict:
    """The measures of two pieces that follow each other."""
    total = {name: left[name] + right[name] for name in ("distinct", "blank", "duplicate", "truncated", "illegal")}
    total["distinct"] -= left["last_turn"] is not None and left["last_turn"] == right["first_turn"]
    total["illegal"] += left["last_role"] + right["first_role"] not in ("su", "ua", "au")
    total["first_turn"] = right["first_turn"] if left["first_turn"] is None else left["first_turn"]
    total["last_turn"] = left["last_turn"] if right["last_turn"] is None else right["last_turn"]
    return total | {"first_role": left["first_role"], "last_role": right["last_role"]}


def _counts(measures: dict, cost: int) -> dict:
    gaps = 0 if measures["first_turn"] is None else measures["last_turn"] - measures["first_turn"] + 1 - measures["distinct"]
    return {"gaps": gaps, "cost": cost} | {name: measures[name] for name in ("blank", "duplicate", "truncated", "illegal")}


def _with_faults(turns: DataFrame) -> DataFrame:
    """The turns with their first fault: B blank, L seen earlier, T truncated, else empty.

    Repeats beside each other are left to the next step.  Of rows with one turn,
    the one with the smaller role and text comes first.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role").alias("role"), text("text").alias("text"))
    rows = rows.withColumns({"key": F.sha2("text", 256), "at": F.struct(F.col("turn").isNotNull(), "turn")})
    first = rows.groupBy("conv_id", "role", "key").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    first = first.where("last > first").select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("key").alias("k"), "first")
    joined = rows.join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("key") == F.col("k")), "left")
    body = F.rtrim("text", F.lit(SPACE))
    fault = F.when(body == "", "B").when(F.col("at") > F.col("first"), "L").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "T").otherwise("")
    return joined.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def _rows(rows: list[dict], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(types.items())))


_RESULT = {name: pa.int64() for name in COUNTS} | {"audit": pa.string(), "repaired_sha256": pa.string()}
_RESULT_COLUMNS = ", ".join(f"{name} long" for name in COUNTS) + ", audit string, repaired_sha256 string"


def _read_pieces(ordered: DataFrame, kind: str) -> DataFrame:
    """Read turns in order and repair each conversation that lies whole in its task.

    A task's first and last conversation may go on in another task.  These, and
    long ones, come out as pieces: their measures and weights, and their turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, types = TaskContext.get().partitionId(), 0, None
        rows, held, conv_id, previous = [], 0, None, None
        alone = False  # whether the conversation is known to begin with these rows

        def close(complete: bool) -> dict:
            turns, roles, texts, faults = map(list, zip(*rows))
            initials = [role[:1] for role in roles]
            measures = _measure(turns, initials, faults)
            if complete:
                cost, letters = _split(min(_weigh(initials, faults, _START)[end] for end in _ENDS), len(rows))
                digest = _Digest()
                digest.add(letters, roles, texts)
                return {"conv_id": conv_id, "audit": letters.decode(), "repaired_sha256": digest.sha.hexdigest()} | _counts(measures, cost)
            weights = len(rows), [_weigh(initials, faults, start) for start in range(4)]
            return {"conv_id": conv_id, "place": task << 40 | number, "piece": pickle.dumps((measures, weights)), "lines": pickle.dumps((roles, texts))}

        for batch in batches:
            types = {"conv_id": batch.schema.field("conv_id").type} | _RESULT | {"place": pa.int64(), "piece": pa.binary(), "lines": pa.binary()}
            done = []
            for conv, *row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
                other = conv != conv_id
                if rows and (other or len(rows) >= PIECE_TURNS or held >= PIECE_TEXT):
                    done.append(close(alone and other))
                    rows, held, number, alone = [], 0, number + 1, other
                if not other and row[:3] == previous and row[3] != "B":
                    row[3] = "L"  # the same turn once more
                conv_id, previous = conv, row[:3]
                rows.append(row)
                held += len(row[2])
            yield _rows(done, types)
        if rows:
            yield _rows([close(False)], types)

    return ordered.mapInArrow(run, f"conv_id {kind}, {_RESULT_COLUMNS}, place long, piece binary, lines binary")


def _join_pieces(pieces: DataFrame, kind: str) -> DataFrame:
    """Repair the conversations that came in pieces.

    Only measures and weights, about sixteen letters a turn, of one conversation
    come together.  Its texts pass in order, a piece at a time, for the digest.
    """

    def choose(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["place"])
        parts = [pickle.loads(row["piece"]) for row in rows]
        measures, chains = parts[0][0], [weights for _, weights in parts]
        for other, _ in parts[1:]:
            measures = _add(measures, other)
        while len(chains) > 1:
            chains = [_chain(*chains[i : i + 2]) if i + 1 < len(chains) else chains[i] for i in range(0, len(chains), 2)]
        size, weights = chains[0]
        cost, letters = _split(min(weights[_START][end] for end in _ENDS), size)
        counts, out, start = _counts(measures, cost), [], 0
        for row, (_, (n, _)) in zip(rows, parts):
            out.append({"place": row["place"], "letters": letters[start : start + n]} | counts)
            start += n
        types = {"place": pa.int64(), "letters": pa.binary()} | {name: pa.int64() for name in COUNTS}
        return pa.Table.from_batches([_rows(out, types)])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = row = None

        def close() -> pa.RecordBatch:
            result = {name: row[name] for name in ["conv_id", *COUNTS]}
            return _rows([result | {"audit": b"".join(letters).decode(), "repaired_sha256": sha.sha.hexdigest()}], types)

        for batch in batches:
            types = {"conv_id": batch.schema.field("conv_id").type} | _RESULT
            for at in range(batch.num_rows):
                following = batch.slice(at, 1).to_pylist()[0]
                if row is None or following["conv_id"] != row["conv_id"]:
                    if row is not None:
                        yield close()
                    sha, letters = _Digest(), []
                row = following
                sha.add(row["letters"], *pickle.loads(row.pop("lines")))
                letters.append(row["letters"])
        if row is not None:
            yield close()

    chosen = pieces.select("conv_id", "place", "piece").groupBy("conv_id").applyInArrow(
        choose, "place long, letters binary, " + ", ".join(f"{name} long" for name in COUNTS)
    )
    joined = pieces.select("conv_id", "place", "lines").join(chosen, "place")
    return joined.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, f"conv_id {kind}, {_RESULT_COLUMNS}")


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    Returns per conversation its faults (gaps between turn numbers, blank,
    duplicate and truncated turns, illegal neighbours), the cost of the repair,
    its edits as letters (K keep, R give another role, D delete) in ``audit``
    and the SHA-256 of the repaired ``role:text`` lines.  Null roles and texts
    are read as one space, null turns come first.  Conversations that only
    ``conversations`` (conv_id) lists have no turns and an empty repair.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = _with_faults(turns)
    order = ["conv_id", "turn", "role"]
    ordered = rows.repartitionByRange(*order, F.left("text", F.lit(64))).sortWithinPartitions(*order, "text")
    pieces = saved(_read_pieces(ordered, kind), "turn-pieces")
    columns = ["conv_id", *_RESULT]
    found = pieces.where("place is null").select(*columns).union(_join_pieces(pieces.where("place is not null"), kind))
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("c")).distinct()
    known = ids.join(found, F.col("c").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("c", "conv_id")
    return known.fillna(0, COUNTS).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
