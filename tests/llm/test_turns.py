"""Conversation repair against all possible edits, on turns made up for the tests."""

import hashlib
import random
import re

import pytest

from tidewater.llm import turns

TURNS = "conv_id long, turn long, role string, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]")


def cheapest(rows):
    """The least (cost, edits) and its lines over every way to keep, re-role, delete and insert."""
    best = {("", 0): (0, "", [])}  # by role initials so far, cut to what the pattern needs, and inserted turns

    def put(table, key, value):
        if key not in table or value < table[key]:
            table[key] = value

    def follow(state, initial):
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        return initial if initial and initial in allowed else None

    def inserted(table):
        for n in range(3):
            for (state, inserts), (cost, letters, lines) in list(table.items()):
                for role in ("user", "assistant"):
                    if inserts == n and (after := follow(state, role[0])) is not None:
                        put(table, (after, n + 1), (cost + 5, letters + "I", [*lines, f"{role}:"]))
        return table

    best = inserted(best)
    for role, text, fault in rows:
        now = {}
        for (state, inserts), (cost, letters, lines) in best.items():
            put(now, (state, inserts), (cost + 2, letters + "D", lines))
            if fault not in ("B", "L"):
                extra = 5 if fault else 0
                if (after := follow(state, role[:1])) is not None:
                    put(now, (after, inserts), (cost + extra, letters + "K", [*lines, f"{role}:{text}"]))
                for other in ("user", "assistant"):
                    if (after := follow(state, other[0])) is not None:
                        put(now, (after, inserts), (cost + extra + 1, letters + "R", [*lines, f"{other}:{text}"]))
        best = inserted(now)
    return min(value for (state, _), value in best.items() if state in ("", "a"))


def expected(rows):
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, judged = set(), []
    for _, role, text in rows:
        last = WORD.findall(text)[-1:]
        judged.append((role, text, "B" if not last else "L" if (role, text) in seen else "" if last[0] in ".!?" else "T"))
        seen.add((role, text))
    given = [t for t, _, _ in rows if t is not None]
    count = lambda fault: sum(f == fault for _, _, f in judged)
    cost, audit, lines = cheapest(judged)
    return {
        "gaps": max(given) - min(given) + 1 - len(set(given)) if given else 0,
        "blank": count("B"), "duplicate": count("L"), "truncated": count("T"),
        "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def made_up(seed, conversations=400):
    pick = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for _ in range(pick.randrange(1, 12)):
            role = pick.choices(["user", "assistant", "system", "tool", "", None], [9, 9, 2, 1, 0.3, 0.3])[0]
            text = pick.choice(["Yes.", "No!", "Why? ", "cut", "", " \n", None, "é.", "So.", "Well?", "Good.\t", "Fine.", "a b."])
            rows.append((conv if conv else None, pick.choice([None, *range(9)]), role, text))
    return rows


@pytest.mark.parametrize("piece", [5000, 3, 1])
def test_repair_is_the_cheapest_of_all(spark, monkeypatch, piece):
    """Also where nearly every conversation is cut into pieces."""
    monkeypatch.setattr(turns, "PIECE_TURNS", piece)
    rows = made_up(piece)
    found = turns.repair(spark.createDataFrame(rows, TURNS).repartition(3)).collect()
    conversations = {}
    for conv, *row in rows:
        conversations.setdefault(conv, []).append(row)
    assert {r.conv_id: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in found} == {c: expected(r) for c, r in conversations.items()}
    assert len(found) == len(conversations)


def test_one_long_conversation_beside_empty_ones(spark, monkeypatch):
    monkeypatch.setattr(turns, "PIECE_TURNS", 50)
    pick = random.Random(4)
    rows = [(9, i, pick.choice(["user", "assistant"]), pick.choice([f"Text {i}.", f"cut {i}", "Yes."])) for i in range(1500)]
    frame = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r.asDict() for r in turns.repair(frame, spark.createDataFrame([(9,), (8,), (8,)], "conv_id long")).collect()}
    assert found[9] == {"conv_id": 9} | expected([r[1:] for r in rows])
    assert found[8] == {"conv_id": 8, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()} | dict.fromkeys(turns.COUNTS, 0)
    assert turns.repair(frame.limit(0)).count() == 0
