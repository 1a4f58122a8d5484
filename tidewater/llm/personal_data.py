"""Personal data in whole texts, found by anchors and local parsers.

An Aho-Corasick automaton reads each text once and reports anchors: at-signs,
plus signs, neighbouring digits, address schemes and words that introduce an
identifier.  A small parser per kind expands from the anchor to the boundaries
and validates what it found.  Text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds with fixed patterns, in the order in which equal starts are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that need an address scheme or an identifying word before them.
CUED_KINDS = ("login", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
_ACCOUNT = re.compile(r"[\"']?\s{0,3}(?:[:=#]|is|no\.?)?\s{0,3}[\"']?([A-Za-z0-9_-]{8,})")
#: Words that introduce an account, key or document number.
CUES = ("account", "api_key", "iban", "passport", "password", "secret", "ssn", "token")


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    digits = "0123456789"
    found.add_word("@", ("email", 1))
    found.add_word("://", ("login", 3))
    for a in digits:
        found.add_word("+" + a, ("phone", 2))
        for b in digits:
            found.add_word(f"{a}.{b}", ("ip", 3))
            for between in ("", " ", "-"):
                found.add_word(a + between + b, ("card", 2 + len(between)))
    for cue in CUES:
        for word in (cue, cue.upper(), cue.capitalize()):
            found.add_word(word, ("account", len(word)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def _back(text: str, at: int, floor: int, allowed) -> int:
    """The first place from which on all characters up to ``at`` are allowed."""
    while at > floor and allowed(text[at - 1]):
        at -= 1
    return at


def _expand(kind: str, text: str, start: int, end: int, floor: int) -> tuple[int, int, bool] | None:
    """From an anchor to (start, end, valid) of what surrounds it, or None where nothing fits."""
    if kind == "email":
        first = _back(text, start, floor, _LOCAL.match)
        found = _DOMAIN.match(text, end) if first < start else None
        return found and (first, found.end(), True)
    if kind == "ip":
        found = _IP.match(text, _back(text, start, floor, "0123456789".__contains__))
        return found and (*found.span(), all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in found[0].split(".")))
    if kind == "card":
        found = _CARD.match(text, start)
        digits = re.sub("[ -]", "", found[0])
        return (*found.span(), 12 <= len(digits) <= 19 and _luhn(digits))
    if kind == "phone":
        found = _PHONE.match(text, start)
        return found and (*found.span(), 9 <= sum(c in "0123456789" for c in found[0]) <= 15)
    if kind == "login":
        found = _LOGIN.match(text, end)
        return found and (*found.span(), True)
    found = _ACCOUNT.match(text, end)
    return found and (*found.span(1), any(c in "0123456789" for c in found[1]))


def find_spans(text: str | None, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, ordered by start and kind; those of one kind don't overlap."""
    kinds = BASE_KINDS + CUED_KINDS
    resume, spans = dict.fromkeys(kinds, 0), []
    for last, (kind, length) in anchors.iter(text or ""):
        start = last + 1 - length
        if start < resume[kind]:
            continue
        if found := _expand(kind, text, start, last + 1, resume[kind]):
            resume[kind] = found[1]
            if found[2]:
                spans.append((kind, found[0], found[1]))
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` (kind, start, end) to every row of ``docs``; empty for null and empty texts."""

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        anchors = _anchors()
        for texts in batches:
            found = [find_spans(text, anchors) for text in texts]
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in found], dtype=object)

    return docs.withColumn("spans", spans(F.col("text").cast("string")))


def mask(text: str | None, anchors: ahocorasick.Automaton) -> str | None:
    """``text`` with each span, or run of overlapping spans, replaced by its kind in angle brackets."""
    parts, done = [], 0
    for kind, start, end in find_spans(text, anchors):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; ``n_chars``, where present, follows the new text."""

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        anchors = _anchors()
        for texts in batches:
            yield pd.Series([mask(text, anchors) for text in texts], dtype=object)

    done = docs.withColumn("text", masked(F.col("text").cast("string")))
    return done.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else done


def span_digests(found: DataFrame) -> DataFrame:
    """Counts per kind and one line per document that names all spans."""
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(named(of(*BASE_KINDS)), 256).alias("base_sha256"),
        named("spans").alias("spans"),
    )


def run_personal_data(spark, sf_dir: str) -> DataFrame:
    """Find personal data in every text of the documents table."""
    return span_digests(find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")))
