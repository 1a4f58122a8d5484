"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy."""

from __future__ import annotations

import re

import numpy as np

#: Words are runs of anything but these six white-space characters.
SPACE = b" \t\n\x0b\x0c\r"

_IS_SPACE = np.isin(np.arange(256), list(SPACE))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_NEXT_SPACE = re.compile(b"[" + SPACE + b"]")
_PIECE = 1 << 20

_random = np.random.default_rng(20_240_229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _random.integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def _place_values(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd step modulo 2**64, and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        factors = np.empty((2, size), np.uint64)
        factors[0], factors[1] = _STEP, pow(_STEP, -1, 2**64)
        factors[:, 0] = 1
        _powers = tuple(np.multiply.accumulate(factors, axis=1))
    return _powers


def _piece_words(piece: bytes) -> np.ndarray:
    data = np.frombuffer(piece, np.uint8)
    edges = np.flatnonzero(np.diff(~_IS_SPACE[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _place_values(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of ``text`` in order, with A-Z read as a-z."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER)
    pieces, start = [], 0
    while start < len(data):  # long texts in pieces that end between words
        found = _NEXT_SPACE.search(data, start + _PIECE)
        end = found.start() if found else len(data)
        pieces.append(_piece_words(data[start:end]))
        start = end
    return np.concatenate(pieces) if pieces else np.zeros(0, np.uint64)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The distinct ``size``-word shingles of a text as sorted signed 64-bit hashes.

    A text with fewer words is one shingle of all its words; one without words
    has none.
    """
    words = word_hashes(text)
    if not len(words):
        return np.zeros(0, np.int64)
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for place in range(width):
        total += words[place : place + len(total)] * _PLACES[place]
    return np.unique(_mix(total).view(np.int64))
