"""Hashed character n-grams and a sparse linear model over them, in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Buckets that n-grams are hashed into.
BUCKETS = 1 << 16
_ODD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def gram_buckets(codes: np.ndarray, longest: int) -> np.ndarray:
    """A bucket for every n-gram of one to ``longest`` (at most four) character codes."""
    codes, found = codes.astype(np.uint32), []
    total = np.zeros(len(codes), np.uint32)
    for size in range(1, min(longest, len(codes)) + 1):
        total = total[: len(codes) - size + 1] + codes[size - 1 :] * _ODD[size - 1]
        mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        found.append((mixed >> np.uint32(16)).astype(np.int32))
    return np.concatenate(found) if found else np.zeros(0, np.int32)


def counted(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets and the share that each has of all."""
    counts = np.bincount(buckets, minlength=1)
    found = np.flatnonzero(counts)
    return found, counts[found] / max(len(buckets), 1)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    passes: int = 3,
    rate: float = 0.5,
    l1: float = 0.002,
    l2: float = 0.01,
) -> np.ndarray:
    """Multinomial logistic weights by bucket and class, by follow-the-regularised-leader.

    ``rows``: buckets and values of each example; ``targets``: its probability per
    class.  The elastic net (``l1``, ``l2``) keeps rare buckets at zero.
    """
    pull, spent = (np.zeros((BUCKETS, targets.shape[1])) for _ in range(2))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0.0)

    order = np.random.default_rng(5)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            z, n = pull[at], spent[at]
            w = weights(z, n)
            slope = x[:, None] * (softmax(x @ w) - targets[i])
            more = n + slope**2
            pull[at] = z + slope - (np.sqrt(more) - np.sqrt(n)) / rate * w
            spent[at] = more
    return weights(pull, spent)


def drawn(part: Column | float, *columns: str) -> Column:
    """Whether a row belongs to a sample of about ``part`` (0 to 1) of all rows, by a hash of ``columns``.

    The hash is compared over its whole range, so even one row in a trillion can be asked for.
    """
    part = part if isinstance(part, Column) else F.lit(float(part))
    return (part >= 1) | (F.xxhash64(*columns) < part * 2.0**64 - 2.0**63)
