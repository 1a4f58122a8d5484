"""A quality classifier that learns from overlapping rules of thumb instead of labels.

Each rule votes good, bad or nothing.  Expectation-maximisation estimates from
the agreement of all documents' votes how reliable each rule is.  The resulting
probabilities train a linear scorer over hashed shapes of the text, which also
judges texts that no rule fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.linear import BUCKETS, drawn, counted, fit_ftrl, gram_buckets, softmax
from tidewater.llm.words import word_hashes

#: Documents that the scorer is fitted to, on average.
SAMPLE_DOCUMENTS = 3_000
#: A rule calls at most this share of the good documents bad; rules that can't promise that don't belong here.
MOST_FALSE_ALARMS = 0.002
#: Documents are kept from this probability of being good on.
KEEP_FROM = 0.5

_SCALE = 20.0
_SPACES = " \t\n\x0b\f\r"
#: Bytes by class: letters, capitals, digits and white space become one sign each, as do all non-ASCII bytes.
_SHAPE = np.array([97 if c >= 128 or chr(c).islower() else 65 if chr(c).isupper() else 48 if chr(c).isdigit() else 32 if chr(c) in _SPACES else c for c in range(256)], np.uint8)


def votes(text: Column) -> dict[str, Column]:
    """The rules: each gives 1 (good), -1 (bad) or 0 (no opinion)."""
    size = F.greatest(F.char_length(text), F.lit(1))
    words = F.split(F.trim(text), "[ \\t-\\r]+")
    share = lambda characters: (F.char_length(text) - F.char_length(F.translate(text, characters, ""))) / size
    vote = lambda good, bad: F.when(bad, -1).when(good, 1).otherwise(0)
    different = F.size(F.array_distinct(words)) / F.size(words)
    return {
        "symbols": vote(share("#*$%&|<>{}=~^") < 0.005, share("#*$%&|<>{}=~^") > 0.03),
        "capitals": vote(share("ABCDEFGHIJKLMNOPQRSTUVWXYZ") < 0.1, share("ABCDEFGHIJKLMNOPQRSTUVWXYZ") > 0.3),
        "stops": vote(share(".,;:?").between(0.005, 0.1), share(".,;:?") < 0.002),
        "shouts": vote(F.lit(False), share("!") > 0.02),
        "variety": vote(different > 0.4, (different < 0.15) & (F.size(words) < 2000)),
        "length": vote(F.size(words) >= 50, F.size(words) < 2),
        "word_size": vote((size / F.size(words)).between(4, 12), ~(size / F.size(words)).between(3, 20)),
    }


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability of being good for each distinct pattern of votes, by expectation-maximisation.

    Rules are assumed to err independently.  Each kind of bad text usually sets
    off one rule only, so agreement alone can't show that a rule is right: the
    search starts from every single alarm and keeps false alarms rare.
    """
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.95)
    seen = np.stack([patterns == v for v in (-1, 0, 1)])
    for _ in range(rounds):
        logs = []
        for chance, most in ((good, MOST_FALSE_ALARMS), (1 - good, 1.0)):
            weight = chance * counts
            vote = ((seen * weight[:, None]).sum(axis=1) + 0.5) / (weight.sum() + 1.5)
            vote[0] = np.minimum(vote[0], most)
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + (seen * np.log(vote)[:, None, :]).sum(axis=(0, 2)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return good


def shape_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of character classes, and how varied and how many the words are."""
    data = _SHAPE[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    data = data[np.flatnonzero(np.diff(data, prepend=0))]  # runs of one class count once
    at, share = counted(gram_buckets(data, 4))
    words = word_hashes(text)
    variety = 10 * len(np.unique(words)) // max(len(words), 1)
    extra = gram_buckets(np.array([1000 + variety, 2000 + len(words).bit_length()]), 1)
    return np.concatenate([at, extra]), np.concatenate([share, [0.1, 0.1]]) * _SCALE


def fit_scorer(docs: DataFrame) -> np.ndarray:
    """Weights of the scorer, from the votes on all of ``docs`` and the texts of a bounded sample.

    Without documents all weights are zero and every text scores one half.
    """
    rules = votes(F.coalesce(F.col("text").cast("string"), F.lit("")))
    voted = docs.select("doc_id", "text", *(v.alias(f"vote_{name}") for name, v in rules.items()))
    names = [f"vote_{name}" for name in rules]
    found = voted.groupBy(*names).count().orderBy(*names).collect()  # at most three to the number of rules
    if not found:
        return np.zeros((BUCKETS, 2))
    patterns = np.array([row[:-1] for row in found])
    counts = np.array([row[-1] for row in found], float)
    good = {tuple(p): g for p, g in zip(patterns.tolist(), reliabilities(patterns, counts))}
    part = SAMPLE_DOCUMENTS / counts.sum()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shape_features(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("votes"), pa.array([r[0] for r in rows], pa.list_(pa.int64())), pa.array([r[1] for r in rows], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["votes", "at", "x"])

    chosen = voted.where(drawn(part, "doc_id", "text"))
    chosen = chosen.select(F.array(*names).alias("votes"), F.col("text").cast("string").alias("text"))
    rows = sorted(chosen.mapInArrow(features, "votes array<int>, at array<long>, x array<double>").collect())
    chances = np.array([good[tuple(row["votes"])] for row in rows]).reshape(-1, 1)
    return fit_ftrl([(np.array(r["at"]), np.array(r["x"])) for r in rows], np.hstack([1 - chances, chances]), l1=0.0005)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``kept`` to every row of ``docs``; texts without words score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def judge(text: str | None) -> float:
        if not text or not text.strip(_SPACES):
            return 0.0
        at, x = shape_features(text)
        return float(softmax(x @ shared.value[at])[1])

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series([judge(text) for text in texts], dtype=float)

    return docs.withColumn("quality", quality(F.col("text").cast("string"))).withColumn("kept", F.col("quality") >= KEEP_FROM)


def run_quality_model(spark, sf_dir: str) -> DataFrame:
    """Fit the classifier to the documents table and score every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score(docs, fit_scorer(docs)).drop("text")
