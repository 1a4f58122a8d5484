"""URL filtering by rules and, where none fits, by two character language models.

Addresses that a rule allows train one variable-order Markov model, those that a
rule blocks another.  An address that no rule fits is judged by the difference
of its log-likelihoods per character, against a threshold set on rule-judged
addresses that neither model has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, path, verdict): a rule fits its host and all subdomains; the longest wins.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Longest context of the models, in characters.
ORDER = 4
#: Counters per model; contexts and continuations are hashed into them.
COUNTERS = 1 << 18
#: Weight of the next shorter context.
SHORTER = 4.0

_START, _END = "\x02", "\x03"
_BINS = 100


def address(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of a URL; both empty without "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substr(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    low = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(low, F.lit("")), F.coalesce(path, F.lit(""))


def with_rules(pages: DataFrame, rules=RULES) -> DataFrame:
    """Add host, path, and rule and ruling (allow or block) of the longest rule that fits, else null."""
    url = pages.withColumn("url", F.col("url").cast("string"))
    host, path = address(F.col("url"))
    judged = url.withColumns({"host": host, "path": path})
    rule = ruling = F
    for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((F.col("host") == h) | F.col("host").endswith(f".{h}")) & F.col("path").startswith(p)
        rule, ruling = rule.when(fits, h + p), ruling.when(fits, verdict)
    return judged.withColumns({"rule": rule, "ruling": ruling})


def _contexts(urls: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Per character: which URL it is in, and by context length its context's and its own counter."""
    padded = [_START * ORDER + url + _END for url in urls]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(urls)), [len(p) for p in padded])
    real = codes != ord(_START)
    mixed = lambda h: ((h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(46)).astype(np.int64)
    before, own, total = [], [], np.zeros(len(codes), np.uint64)
    for size in range(ORDER + 1):
        if size:
            total = total + np.roll(codes, size) * np.uint64(0x9E3779B97F4A7C15 * (2 * size + 1) % 2**64)
        context = total + np.uint64((size + 1) * 0xD6E8FEB86659FD93 % 2**64)
        before.append(mixed(context)[real])
        own.append(mixed(context ^ (codes + np.uint64(1)) * np.uint64(0xA24BAED4963EE407))[real])
    return owner[real], before, own


def fit_models(judged: DataFrame) -> np.ndarray:
    """Counters of the two models (block, allow), from the urls of all rows with a ruling."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(2 * COUNTERS, np.int64)
        for batch in batches:
            allowed = np.array(batch.column("allowed").to_pylist(), bool)
            owner, before, own = _contexts(batch.column("url").to_pylist())
            for counters in before + own:
                found += np.bincount(counters + allowed[owner] * COUNTERS, minlength=2 * COUNTERS)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["counter", "n"])

    rows = judged.select("url", (F.col("ruling") == "allow").alias("allowed"))
    totals = np.zeros(2 * COUNTERS, np.float32)
    counts = rows.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    totals[counts["counter"].to_numpy(np.int64)] = counts["n"]  # at most one row per counter
    return totals.reshape(2, COUNTERS)


def likelihood_ratios(urls: list[str | None], models: np.ndarray) -> np.ndarray:
    """Log-likelihood under the allowed model less that under the blocked one, per character."""
    owner, before, own = _contexts([url or "" for url in urls])
    chance = np.full((2, len(owner)), 1 / 256)
    for context, character in zip(before, own):
        chance = (models[:, character] + SHORTER * chance) / (np.maximum(models[:, context], models[:, character]) + SHORTER)
    ratio = np.log(chance[1]) - np.log(chance[0])
    return np.bincount(owner, ratio, len(urls)) / np.bincount(owner, minlength=len(urls))


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Add host, path, rule, ratio and verdict (allow or block) to every row of ``pages``.

    Null URLs and those without "://" have no host and no path, and are judged by
    the models like any other.  Where rules give no examples of both kinds, all
    addresses without a rule are allowed.
    """
    judged = with_rules(pages, rules)
    known = judged.where("ruling is not null")
    unseen = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    models = fit_models(known.where(~unseen))
    shared = pages.sparkSession.sparkContext.broadcast(models)  # 2 * COUNTERS numbers

    @F.pandas_udf("double")
    def ratio(urls: pd.Series) -> pd.Series:
        return pd.Series(likelihood_ratios(urls.tolist(), shared.value) if len(urls) else [], dtype=float)

    threshold = -np.inf
    if models.any(axis=1).all():
        bins = known.where(unseen).groupBy(F.round(ratio("url") * _BINS).alias("bin")).pivot("ruling", ["block", "allow"]).count()
        bins = np.array([[float(x or 0) for x in row] for row in bins.orderBy("bin").collect()]).reshape(-1, 3)
        shares = bins[:, 1:] / np.maximum(bins[:, 1:].sum(axis=0), 1)
        # The cut below which most of the blocked and least of the allowed addresses lie.
        gain = np.cumsum(shares[:, 0] - shares[:, 1])
        threshold = (bins[gain.argmax(), 0] + 0.5) / _BINS if len(bins) and gain.max() > 0 else 0.0
    judged = judged.withColumn("ratio", ratio("url"))
    guess = F.when(F.col("ratio") >= float(threshold), "allow").otherwise("block")
    return judged.withColumn("verdict", F.coalesce("ruling", guess)).drop("ruling")


def run_url_filter(spark, sf_dir: str) -> DataFrame:
    """Judge every address of the pages table."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "ratio")
