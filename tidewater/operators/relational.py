"""Joins: lookups, forced strategies, anti joins, salting.

Spark broadcasts a side whose size it knows to be small and shuffles both
otherwise, so a plain :func:`lookup` gives no hint and starts no job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.workspace import checkpoint_root

# Largest dimension we ship whole to every task: stated rows, or bytes by the plan's statistics.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _as_list(k: str | Sequence[str]) -> list[str]:
    return [k] if isinstance(k, str) else list(k)


def is_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether Spark's statistics put ``df`` at no more than ``max_bytes``; starts no job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes


def _renamed(dim: DataFrame, rkeys: list[str]) -> tuple[DataFrame, list[str]]:
    """Give the dimension keys private names so joins never resolve ambiguously."""
    tmp = [f"_dk{i}" for i in range(len(rkeys))]
    return dim.withColumnsRenamed(dict(zip(rkeys, tmp))), tmp


def _condition(left: DataFrame, lkeys: list[str], rkeys: list[str], null_safe: bool = False) -> Column:
    cond = None
    for a, b in zip(lkeys, rkeys):
        c = left[a].eqNullSafe(F.col(b)) if null_safe else left[a] == F.col(b)
        cond = c if cond is None else cond & c
    return cond


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str | Sequence[str],
    dim_key: str | Sequence[str],
    how: str = "left",
    strategy: str = "auto",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    keep_dim_key: bool = False,
    null_safe: bool = False,
    bound: int | None = None,
) -> DataFrame:
    """Join attributes of ``dim`` onto ``fact`` by key.

    ``strategy``: ``auto`` leaves the choice to Spark; ``broadcast`` ships ``dim``
    whole when Spark's statistics prove it small and salts hot keys otherwise;
    ``salted`` always salts hot keys over a shuffle; ``merge`` forces a shuffled
    sort-merge join.  ``bound`` states a row bound that the caller has proven
    (one row per distance band, say); within ``max_broadcast_rows`` the side is
    broadcast.  The dimension key columns are dropped unless ``keep_dim_key``;
    right and full joins then give unmatched dimension rows their key in the
    fact's key column.  With ``null_safe`` a NULL key matches a NULL key.
    """
    lkeys, rkeys = _as_list(fact_key), _as_list(dim_key)
    if strategy not in ("auto", "broadcast", "merge", "salted"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy == "salted":
        if len(lkeys) != 1 or how not in ("left", "inner") or null_safe:
            raise ValueError("salting needs one key and an inner or left join")
        return salted_join(fact, dim, lkeys[0], rkeys[0], how=how, keep_dim_key=keep_dim_key)
    small = bound is not None and bound <= max_broadcast_rows and strategy != "merge"
    if strategy == "broadcast" and not small:
        small = is_small(dim)
        if not small and len(lkeys) == 1 and how in ("left", "inner") and not null_safe:
            return salted_join(fact, dim, lkeys[0], rkeys[0], how=how, keep_dim_key=keep_dim_key)
    right, tmp = _renamed(dim, rkeys)
    if small:
        right = F.broadcast(right)
    elif strategy == "merge":
        right = right.hint("merge")
    joined = fact.join(right, _condition(fact, lkeys, tmp, null_safe), how)
    if keep_dim_key:
        return joined.withColumnsRenamed(dict(zip(tmp, rkeys)))
    if how.replace("_", "") in ("right", "rightouter", "full", "outer", "fullouter"):
        joined = joined.withColumns({a: F.coalesce(F.col(a), F.col(b)) for a, b in zip(lkeys, tmp)})
    return joined.drop(*tmp)


def orphans(fact: DataFrame, dim: DataFrame, fact_key: str | Sequence[str], dim_key: str | Sequence[str]) -> DataFrame:
    """Fact rows whose key has no match in ``dim`` (a left anti join)."""
    lkeys, rkeys = _as_list(fact_key), _as_list(dim_key)
    right, tmp = _renamed(dim.select(*rkeys), rkeys)
    return fact.join(right, _condition(fact, lkeys, tmp), "left_anti")


def hot_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Key values holding at least ``min_share`` of the rows.

    At most ``1 / min_share`` values can qualify, so the list brought back to
    the Spark driver is bounded whatever the data size.
    """
    checkpoint_root(df.sparkSession)
    # One pass over the facts: the per-key counts are written once and both
    # the grand total and the hot keys are read from them.
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    grand = counts.agg(F.sum("n").alias("t")).first()["t"]
    if not grand:
        return []
    limit = int(1 / min_share) + 1
    rows = counts.where(F.col("n") >= F.lit(min_share * grand)).orderBy(F.desc("n")).limit(limit).collect()
    return [r[key] for r in rows]


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    buckets: int = 32,
    hot: Sequence | None = None,
    keep_dim_key: bool = False,
) -> DataFrame:
    """Shuffled equi-join that spreads hot keys over ``buckets`` tasks.

    Rows of a hot key get a salt in ``[0, buckets)`` from a hash of the row, the same if a task runs again; the matching
    dimension rows are copied once per salt value.  Other keys keep salt 0, so
    the dimension grows by at most ``len(hot) * (buckets - 1)`` rows.  The
    result equals the plain join.  Hot keys are found from the key counts
    (those with at least ``1 / buckets`` of the rows) unless given.
    """
    if hot is None:
        hot = hot_keys(fact, fact_key, 1.0 / buckets)
    hot = [h for h in hot if h is not None]
    is_hot_fact = F.col(fact_key).isin(hot) if hot else F.lit(False)
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot_fact, F.pmod(F.xxhash64(F.to_json(F.struct(*[F.col(f"`{c}`") for c in fact.columns]))), F.lit(buckets)).cast("int")).otherwise(F.lit(0))
    )
    is_hot_dim = F.col(dim_key).isin(hot) if hot else F.lit(False)
    salted_dim, tmp = _renamed(
        dim.withColumn(
            "_dsalt",
            F.explode(F.when(is_hot_dim, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
        ),
        [dim_key],
    )
    cond = (salted_fact[fact_key] == F.col(tmp[0])) & (salted_fact["_salt"] == F.col("_dsalt"))
    joined = salted_fact.join(salted_dim, cond, how).drop("_salt", "_dsalt")
    if keep_dim_key:
        return joined.withColumnRenamed(tmp[0], dim_key)
    return joined.drop(tmp[0])
