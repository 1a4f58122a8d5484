"""Caching scopes and partition-count changes.  Neither changes any row."""

from __future__ import annotations

from contextlib import contextmanager
from collections.abc import Iterator, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` computed for several actions inside the block, then free it.

    Blocks spill to disk instead of being dropped, and a lost executor's
    blocks are recomputed from the lineage, so the cache is an optimisation,
    never the only copy.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def resize(df: DataFrame, n: int, shuffle: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Change to ``n`` partitions: a round-robin shuffle, one that keeps rows equal in ``by`` together, or merging without one."""
    return df.repartition(n, *by) if shuffle else df.coalesce(n)
