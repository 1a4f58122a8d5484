"""Banding a numeric column into labelled ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first band whose upper edge the value is below.

    ``edges`` are exclusive upper bounds of all bands but the last, so
    ``bucket(km, [2, 8], ["short", "medium", "long"])`` gives short below 2,
    medium below 8 and long otherwise.  NULL in gives NULL out.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    col = F.col(c) if isinstance(c, str) else c
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(col < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
