"""Nested records: one row per element of an array of structs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_records(df: DataFrame, array_path: str, keep: Sequence[str] = (), outer: bool = False) -> DataFrame:
    """One row per element of the array at ``array_path`` (dots for nesting),
    with the element's fields as columns next to the ``keep`` columns.

    ``outer`` keeps documents whose array is empty or missing, with NULL fields.
    """
    explode = F.explode_outer if outer else F.explode
    return df.select(*keep, explode(F.col(array_path)).alias("_r")).select(*keep, "_r.*")
