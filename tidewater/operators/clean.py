"""Row filters, missing values, de-duplication, sampling and cleaning funnels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numeric import half_up


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, rename and drop columns (in that order)."""
    out = df.select(*keep) if keep else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out.drop(*drop) if drop else out


def derive(df: DataFrame, **exprs: Column | str) -> DataFrame:
    """Add or replace columns from Column expressions or SQL expression text."""
    return df.withColumns({name: F.expr(e) if isinstance(e, str) else e for name, e in exprs.items()})


def coerce(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast raw text columns to types; values that do not convert become NULL.

    Dates and timestamps may be given as ``date:<pattern>`` or
    ``timestamp_ntz:<pattern>``.
    """
    cols = {}
    for name, t in types.items():
        c = F.col(name)
        if t.startswith("date:"):
            cols[name] = F.try_to_date(c, t[5:])
        elif t.startswith("timestamp_ntz:"):
            cols[name] = F.try_to_timestamp(c, F.lit(t[14:])).cast("timestamp_ntz")
        else:
            cols[name] = c.try_cast(t)
    return df.withColumns(cols)


def all_of(*predicates: Column) -> Column:
    """AND of predicates; a NULL outcome counts as false when used in ``where``."""
    return reduce(lambda a, b: a & b, predicates)


def keep(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows for which every predicate is true (NULL drops the row)."""
    return df.where(all_of(*predicates)) if predicates else df


def keep_period(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Rows with ``start <= col < end``; the bounds are zone-less timestamp strings."""
    c = F.col(col)
    return df.where((c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz")))


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each listed column with its constant, cast to the column type.

    Non-null values, including empty or blank text, are left unchanged; other
    columns keep their NULLs.
    """
    types = dict(df.dtypes)
    missing = [c for c in values if c not in types]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()}
    )


def dedup(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows.

    Implemented as a hash aggregate on all columns, so copies are merged in each
    task before the shuffle and a heavily repeated row costs no more than one.
    """
    return df.dropDuplicates()


@dataclass(frozen=True)
class Order:
    """One sort key for choosing a survivor: column, direction and null placement.

    ``descending`` applies to numeric columns.
    """

    col: str
    descending: bool = False
    nulls_last: bool = True


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Order],
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep one row per key: the first in ``order_by`` (remaining ties: any one).

    Expressed as a ``min`` over a struct of sort keys and the row, so it runs as
    a partial (map-side) aggregate: a key holding a third of all rows is
    reduced inside every task before anything is shuffled.  ``extra`` adds
    per-key aggregates (such as a row count) computed in the same pass.
    """
    sort_fields = []
    for i, o in enumerate(order_by):
        c = F.col(o.col)
        sort_fields.append(c.isNull().alias(f"_n{i}") if o.nulls_last else c.isNotNull().alias(f"_n{i}"))
        sort_fields.append((-c if o.descending else c).alias(f"_v{i}"))
    payload_cols = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*sort_fields, F.struct(*payload_cols).alias("_row"))).alias("_best")
    extra = dict(extra or {})
    out = df.groupBy(*keys).agg(best, *[v.alias(k) for k, v in extra.items()])
    return out.select(*keys, "_best._row.*", *extra.keys()).select(*df.columns, *extra.keys())


def sample(df: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample without replacement (same data layout, same rows)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


@dataclass(frozen=True)
class Step:
    """A cleaning step: a row predicate, or ``distinct`` to drop exact repeats."""

    name: str
    predicate: Column | None = None
    distinct: bool = False


def funnel(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Rows kept after each cleaning step and the percent dropped by it.

    The first step is normally ``Step("raw")`` (no predicate).  All steps are
    counted in one pass: rows are grouped by their full value with a
    multiplicity, which makes a ``distinct`` step a count of groups and every
    predicate a conditional sum.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    passed = F.lit(True)
    seen_distinct = False
    sums = []
    for i, step in enumerate(steps):
        if step.predicate is not None:
            passed = passed & F.coalesce(step.predicate, F.lit(False))
        seen_distinct = seen_distinct or step.distinct
        weight = F.lit(1) if seen_distinct else F.col("_n")
        sums.append(F.sum(F.when(passed, weight).otherwise(0)).cast("long").alias(f"r{i}"))
    totals = counted.agg(*sums)
    rows = []
    for i, step in enumerate(steps):
        prev = F.col(f"r{i - 1}") if i else None
        pct = (
            F.lit(None).cast("double")
            if prev is None
            else F.when(prev != 0, half_up((prev - F.col(f"r{i}")) * F.lit(100.0) / prev, 2))
        )
        rows.append(F.struct(F.lit(i + 1).alias("step_no"), F.lit(step.name).alias("step"), F.col(f"r{i}").alias("rows"), pct.alias("dropped_pct")))
    return totals.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
