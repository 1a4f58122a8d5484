"""Grouped and global aggregates, quantiles, profiles, cross tables and skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from tidewater.functions.numeric import half_up
from tidewater.workspace import checkpoint_root


def count_by(df: DataFrame, keys: Sequence[str], skip_null: bool = False, name: str = "count") -> DataFrame:
    """Rows per key; NULL is its own group unless ``skip_null``."""
    if skip_null:
        df = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def lower_median(col: str) -> Column:
    """Aggregate: the smallest value with at least half the rows at or below it.

    Exact, but Spark merges every task's value counts for a group in one task;
    prefer :func:`exact_quantiles` when a group can be large.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


def exact_quantiles(df: DataFrame, keys: Sequence[str], col: str, ps: Mapping[str, float], method: str = "linear", count_name: str | None = None) -> DataFrame:
    """Exact quantiles of ``col`` per key group, computed without gathering a group.

    Rows are counted per (key, value) with an ordinary shuffle, so a hot group
    is spread over many tasks; only the group's distinct values, with their
    counts, are then ordered to find the ranks.  ``method="linear"``
    interpolates between the closest ranks (position ``p * (n - 1)``);
    ``method="lower"`` returns the smallest value with at least ``p * n`` rows
    at or below it (the lower median for ``p = 0.5``).  NULLs are ignored;
    the result has one row per group that has a value, with one column per
    entry of ``ps``.  ``count_name`` adds the number of values.
    """
    counted = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*keys)
    ranked = counted.select(
        *keys,
        F.col(col).alias("_v"),
        F.sum("_c").over(group.orderBy(col).rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_c").over(group).alias("_n"),
    )
    aggs = [F.first("_n").alias("_n")]
    for name, p in ps.items():
        if method == "lower":
            aggs.append(F.min(F.when(F.col("_cum") >= F.lit(p) * F.col("_n"), F.col("_v"))).alias(name))
        elif method == "linear":
            h = F.lit(p) * (F.col("_n") - 1)
            aggs.append(F.min(F.when(F.col("_cum") > F.floor(h), F.col("_v"))).alias(f"_{name}_lo"))
            aggs.append(F.min(F.when(F.col("_cum") > F.ceil(h), F.col("_v"))).alias(f"_{name}_hi"))
            aggs.append(F.first(h - F.floor(h)).alias(f"_{name}_d"))
        else:
            raise ValueError(f"unknown method {method!r}")
    out = ranked.groupBy(*keys).agg(*aggs)
    if method == "linear":
        out = out.select(
            *keys,
            *[
                (F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_d")).alias(n)
                for n in ps
            ],
            "_n",
        )
    counts = [F.col("_n").alias(count_name)] if count_name else []
    return out.select(*keys, *counts, *ps.keys())


# Items a KLL sketch keeps per level: a rank error of about 0.1 %.
KLL_K = 2000

# Sketch partials merged per group in the second level.
SKETCH_SALTS = 64


def _task_salt(salts: int) -> Column:
    # One salt per input task: each task sends one partial per group.
    return F.pmod(F.spark_partition_id(), F.lit(salts))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    ps: Mapping[str, float],
    k: int = KLL_K,
    salts: int = SKETCH_SALTS,
    count_name: str | None = None,
) -> DataFrame:
    """Approximate quantiles per key group from mergeable KLL sketches.

    Each task sketches its rows; partials are first merged per (group, salt)
    and then per group, so no task merges more than about ``tasks / salts``
    or ``salts`` sketches.  Answers are members of the column, with a rank
    error of about 0.1 % for the default ``k``.  ``count_name`` adds the exact
    row count of each group.
    """
    x = F.col(col).cast("double")
    level1 = df.groupBy(*keys, _task_salt(salts).alias("_salt")).agg(
        F.kll_sketch_agg_double(F.when(x.isNotNull(), x), k).alias("_s"), F.count(F.lit(1)).alias("_rows")
    )
    level2 = level1.groupBy(*keys).agg(F.kll_merge_agg_double("_s", k).alias("_s"), F.sum("_rows").alias("_rows"))
    q = F.kll_sketch_get_quantile_double("_s", F.array(*[F.lit(p) for p in ps.values()]))
    out = level2.select(*keys, q.alias("_q"), "_rows")
    cols = [F.col("_q")[i].alias(name) for i, name in enumerate(ps)]
    if count_name:
        cols = [F.col("_rows").cast("long").alias(count_name)] + cols
    return out.select(*keys, *cols)


def quantile(df: DataFrame, keys: Sequence[str], col: str, p: float = 0.5, name: str = "quantile") -> DataFrame:
    """Approximate ``p``-quantile per key; the answer is a member of the column."""
    return approx_quantiles(df, keys, col, {name: p})


def describe(df: DataFrame, cols: Sequence[str], quantiles: Sequence[float] = (), k: int = KLL_K, salts: int = SKETCH_SALTS) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, as numbers, one row each.

    ``quantiles`` adds approximate percentiles named ``p25`` style.  All
    columns are profiled in one pass: every task's partial moments and
    sketches are merged per salt, and the at most ``salts`` partial rows are
    combined exactly (parallel variance) in a last, bounded step.
    """
    level1_aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        level1_aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mu{i}"),
            (F.var_pop(x) * F.count(x)).alias(f"m2_{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
        if quantiles:
            level1_aggs.append(F.kll_sketch_agg_double(x, k).alias(f"s{i}"))
    level1 = df.groupBy(_task_salt(salts).alias("_salt")).agg(*level1_aggs)
    everything = Window.partitionBy()
    with_means = level1.select(
        "*",
        *[
            F.try_divide(F.sum(F.col(f"n{i}") * F.col(f"mu{i}")).over(everything), F.sum(f"n{i}").over(everything)).alias(f"mean{i}")
            for i in range(len(cols))
        ],
    )
    level2_aggs = []
    for i in range(len(cols)):
        spread = F.col(f"m2_{i}") + F.col(f"n{i}") * (F.col(f"mu{i}") - F.col(f"mean{i}")) ** 2
        level2_aggs += [
            F.sum(f"n{i}").alias(f"n{i}"),
            F.first(f"mean{i}", ignorenulls=True).alias(f"mean{i}"),
            F.sum(F.when(F.col(f"n{i}") > 0, spread)).alias(f"m2_{i}"),
            F.min(f"min{i}").alias(f"min{i}"),
            F.max(f"max{i}").alias(f"max{i}"),
        ]
        if quantiles:
            level2_aggs.append(F.kll_merge_agg_double(f"s{i}", k).alias(f"s{i}"))
    row = with_means.agg(*level2_aggs)
    structs = []
    for i, c in enumerate(cols):
        n = F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long")
        fields = [
            F.lit(c).alias("column_name"),
            n.alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.when(n >= 2, F.sqrt(F.col(f"m2_{i}") / (n - 1))).alias("stddev"),
            F.col(f"min{i}").alias("min"),
        ]
        if quantiles:
            qs = F.kll_sketch_get_quantile_double(f"s{i}", F.array(*[F.lit(q) for q in quantiles]))
            fields += [F.when(n > 0, qs[j]).alias(f"p{int(round(q * 100))}") for j, q in enumerate(quantiles)]
        fields.append(F.col(f"max{i}").alias("max"))
        structs.append(F.struct(*fields))
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def crosstab(df: DataFrame, row: str, col: str, values: Sequence, labels: Sequence[str] | None = None) -> DataFrame:
    """Contingency table: one row per ``row`` value, one count column per listed ``col`` value.

    Zero where a pair does not occur.  A pivot with its values given runs as a
    single grouped aggregate.
    """
    labels = list(labels) if labels else [str(v) for v in values]
    counts = [
        F.count(F.when(F.col(col) == F.lit(v), F.lit(1))).cast("long").alias(lbl)
        for v, lbl in zip(values, labels)
    ]
    return df.groupBy(row).agg(*counts)


def key_skew(df: DataFrame, keys: Sequence[str], top: int = 5) -> DataFrame:
    """Heaviest keys: rows, % of all rows and ratio to the mean rows per key.

    ``position`` ranks keys by rows descending, ties by the keys ascending.
    """
    # One row per key, written once: the totals and the top-k both read it.
    checkpoint_root(df.sparkSession)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips")).checkpoint(eager=True)
    # Two scalars (total rows, number of keys) come back to the Spark driver.
    totals = counts.agg(F.sum("trips").alias("n"), F.count(F.lit(1)).alias("z")).first()
    n, z = int(totals["n"] or 0), int(totals["z"] or 0)
    from tidewater.operators.ordering import top_k

    best = top_k(counts, [F.desc("trips")] + [F.asc(k) for k in keys], top)
    if n == 0:
        return best.select("position", *keys, "trips", F.lit(None).cast("double").alias("share_pct"), F.lit(None).cast("double").alias("ratio_to_mean"))
    return best.select(
        "position",
        *keys,
        "trips",
        half_up(F.col("trips") * F.lit(100.0) / F.lit(float(n)), 2).alias("share_pct"),
        half_up(F.col("trips") * F.lit(float(z)) / F.lit(float(n)), 2).alias("ratio_to_mean"),
    )


def column_audit(df: DataFrame, missing_number: int | None = None) -> DataFrame:
    """One row per column: rows, repeated_rows, missing, missing_pct and distinct_values.

    NULL, blank text and, in numeric columns, ``missing_number`` count as
    missing.  ``repeated_rows`` is the table's rows less its distinct rows.
    Values are counted once per task before they are shuffled.
    """
    def known(field: StructField) -> Column:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            return F.when(F.trim(c) != "", c)
        if isinstance(field.dataType, NumericType) and missing_number is not None:
            return F.when(c != missing_number, c).cast("string")
        return c.cast("string")

    spark = df.sparkSession
    cells = F.array(*(F.struct(F.lit(f.name.lower()).alias("column_name"), known(f).alias("value")) for f in df.schema))
    values = df.select(F.explode(cells).alias("c")).groupBy("c.column_name", "c.value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"), F.count("value").alias("distinct_values")
    )
    repeated = df.groupBy(*(F.col(f"`{c}`") for c in df.columns)).count().agg(F.sum(F.col("count") - 1)).first()[0] or 0
    names = spark.createDataFrame([(c.lower(),) for c in df.columns], "column_name string")  # an empty table has rows too
    whole = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return names.join(found, "column_name", "left").select(
        "column_name",
        whole("rows"),
        F.lit(repeated).cast("long").alias("repeated_rows"),
        whole("missing"),
        half_up(F.try_divide(F.coalesce("missing", F.lit(0)) * F.lit(100.0), F.col("rows")), 2).alias("missing_pct"),
        whole("distinct_values"),
    )
