"""Global sorts, top-k, positions and ranks that never funnel rows into one task.

``row_number()`` over an unpartitioned window moves every row to a single
task.  :func:`with_position` numbers a global sort instead by range
partitioning it (each task holds one contiguous slice of the order),
counting the rows of every slice, and adding the count of all earlier slices
to each row's index inside its slice.  :func:`with_group_ranks` builds
row numbers, ranks and dense ranks within groups from those positions, so a
group holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.relational import lookup
from tidewater.workspace import checkpoint_root


def sort(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Global sort; NULLs first when ascending and last when descending."""
    return df.orderBy(*order_by)


def head(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows (fewer if the table is smaller); no order is implied."""
    return df.limit(n)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of an ordering, numbered 1..k in ``name``.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task, so only ``k`` rows are numbered.
    """
    best = df.orderBy(*order_by).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order_by))).select(
        name, *df.columns
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
    spread_ties: bool = True,
    seed: int = 11,
) -> DataFrame:
    """Add the 1-based position of each row in a global sort by ``order_by``.

    Rows equal on all keys take consecutive positions in some order; with
    ``spread_ties`` a random last key lets even a third of the table made of
    identical rows spread over many slices instead of one.  The
    sorted slices are written once to the session's checkpoint folder, so the
    per-slice counts and the rows come from the same physical slices even
    when a lost executor forces part of the job to run again.  There are
    ``partitions`` slices, by default as many as Spark's setting for shuffles.
    This is an action: the sort runs when the function is called.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = list(order_by)
    if spread_ties:
        df = df.withColumn("_spread", F.rand(seed))
        keys.append(F.col("_spread"))
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    tagged = tagged.drop("_spread").checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per slice: at most ``n`` rows, so it is shipped to every task.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local_index + F.lit(1)).cast("long"))
        .drop("_pid", "_mid", "_off")
    )


def with_group_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    descending: bool = True,
    row_num: str = "row_num",
    rank: str = "rnk",
    dense_rank: str = "dense_rnk",
    seed: int = 7,
) -> DataFrame:
    """Row number, rank with gaps and dense rank of ``value`` within each key group.

    ``rank`` is 1 + the rows of the group with a better value; ``dense_rank`` is
    1 + the distinct better values; ``row_num`` runs 1..n, ties in any order.
    A random tie-break spreads even a single hot (key, value) over tasks.
    """
    v = F.col(value)
    vorder = v.desc_nulls_last() if descending else v.asc_nulls_first()
    korder = [F.col(k).asc_nulls_first() for k in keys]
    positioned = with_position(df, korder + [vorder], "_p", seed=seed)

    ties = positioned.groupBy(*keys, value).agg(F.min("_p").alias("_tie_start"))
    ties = with_position(ties, korder + [vorder], "_dp", spread_ties=False)
    groups = ties.groupBy(*keys).agg(F.min("_tie_start").alias("_grp_start"), F.min("_dp").alias("_grp_dp"))
    ties = lookup(ties, groups, keys, keys, how="inner", null_safe=True).select(
        *keys,
        value,
        "_grp_start",
        (F.col("_tie_start") - F.col("_grp_start") + 1).cast("int").alias(rank),
        (F.col("_dp") - F.col("_grp_dp") + 1).cast("int").alias(dense_rank),
    )
    joined = lookup(positioned, ties, keys + [value], keys + [value], how="inner", null_safe=True)
    return joined.withColumn(row_num, (F.col("_p") - F.col("_grp_start") + 1).cast("int")).drop("_p", "_grp_start")
