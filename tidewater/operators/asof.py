"""As-of joins: for every row, the values that held at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, at: str, values: Sequence[str], found_at: str) -> DataFrame:
    """Add to each ``left`` row the ``values`` of the latest ``right`` row of its ``key`` that isn't later.

    Both sides hold ``key`` and the time ``at``; an equal time counts, and of
    equal times the largest values win.  ``found_at`` names the time of the row
    that was found.  Rows without one keep nulls, and so does a null key.

    Each side is dealt out by key and day, so a key with many rows is spread over
    its days.  The values that held at the start of a day come from a window over
    the days of the key, of which there are few.
    """
    held = F.struct(F.col(at).alias("at"), *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    known = right.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.to_date(at).alias("day"), held.alias("held"))
    rows = left.select(F.col(key).alias("key"), F.to_date(at).alias("day"), F.col(at).alias("at"), F.struct("*").alias("row"))

    no_value = F.lit(None).cast(known.schema["held"].dataType)
    last_of_day = known.groupBy("key", "day").agg(F.max("held").alias("held"))
    days = rows.select("key", "day").distinct().select("key", "day", no_value.alias("held")).union(last_of_day)
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.groupBy("key", "day").agg(F.max("held").alias("held")).withColumn("held", F.last("held", ignorenulls=True).over(before))
    known = known.union(days.where(F.col("held").isNotNull()))

    no_row = F.lit(None).cast(rows.schema["row"].dataType)
    events = known.select("key", "day", F.col("held.at").alias("at"), no_row.alias("row"), "held").union(rows.withColumn("held", no_value))
    order = Window.partitionBy("key", "day").orderBy("at", F.col("row").isNotNull(), "held").rowsBetween(Window.unboundedPreceding, 0)
    joined = events.withColumn("held", F.last("held", ignorenulls=True).over(order)).where(F.col("row").isNotNull())
    return joined.select("row.*", F.col("held.at").alias(found_at), *[F.col(f"held.v{i}").alias(v) for i, v in enumerate(values)])
