"""Active users of any period from one small summary per day.

A summary is an HLL sketch: at most some ten kilobytes, whatever the number of
users.  Sketches merge without counting anyone twice, so a week or a month is
answered from its days, and the ratings are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.temporal import epoch_to_wall_clock
from tidewater.operators.relational import orphans
from tidewater.sources.io import load_table, read_parquet
from tidewater.workspace import fresh_dir, path_exists

#: Sketches of 2 ** PRECISION registers: a standard error of 0.8 percent.
PRECISION = 14
SUMMARIES = "active_date date, users binary"


def add_days(spark: SparkSession, ratings: DataFrame, store: str) -> DataFrame:
    """Add a summary to ``store`` for every UTC date of ``ratings`` that it lacks; returns all summaries.

    Summaries that are there already stay as they are, so call it with whole days.
    """
    rated = ratings.select(F.to_date(epoch_to_wall_clock("rated_at")).alias("active_date"), "userid")
    if path_exists(spark, store):
        rated = orphans(rated, read_parquet(spark, store, _schema(spark)), "active_date", "active_date")
    daily = rated.groupBy("active_date").agg(F.hll_sketch_agg("userid", PRECISION).alias("users"))
    daily.write.mode("append").parquet(store)
    return read_parquet(spark, store, _schema(spark))


def _schema(spark: SparkSession):
    return spark.createDataFrame([], SUMMARIES).schema


def active_users(summaries: DataFrame, periods: dict[str, int]) -> DataFrame:
    """Per date with a summary, the users of each period: the given number of dates up to that date."""
    longest = max(periods.values())
    # Each summary counts for the dates whose periods it lies in.
    back = F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("back")
    given = summaries.select(F.col("active_date").alias("given"), "users", back)
    spread = given.select(F.date_add("given", F.col("back")).alias("active_date"), "users", "back")
    merged = spread.join(summaries.select("active_date"), "active_date", "left_semi").groupBy("active_date")
    within = lambda days: F.hll_union_agg(F.when(F.col("back") < days, F.col("users")))
    return merged.agg(*[F.hll_sketch_estimate(within(days)).cast("double").alias(name) for name, days in periods.items()])


def run_active_users(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Users who rated films on each date, in the week and in the 30 days up to it."""
    summaries = add_days(spark, load_table(spark, root, "film_ratings"), store or fresh_dir(spark, "daily-users"))
    return active_users(summaries, {"users_day": 1, "users_week": 7, "users_month": 30})
