"""Taxi-trip analyses: enrichment, cleaning presets, zone and time summaries,
rankings, SQL forms, format round trips and skew-safe lookups.

Inputs are the raw meter records (``taxi_trips``: one row per trip, no trip
id, exact repeats possible) and the zone lookup (``taxi_zones``: 265 rows).
Every analysis aggregates the facts first and attaches zone names after, so
only one row per zone ever meets the lookup, and the lookup itself is
broadcast only after its size is checked.

Money is summed exactly in cents; every rounding is half away from zero
after rounding to 8 decimal places (see :mod:`tidewater.functions.numeric`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tidewater.functions import (
    bucket,
    half_up,
    mean_half_up,
    miles_to_km,
    minutes_between,
    money_sum,
    rounded_money_sum,
    safe_ratio,
)
from tidewater.operators import aggregate as agg
from tidewater.operators.clean import keep, keep_period, sample
from tidewater.operators.layout import cached
from tidewater.operators.ordering import head, top_k, with_group_ranks, with_position
from tidewater.operators.relational import lookup, orphans
from tidewater.operators.windows import (
    moving_average_days,
    moving_average_rows,
    running_total,
    top_n,
    with_change,
    with_next,
)
from tidewater.sources import schemas
from tidewater.sources.compaction import compact
from tidewater.sources.io import load_table, read_parquet, write_table
from tidewater.workspace import checkpoint_root, fresh_dir

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The five numeric columns profiled by the describe and summary reports.
PROFILE_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]

# Distance bands: upper edges in km and their labels.
BAND_EDGES_KM = [2, 8]
BAND_LABELS = ["short", "medium", "long"]

# The month the trip files cover, as a half-open range.
MONTH_START = "2024-01-01"
MONTH_END = "2024-02-01"


def trips_table(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "taxi_trips")


def zones_table(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "taxi_zones")


# --------------------------------------------------------------------------
# Enrichment and cleaning presets
# --------------------------------------------------------------------------


def enrich(trips: DataFrame) -> DataFrame:
    """Add duration_min (1 dp), distance_km (2 dp), fare_per_km (2 dp) and distance_band.

    fare_per_km divides by the rounded kilometres and is NULL unless they are
    positive; the band is NULL when the distance is.  No row is dropped.
    """
    return trips.withColumns(
        {
            "duration_min": minutes_between(PICKUP, DROPOFF, 1),
            "distance_km": miles_to_km("trip_distance", 2),
        }
    ).withColumns(
        {
            "fare_per_km": half_up(safe_ratio(F.col("fare_amount"), F.col("distance_km")), 2),
            "distance_band": bucket("distance_km", BAND_EDGES_KM, BAND_LABELS),
        }
    )


def is_clean() -> Column:
    """Whether an enriched trip is clean; NULL when a value is missing."""
    minutes = F.col("duration_min")
    return (minutes > 0) & (minutes < 180) & (F.col("distance_km") > 0) & (F.col("fare_amount") >= 0)


def clean(enriched: DataFrame) -> DataFrame:
    """Clean trips: 0 < duration_min < 180, distance_km > 0, fare_amount >= 0 (rounded values)."""
    return keep(enriched, is_clean())


def valid_fare(trips: DataFrame) -> DataFrame:
    """Valid-fare trips: passengers > 0, distance > 0, fare > 0 (NULL passengers fail)."""
    return keep(trips, F.col("passenger_count") > 0, F.col("trip_distance") > 0, F.col("fare_amount") > 0)


def positive(trips: DataFrame) -> DataFrame:
    """Positive trips: total > 0 and distance > 0."""
    return keep(trips, F.col("total_amount") > 0, F.col("trip_distance") > 0)


def month_trips(trips: DataFrame, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    """Positive trips picked up in ``[start, end)``."""
    return keep_period(positive(trips), PICKUP, start, end)


def zone_names(zones: DataFrame) -> DataFrame:
    """The lookup columns attached to zone summaries."""
    return zones.select("locationid", "borough", "zone")


# --------------------------------------------------------------------------
# Zone summaries
# --------------------------------------------------------------------------


def zone_table(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup zone: trips, revenue (2 dp), mean_tip (2 dp), mean_minutes (1 dp), named.

    Aggregates first (partial aggregation in every task), then attaches the
    zone names to the small per-zone result.
    """
    per_zone = clean_trips.groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        rounded_money_sum("total_amount").alias("revenue"),
        mean_half_up("tip_amount", 2).alias("mean_tip"),
        mean_half_up("duration_min", 1).alias("mean_minutes"),
    )
    named = lookup(per_zone, zone_names(zones), "pulocationid", "locationid", how="left")
    return named.select("pulocationid", "borough", "zone", "trips", "revenue", "mean_tip", "mean_minutes")


def zone_revenue(trips: DataFrame, zones: DataFrame, top: int = 10) -> DataFrame:
    """Clean trips per pickup zone, top ``top`` zones by revenue (ties by zone id)."""
    table = zone_table(clean(enrich(trips)), zones)
    return top_k(table, [F.desc("revenue"), F.asc("pulocationid")], top)


def zone_tips(trips: DataFrame, zones: DataFrame, min_trips: int = 1000, top: int = 10) -> DataFrame:
    """Among zones with at least ``min_trips`` clean trips, the ``top`` by mean tip."""
    table = zone_table(clean(enrich(trips)), zones).where(F.col("trips") >= min_trips)
    return top_k(table, [F.desc("mean_tip"), F.asc("pulocationid")], top)


def borough_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid-fare trips per zone (rounded revenue), inner-joined, summed per borough."""
    per_zone = valid_fare(trips).groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.round(money_sum("total_amount"), 2).alias("zone_revenue"),
    )
    named = lookup(per_zone, zones.select("locationid", "borough"), "pulocationid", "locationid", how="inner")
    return named.groupBy("borough").agg(
        F.sum("zone_revenue").cast("double").alias("revenue"),
        F.sum("trips").cast("long").alias("trips"),
    )


def borough_counts(trips: DataFrame, zones: DataFrame, strategy: str = "auto") -> DataFrame:
    """Every trip left-joined to its pickup zone; trips and revenue per borough.

    Per-zone partial totals are computed before the join, so the join sees
    one row per zone whichever ``strategy`` (auto, broadcast, merge) runs.
    """
    per_zone = trips.groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("cents")
    )
    named = lookup(per_zone, zones.select("locationid", "borough"), "pulocationid", "locationid", how="left", strategy=strategy)
    return named.groupBy("borough").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.round(F.sum("cents"), 2).cast("double").alias("revenue"),
    )


def borough_counts_row_join(trips: DataFrame, zones: DataFrame, strategy: str = "auto") -> DataFrame:
    """The same report joining every trip row first (to compare join strategies)."""
    named = lookup(trips.select("pulocationid", "total_amount"), zones.select("locationid", "borough"), "pulocationid", "locationid", how="left", strategy=strategy)
    return named.groupBy("borough").agg(
        F.count(F.lit(1)).alias("trips"), rounded_money_sum("total_amount").alias("revenue")
    )


def with_zone_names(trips: DataFrame, zones: DataFrame, strategy: str = "broadcast") -> DataFrame:
    """Every trip with its pickup borough and zone name (NULL without a match).

    The lookup is shipped to every task when it is proven small; otherwise the
    hot pickup zones are salted over many tasks.  Either way the result equals
    a plain left join, row for row.
    """
    cols = ["vendorid", PICKUP, DROPOFF, "pulocationid", "dolocationid", "trip_distance", "total_amount"]
    joined = lookup(trips.select(*cols), zone_names(zones), "pulocationid", "locationid", how="left", strategy=strategy)
    return joined.select(*cols, "borough", "zone")


def zone_coverage(trips: DataFrame, zones: DataFrame, start: str = "2024-01-01 00:00:00", end: str = "2024-01-01 06:00:00") -> DataFrame:
    """Full join of per-zone trip counts in ``[start, end)`` with the zone list."""
    counts = keep_period(trips, PICKUP, start, end).groupBy("pulocationid").agg(F.count(F.lit(1)).alias("trips"))
    z = zone_names(zones)
    joined = counts.join(z, counts["pulocationid"] == z["locationid"], "full")
    return joined.select(
        F.coalesce(z["locationid"], counts["pulocationid"].cast("long")).alias("locationid"),
        "borough",
        "zone",
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
    )


def distinct_dropoffs(trips: DataFrame) -> DataFrame:
    """Per pickup zone: trips and the exact number of distinct drop-off zones."""
    return trips.groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("dolocationid").alias("dropoff_zones")
    )


def key_skew(trips: DataFrame, top: int = 5) -> DataFrame:
    """Heaviest pickup zones: trips, % of all trips, ratio to the mean per-zone count."""
    return agg.key_skew(trips, ["pulocationid"], top)


def top_routes(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup to drop-off pairs of clean trips, with both zone names."""
    pairs = clean(enrich(trips)).groupBy("pulocationid", "dolocationid").agg(F.count(F.lit(1)).alias("trips"))
    best = top_k(pairs, [F.desc("trips"), F.asc("pulocationid"), F.asc("dolocationid")], k)
    names = zones.select("locationid", "zone")
    named = lookup(best, names.withColumnRenamed("zone", "pickup_zone"), "pulocationid", "locationid")
    named = lookup(named, names.withColumnRenamed("zone", "dropoff_zone"), "dolocationid", "locationid")
    return named.select("position", "pulocationid", "pickup_zone", "dolocationid", "dropoff_zone", "trips")


# --------------------------------------------------------------------------
# Time profiles and daily series
# --------------------------------------------------------------------------


def hourly_tips(trips: DataFrame) -> DataFrame:
    """Card-paid trips per pickup hour: count and mean tip (2 dp)."""
    return (
        trips.where(F.col("payment_type") == 1)
        .groupBy(F.hour(PICKUP).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), mean_half_up("tip_amount", 2).alias("mean_tip"))
    )


# The same report as SQL text over a view named ``taxi_trips``.
HOURLY_TIPS_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS hour,
       COUNT(*) AS trips,
       CAST(ROUND(CAST(AVG(tip_amount) AS DECIMAL(30, 8)), 2) AS DOUBLE) AS mean_tip
FROM taxi_trips
WHERE payment_type = 1
GROUP BY hour(tpep_pickup_datetime)
"""


def payment_mix(trips: DataFrame) -> DataFrame:
    """Per payment type: trips, revenue, mean tip (2 dp) and tips as a percent
    of fares (2 dp, over trips with a positive fare)."""
    positive_fare = F.col("fare_amount") > 0
    tips = money_sum(F.when(positive_fare, F.col("tip_amount")))
    fares = money_sum(F.when(positive_fare, F.col("fare_amount")))
    return trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        rounded_money_sum("total_amount").alias("revenue"),
        mean_half_up("tip_amount", 2).alias("mean_tip"),
        half_up(F.try_divide(tips.cast("double") * F.lit(100.0), fares.cast("double")), 2).alias("tip_pct_of_fare"),
    )


def time_profile(trips: DataFrame) -> DataFrame:
    """Clean trips per weekday (1 = Sunday) and pickup hour: trips, revenue, mean minutes."""
    return (
        clean(enrich(trips))
        .groupBy(F.dayofweek(PICKUP).alias("weekday"), F.hour(PICKUP).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            rounded_money_sum("total_amount").alias("revenue"),
            mean_half_up("duration_min", 1).alias("mean_minutes"),
        )
    )


def daily_revenue(trips: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Month trips per pickup day (and keys): trips and exact revenue in cents."""
    keys = keys or []
    return month_trips(trips).groupBy(*keys, F.to_date(PICKUP).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("cents")
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Daily month trips and revenue, change on the previous day row, 7-row mean.

    The series has one row per day, so the unpartitioned windows over it hold
    at most a month of rows.
    """
    daily = daily_revenue(trips).select("day", "trips", F.round("cents", 2).cast("double").alias("revenue"))
    daily = with_change(daily, "revenue", ["day"], prev="prev_revenue", pct="change_pct", places=1)
    daily = moving_average_rows(daily, "revenue", ["day"], rows=7, name="revenue_avg_7", places=2)
    return daily.select("day", "trips", "revenue", "prev_revenue", "change_pct", "revenue_avg_7")


def daily_next(trips: DataFrame, offset: int = 1) -> DataFrame:
    """Daily month revenue with the revenue ``offset`` day rows later."""
    daily = daily_revenue(trips).select("day", F.round("cents", 2).cast("double").alias("revenue"))
    return with_next(daily, "revenue", ["day"], n=offset, name="next_revenue")


def daily_moving_week(trips: DataFrame, days: int = 7) -> DataFrame:
    """Per zone and day: revenue and its mean over the last ``days`` calendar days."""
    daily = daily_revenue(trips, ["pulocationid"]).select(
        "pulocationid", "day", F.round("cents", 2).cast("double").alias("revenue")
    )
    out = moving_average_days(daily, "revenue", "day", ["pulocationid"], days, "revenue_avg_7d", "days_in_window", 2)
    return out.select("pulocationid", "day", "revenue", "days_in_window", "revenue_avg_7d")


def running_revenue(trips: DataFrame) -> DataFrame:
    """Cumulative month revenue per pickup zone, day by day (exact cents)."""
    daily = daily_revenue(trips, ["pulocationid"])
    out = running_total(daily, "cents", ["day"], ["pulocationid"], "running_cents")
    return out.select(
        "pulocationid",
        "day",
        F.round("cents", 2).cast("double").alias("revenue"),
        F.round("running_cents", 2).cast("double").alias("running_revenue"),
    )


# --------------------------------------------------------------------------
# Rankings, sorts and samples
# --------------------------------------------------------------------------


def top_share(trips: DataFrame, zones: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` dearest month trips of each zone and their % of the zone's month revenue.

    The zone totals come from a grouped aggregate joined back, so the top-n
    window keeps its per-task group limit.
    """
    month = month_trips(trips).select("pulocationid", "total_amount")
    best = top_n(month, ["pulocationid"], [F.desc("total_amount")], n)
    totals = month.groupBy("pulocationid").agg(money_sum("total_amount").alias("cents"))
    withtot = lookup(best, totals.withColumnRenamed("pulocationid", "_z"), "pulocationid", "_z", how="left")
    named = lookup(withtot, zone_names(zones), "pulocationid", "locationid", how="left")
    return named.select(
        "pulocationid",
        "borough",
        "zone",
        F.col("position").cast("int").alias("position"),
        "total_amount",
        F.col("cents").cast("double").alias("zone_revenue"),
        half_up(F.col("total_amount") * F.lit(100.0) / F.col("cents").cast("double"), 3).alias("share_pct"),
    )


def total_ranks(trips: DataFrame) -> DataFrame:
    """Month trips numbered, ranked and densely ranked by total within each zone."""
    month = month_trips(trips).select("pulocationid", "total_amount")
    ranked = with_group_ranks(month, ["pulocationid"], "total_amount", descending=True)
    return ranked.select("pulocationid", "total_amount", "row_num", "rnk", "dense_rnk")


def top_fares(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` trips with the highest total, numbered 1..k.

    Ties on the total are broken by the other reported columns, so the
    report is reproducible.
    """
    cols = ["total_amount", PICKUP, "pulocationid", "dolocationid", "trip_distance", "fare_amount"]
    order = [F.desc("total_amount")] + [F.asc_nulls_first(c) for c in cols[1:]]
    return top_k(trips.select(*cols), order, k)


def sorted_trips(trips: DataFrame) -> DataFrame:
    """Every trip with its position in the order zone asc, total desc, pickup asc.

    Drop-off zone and distance break remaining ties so the numbering is
    reproducible.  Positions come from a range-partitioned sort (no single
    task holds the table).
    """
    cols = ["pulocationid", "total_amount", PICKUP, "dolocationid", "trip_distance"]
    order = [
        F.asc_nulls_first("pulocationid"),
        F.desc_nulls_last("total_amount"),
        F.asc_nulls_first(PICKUP),
        F.asc_nulls_first("dolocationid"),
        F.asc_nulls_first("trip_distance"),
    ]
    return with_position(trips.select(*cols), order, "position").select("position", *cols)


def any_rows(trips: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` trips, for a quick look."""
    return head(trips, n)


def sample_trips(trips: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """A seeded sample of trips without replacement."""
    return sample(trips, fraction, seed)


def passenger_counts(trips: DataFrame) -> DataFrame:
    """Trips per known passenger count, numbered in ascending count order.

    One row per distinct count, a handful of rows, numbered in one task.
    """
    counts = agg.count_by(trips, ["passenger_count"], skip_null=True, name="trips")
    return counts.select(
        F.row_number().over(Window.orderBy("passenger_count")).alias("position"), "passenger_count", "trips"
    )


# --------------------------------------------------------------------------
# Profiles and totals
# --------------------------------------------------------------------------


def describe_trips(trips: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of the main numeric columns."""
    return agg.describe(trips, PROFILE_COLUMNS)


def summary_quartiles(trips: DataFrame) -> DataFrame:
    """The describe statistics plus approximate 25th, 50th and 75th percentiles."""
    return agg.describe(trips, PROFILE_COLUMNS, quantiles=(0.25, 0.5, 0.75))


def longest(trips: DataFrame) -> DataFrame:
    """Global totals, the two independent maxima and the total paid on the longest trip."""
    return trips.agg(
        F.count(F.lit(1)).alias("trips"),
        rounded_money_sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("mean_distance"),
        F.max("trip_distance").alias("max_distance"),
        F.max("total_amount").alias("max_total"),
        F.max(F.struct("trip_distance", "total_amount"))["total_amount"].alias("total_of_longest"),
    )


def positive_summary(trips: DataFrame, cache: bool = True) -> DataFrame:
    """Count, mean minutes and mean fare per km of positive trips from one cached table.

    The enriched table is computed once, cached, read by three aggregates and
    released (``cache=False`` recomputes it for each).  Each aggregate returns
    one number to the Spark driver.
    """
    spark = trips.sparkSession
    enriched = positive(trips).select(
        minutes_between(PICKUP, DROPOFF, None).alias("minutes"),
        half_up(F.col("fare_amount") / (F.col("trip_distance") * F.lit(1.60934)), 2).alias("fare_per_km"),
    )
    if cache:
        with cached(enriched) as t:
            n = t.count()
            mean_minutes = t.agg(F.avg("minutes")).first()[0]
            mean_fare = t.agg(F.avg("fare_per_km")).first()[0]
    else:
        n = enriched.count()
        mean_minutes = enriched.agg(F.avg("minutes")).first()[0]
        mean_fare = enriched.agg(F.avg("fare_per_km")).first()[0]
    return spark.createDataFrame(
        [(n, mean_minutes, mean_fare)], "trips long, mean_minutes double, mean_fare_per_km double"
    )


def band_median_fare_per_km(trips: DataFrame) -> DataFrame:
    """Approximate median fare per km and trip count per distance band of clean trips.

    Medians come from mergeable sketches merged in two levels, so a band
    holding most trips is never gathered in one task.
    """
    return agg.approx_quantiles(clean(enrich(trips)), ["distance_band"], "fare_per_km", {"median_fare_per_km": 0.5}, count_name="trips")


def fare_anomalies(trips: DataFrame, k: float = 1.5) -> DataFrame:
    """Clean trips whose fare per km is outside their band's ``k`` x IQR fences.

    Quartiles are exact and interpolated, computed from per-value counts so a
    band holding most trips is never gathered in one task; the fence table
    (one row per band) is shipped to every task and joined by band.
    """
    cleaned = clean(enrich(trips))
    quartiles = agg.exact_quantiles(cleaned, ["distance_band"], "fare_per_km", {"q1": 0.25, "q3": 0.75})
    fences = quartiles.select(
        "distance_band",
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("low_fence"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("high_fence"),
    )
    # One row per band label: a proven bound.
    flagged = lookup(cleaned, fences, "distance_band", "distance_band", how="inner", bound=len(BAND_LABELS) + 1)
    return flagged.where((F.col("fare_per_km") < F.col("low_fence")) | (F.col("fare_per_km") > F.col("high_fence"))).select(
        PICKUP, "pulocationid", "distance_km", "fare_amount", "fare_per_km", "distance_band", "low_fence", "high_fence"
    )


def enriched_trips(trips: DataFrame) -> DataFrame:
    """Every trip with duration, kilometres, fare per km and distance band."""
    return enrich(trips).select(
        PICKUP, DROPOFF, "pulocationid", "trip_distance", "fare_amount",
        "duration_min", "distance_km", "fare_per_km", "distance_band",
    )


# --------------------------------------------------------------------------
# Jobs over a folder of tables: (spark, root) -> DataFrame
# --------------------------------------------------------------------------


def _t(spark: SparkSession, root: str) -> DataFrame:
    return trips_table(spark, root)


def _tz(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return trips_table(spark, root), zones_table(spark, root)


def run_enriched(spark: SparkSession, root: str) -> DataFrame:
    return enriched_trips(_t(spark, root))


def run_zone_tips(spark: SparkSession, root: str, min_trips: int = 1000) -> DataFrame:
    return zone_tips(*_tz(spark, root), min_trips=min_trips)


def run_borough_revenue(spark: SparkSession, root: str) -> DataFrame:
    return borough_revenue(*_tz(spark, root))


def run_borough_counts(spark: SparkSession, root: str) -> DataFrame:
    return borough_counts(*_tz(spark, root))


def run_hourly_tips(spark: SparkSession, root: str) -> DataFrame:
    """The hourly card-tip report run as SQL text over a ``taxi_trips`` view."""
    _t(spark, root).createOrReplaceTempView("taxi_trips")
    return spark.sql(HOURLY_TIPS_SQL)


def run_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return daily_trend(_t(spark, root))


def run_daily_next(spark: SparkSession, root: str) -> DataFrame:
    return daily_next(_t(spark, root))


def run_daily_moving_week(spark: SparkSession, root: str) -> DataFrame:
    return daily_moving_week(_t(spark, root))


def run_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return running_revenue(_t(spark, root))


def run_top_share(spark: SparkSession, root: str) -> DataFrame:
    return top_share(*_tz(spark, root))


def run_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return payment_mix(_t(spark, root))


def run_time_profile(spark: SparkSession, root: str) -> DataFrame:
    return time_profile(_t(spark, root))


def run_top_routes(spark: SparkSession, root: str) -> DataFrame:
    return top_routes(*_tz(spark, root))


def run_fare_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return fare_anomalies(_t(spark, root))


def run_band_median(spark: SparkSession, root: str) -> DataFrame:
    return band_median_fare_per_km(_t(spark, root))


def run_positive_summary(spark: SparkSession, root: str) -> DataFrame:
    return positive_summary(_t(spark, root))


def run_with_zone_names(spark: SparkSession, root: str) -> DataFrame:
    return with_zone_names(*_tz(spark, root))


def run_with_zone_names_salted(spark: SparkSession, root: str) -> DataFrame:
    """Trips named by zone with hot pickup zones salted over a shuffle."""
    return with_zone_names(*_tz(spark, root), strategy="salted")


def run_borough_counts_merge(spark: SparkSession, root: str) -> DataFrame:
    """The borough report with every trip row joined by a forced sort-merge join."""
    return borough_counts_row_join(*_tz(spark, root), strategy="merge")


def run_zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    return zone_coverage(*_tz(spark, root))


def run_key_skew(spark: SparkSession, root: str) -> DataFrame:
    return key_skew(_t(spark, root))


def run_describe(spark: SparkSession, root: str) -> DataFrame:
    return describe_trips(_t(spark, root))


def run_summary_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return summary_quartiles(_t(spark, root))


def run_longest(spark: SparkSession, root: str) -> DataFrame:
    return longest(_t(spark, root))


def run_passenger_counts(spark: SparkSession, root: str) -> DataFrame:
    return passenger_counts(_t(spark, root))


def run_distinct_dropoffs(spark: SparkSession, root: str) -> DataFrame:
    return distinct_dropoffs(_t(spark, root))


def run_total_ranks(spark: SparkSession, root: str) -> DataFrame:
    return total_ranks(_t(spark, root))


def run_top_fares(spark: SparkSession, root: str) -> DataFrame:
    return top_fares(_t(spark, root))


def run_sorted(spark: SparkSession, root: str) -> DataFrame:
    return sorted_trips(_t(spark, root))


def run_any_rows(spark: SparkSession, root: str) -> DataFrame:
    return any_rows(_t(spark, root))


def run_sample(spark: SparkSession, root: str) -> DataFrame:
    return sample_trips(_t(spark, root))


# --------------------------------------------------------------------------
# Medallion: raw Parquet + zone CSV -> silver by month -> gold small files
# --------------------------------------------------------------------------


def silver_trips(raw: DataFrame) -> DataFrame:
    """Clean enriched trips with their pickup month (the silver partition column)."""
    return clean(enrich(raw)).withColumn("pickup_month", F.date_format(PICKUP, "yyyy-MM"))


def run_medallion(spark: SparkSession, raw_trips: str, zones_csv: str, root: str) -> DataFrame:
    """Raw trips to a clean Parquet layer by pickup month, then three gold results.

    Gold (each one small file set, all read from silver): the per-zone
    aggregate with names, borough totals joined from it, and the three dearest
    trips of each zone.  Returns the per-zone aggregate read back from gold.
    """
    from tidewater.sources.io import read_csv, write_results

    base = root.rstrip("/")
    raw = read_parquet(spark, raw_trips)
    zones = read_csv(spark, zones_csv)
    write_table(silver_trips(raw), f"{base}/silver/trips", "parquet", partition_by=["pickup_month"])
    silver = read_parquet(spark, f"{base}/silver/trips")
    # One row per zone, computed once for the zone and borough summaries.
    per_zone = zone_table(silver, zones).checkpoint(eager=True)
    boroughs = per_zone.groupBy("borough").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("revenue").alias("revenue")
    ).select("borough", "trips", half_up("revenue", 2).alias("revenue"))
    dearest = top_n(silver.select("pulocationid", PICKUP, "total_amount"), ["pulocationid"], [F.desc("total_amount"), F.asc(PICKUP)], 3)
    paths = write_results({"zone_summary": per_zone, "borough_summary": boroughs, "zone_top_trips": dearest}, f"{base}/gold")
    return read_parquet(spark, paths["zone_summary"])


def run_zone_revenue(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The flagship report from the trip and zone tables of a folder."""
    return zone_revenue(*_tz(spark, root), top)


def zone_revenue_from_files(spark: SparkSession, trips_path: str, zones_csv: str, top: int = 10) -> DataFrame:
    """The flagship report from trip Parquet files and a zone CSV with a header."""
    from tidewater.sources.io import read_csv

    return zone_revenue(read_parquet(spark, trips_path), read_csv(spark, zones_csv), top)


def zone_profile(trips: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid-fare trips of every zone, and those of pickup zones that ``zones`` lacks.

    The first frame has one row per zone, also without trips; the trips of both
    add up to all valid-fare trips.
    """
    checkpoint_root(trips.sparkSession)
    # One row per zone, written once for both lists.
    per_zone = valid_fare(trips).groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        mean_half_up("trip_distance", 2).alias("mean_distance"),
        mean_half_up("fare_amount", 2).alias("mean_fare"),
        mean_half_up("tip_amount", 2).alias("mean_tip"),
        rounded_money_sum("total_amount").alias("revenue"),
    ).checkpoint(eager=True)
    named = lookup(zone_names(zones), per_zone, "locationid", "pulocationid", how="left").select(
        F.col("locationid").cast("long").alias("locationid"),
        "borough",
        "zone",
        F.coalesce("trips", F.lit(0).cast("long")).alias("trips"),
        "mean_distance",
        "mean_fare",
        "mean_tip",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
    unlisted = orphans(per_zone, zones, "pulocationid", "locationid").select("pulocationid", "trips")
    return named, unlisted


def run_zone_profile(spark: SparkSession, root: str, unlisted_out: str | None = None) -> DataFrame:
    """Profile every zone; pickup zones missing from the lookup are written to ``unlisted_out``."""
    named, unlisted = zone_profile(*_tz(spark, root))
    write_table(unlisted, unlisted_out or fresh_dir(spark, "unlisted-zones"), "parquet")
    return named


DAILY_SCHEMA = StructType([*schemas.TAXI_TRIPS.fields, StructField("pickup_date", DateType())])


def daily_files(trips: DataFrame) -> DataFrame:
    """Trips, revenue and data files per pickup date of a dataset with a folder per date."""
    per_file = trips.groupBy("pickup_date", F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("n"), money_sum("total_amount").alias("money")
    )
    per_date = per_file.groupBy("pickup_date").agg(F.sum("n").alias("trips"), F.sum("money").alias("money"), F.count(F.lit(1)).alias("files"))
    return per_date.select("pickup_date", "trips", F.round("money", 2).cast("double").alias("revenue"), "files")


def run_compaction(spark: SparkSession, path: str, max_rows: int = 100_000, staging: str | None = None) -> DataFrame:
    """Merge the small files of a trip dataset with a folder per pickup date; report what each date then holds."""
    compact(spark, path, DAILY_SCHEMA, "pickup_date", max_rows, staging or fresh_dir(spark, "compaction"))
    return daily_files(read_parquet(spark, path, DAILY_SCHEMA))
