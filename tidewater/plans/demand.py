"""How many taxis are needed: trips under way at once, and next week's trips per zone and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.relational import lookup
from tidewater.plans.taxi import DROPOFF, PICKUP, clean, enrich, trips_table, zones_table
from tidewater.workspace import checkpoint_root

#: How firmly a zone is expected to follow the city's week: as if this many trips had been seen in each of its hours.
CITY_TRIPS = 4.0


def under_way(trips: DataFrame) -> DataFrame:
    """Per date the trips started, the most trips under way at once and when that was first reached.

    A trip is under way from its pickup up to, but not at, its drop-off, and
    counts on every date it touches.  Trips are first added up per moment, in
    every task.  The running number then starts afresh in every minute, from
    what the minutes before leave under way, so that a busy day isn't counted
    by one task.
    """
    checkpoint_root(trips.sparkSession)
    dates = F.explode(F.sequence(F.to_date(PICKUP), F.to_date(DROPOFF)))
    trips = trips.where(F.col(PICKUP) < F.col(DROPOFF)).select(PICKUP, DROPOFF, dates.alias("trip_date"))
    picked_up, ends = F.to_date(PICKUP) == F.col("trip_date"), F.to_date(DROPOFF) == F.col("trip_date")
    begin = F.struct(F.greatest(F.col(PICKUP), F.col("trip_date").cast("timestamp_ntz")).alias("at"), F.lit(1).alias("change"), picked_up.cast("int").alias("started"))
    end = F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started"))
    changes = trips.select("trip_date", F.explode(F.when(ends, F.array(begin, end)).otherwise(F.array(begin))).alias("c"))
    moments = changes.groupBy("trip_date", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"), F.sum("c.started").alias("started"))
    moments = moments.withColumn("minute", F.hour("at") * 60 + F.minute("at")).checkpoint()

    earlier = Window.partitionBy("trip_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("trip_date", "minute").agg(F.sum("change").alias("net"))
    minutes = minutes.select("trip_date", "minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    running = F.sum("change").over(Window.partitionBy("trip_date", "minute").orderBy("at"))
    levels = moments.join(minutes, ["trip_date", "minute"]).withColumn("level", F.col("before") + running)
    # Of the moments with the highest number, the earliest.
    highest = levels.groupBy("trip_date", "level").agg(F.min("at").alias("at"), F.sum("started").alias("started"))
    peaks = highest.groupBy("trip_date").agg(F.sum("started").alias("started"), F.max("level").alias("peak"), F.max_by("at", "level").alias("peak_at"))
    return peaks.where("peak > 0")


def forecast(trips: DataFrame, zones: DataFrame, first: str = "2024-01-25", history_days: int = 24) -> DataFrame:
    """Trips expected in every zone and hour of the week from ``first`` on, next to those that came.

    The ``history_days`` before ``first`` are the only trips that a forecast
    sees.  It is the zone's mean for that hour of the week, drawn towards the
    zone's share of what the whole city has in that hour: the fewer trips the
    zone has, the further.  The trips are read once and added up per zone and
    hour of the week; all else is as small as the zone table.
    """
    checkpoint_root(trips.sparkSession)
    start = F.to_date(F.lit(first))
    trips = trips.where((F.to_date(PICKUP) >= F.date_sub(start, history_days)) & (F.to_date(PICKUP) < F.date_add(start, 7)))
    day = F.date_diff(F.to_date(PICKUP), start)
    counted = trips.groupBy("pulocationid", (F.pmod(day, F.lit(7)) * 24 + F.hour(PICKUP)).alias("slot"))
    counted = counted.agg(F.count_if(day < 0).alias("seen"), F.count_if(day >= 0).alias("trips")).checkpoint()

    city = counted.groupBy("slot").agg(F.sum("seen").alias("city_seen"))
    share = counted.groupBy("pulocationid").agg(F.sum("seen").alias("zone_seen"))
    total = counted.agg(F.sum("seen")).first()[0] or 1
    rows = zones.select("locationid", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot"))
    rows = lookup(counted, rows, ["pulocationid", "slot"], ["locationid", "slot"], how="right").withColumnRenamed("pulocationid", "locationid")
    rows = lookup(lookup(rows, city, "slot", "slot"), share, "locationid", "pulocationid").na.fill(0)

    # How often the history holds this weekday.
    times = F.floor((F.floor(F.col("slot") / 24) + history_days) / 7)
    expected = F.col("zone_seen") * F.col("city_seen") / F.lit(float(total))
    mean = F.when(expected > 0, expected * (F.col("seen") + CITY_TRIPS) / (expected + CITY_TRIPS) / times).otherwise(0.0)
    hour = start.cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("slot"))
    return rows.select(F.col("locationid").cast("long").alias("locationid"), hour.alias("hour_start"), "trips", mean.alias("forecast"))


def run_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Peak of clean trips under way, per date."""
    return under_way(clean(enrich(trips_table(spark, root))))


def run_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips of 25 to 31 January per zone and hour, and what the weeks before let expect."""
    return forecast(clean(enrich(trips_table(spark, root))), zones_table(spark, root))
