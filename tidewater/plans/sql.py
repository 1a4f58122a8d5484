"""SQL surface: named views, SQL text reports and their DataFrame twins.

A SQL query and the equivalent DataFrame code go through the same analyser
and optimiser, so they produce the same plan and the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.udfs import upper_builtin, upper_udf, upper_vector
from tidewater.operators.relational import lookup
from tidewater.functions.numeric import mean_half_up, rounded_money_sum
from tidewater.plans.taxi import trips_table, zones_table


def register(spark: SparkSession, views: Mapping[str, DataFrame]) -> DataFrame:
    """Register each table as a temporary view and list them with their row counts.

    Returns one row per registered view: lower-case name, whether it is
    temporary (from the session catalog) and the row count seen by querying
    the view by name.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    wanted = {n.lower() for n in views}
    listed = {t.name.lower(): bool(t.isTemporary) for t in spark.catalog.listTables() if t.name.lower() in wanted}
    parts = [
        f"SELECT '{n.lower()}' AS name, {str(listed.get(n.lower(), False)).upper()} AS is_temporary, COUNT(*) AS rows FROM `{n}`"
        for n in views
    ]
    return spark.sql(" UNION ALL ".join(parts))


def run_table_listing(spark: SparkSession, root: str) -> DataFrame:
    """Register the trips and zones as ``trips`` and ``zones`` and list them."""
    return register(spark, {"trips": trips_table(spark, root), "zones": zones_table(spark, root)})


# Card-paid trips with a positive total, over a view named ``taxi_trips``.
CARD_PAYMENTS_SQL = "SELECT * FROM taxi_trips WHERE payment_type = 1 AND total_amount > 0"


def card_payments(trips: DataFrame) -> DataFrame:
    """The DataFrame twin of :data:`CARD_PAYMENTS_SQL`."""
    return trips.where((F.col("payment_type") == 1) & (F.col("total_amount") > 0))


def run_card_payments(spark: SparkSession, root: str) -> DataFrame:
    trips_table(spark, root).createOrReplaceTempView("taxi_trips")
    return spark.sql(CARD_PAYMENTS_SQL)


# Per-zone trips, revenue and mean fare in a derived table, left-joined to the
# zone names and numbered by revenue.
ZONE_SUMMARY_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.revenue DESC, s.pulocationid) AS INT) AS position,
       s.pulocationid, z.borough, z.zone, s.trips, s.revenue, s.mean_fare
FROM (
    SELECT pulocationid,
           COUNT(*) AS trips,
           CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(18, 2))), 2) AS DOUBLE) AS revenue,
           CAST(ROUND(CAST(AVG(fare_amount) AS DECIMAL(30, 8)), 2) AS DOUBLE) AS mean_fare
    FROM taxi_trips
    GROUP BY pulocationid
) s
LEFT JOIN taxi_zones z ON z.locationid = s.pulocationid
"""


def zone_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The DataFrame twin of :data:`ZONE_SUMMARY_SQL`."""
    per_zone = trips.groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        rounded_money_sum("total_amount").alias("revenue"),
        mean_half_up("fare_amount", 2).alias("mean_fare"),
    )
    named = lookup(per_zone, zones.select("locationid", "borough", "zone"), "pulocationid", "locationid")
    # One row per zone, numbered in one task.
    ranked = named.withColumn("position", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("pulocationid"))))
    return ranked.select("position", "pulocationid", "borough", "zone", "trips", "revenue", "mean_fare")


def run_zone_summary(spark: SparkSession, root: str) -> DataFrame:
    trips_table(spark, root).createOrReplaceTempView("taxi_trips")
    zones_table(spark, root).createOrReplaceTempView("taxi_zones")
    return spark.sql(ZONE_SUMMARY_SQL)


def zone_names_upper(zones: DataFrame) -> DataFrame:
    """Upper-cased zone names; the scalar UDF, pandas UDF and built-in must agree.

    All three run; a disagreement on any row fails the job.
    """
    a, b, c = upper_udf(F.col("zone")), upper_vector(F.col("zone")), upper_builtin(F.col("zone"))
    staged = zones.select("locationid", "zone", a.alias("_a"), b.alias("_b"), c.alias("_c"))
    agree = F.col("_a").eqNullSafe(F.col("_b")) & F.col("_b").eqNullSafe(F.col("_c"))
    return staged.select(
        "locationid",
        "zone",
        F.when(agree, F.col("_c")).otherwise(F.raise_error(F.lit("upper-casing forms disagree"))).alias("zone_upper"),
    )


def run_zone_names_upper(spark: SparkSession, root: str) -> DataFrame:
    return zone_names_upper(zones_table(spark, root))
