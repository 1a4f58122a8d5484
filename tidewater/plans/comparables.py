"""What similar homes nearby fetched in the year before each sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import half_up
from tidewater.plans.property import lab_clean, mutations
from tidewater.workspace import checkpoint_root

EARTH_KM = 6371.0
#: Sales count as comparable for this many days.
DAYS = 365
#: Days in a period by which sales are dealt out.
PERIOD = 183


def _distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two places given in radians."""
    squares = F.sin((lat - other_lat) / 2) ** 2 + F.cos(lat) * F.cos(other_lat) * F.sin((lon - other_lon) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(squares), F.lit(1.0)))


def comparables(homes: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """``homes`` (cleaned sales) with the number and lower median price per m² of their comparables.

    Those are homes of the same type, sold 1 to 365 days before and at most
    ``radius_km`` away.  Homes are dealt out by type, grid cell and half year.
    Every sale is listed in all cells and periods that its circle and the year
    after it touch, ordered by price, so a home finds its comparables and their
    median in the one list of its own cell.  What is shuffled grows with the
    homes, not with the pairs of them.  Homes without coordinates, or without
    comparables, stay.  The 180th meridian parts the cells.
    """
    checkpoint_root(homes.sparkSession)
    shown = ["date_mutation", "code_departement", "type_local", "valeur_fonciere", "surface_reelle_bati", "longitude", "latitude", "price_m2"]
    homes = homes.select(*shown).checkpoint()
    placed = homes.withColumns({"day": F.unix_date("date_mutation"), "lat": F.radians("latitude"), "lon": F.radians("longitude")})
    # A little wider than the circle, so that rounding loses no neighbour.
    reach = 1.000001 * radius_km / EARTH_KM
    # Cells are about as wide as high: columns get wider, in degrees, towards the poles.
    column = lambda lon, band: F.floor(lon * F.greatest(F.cos((band + 0.5) * reach), F.lit(0.01)) / reach)
    cell = ["type_local", "band", "column", "period"]

    aside = F.asin(F.least(F.sin(F.lit(reach)) / F.greatest(F.cos("lat"), F.lit(1e-9)), F.lit(1.0)))
    sold = placed.where("longitude is not null and latitude is not null and price_m2 is not null").withColumn("aside", aside)
    sold = sold.withColumn("band", F.explode(F.sequence(F.floor((F.col("lat") - reach) / reach), F.floor((F.col("lat") + reach) / reach))))
    columns = F.sequence(column(F.col("lon") - F.col("aside"), F.col("band")), column(F.col("lon") + F.col("aside"), F.col("band")))
    sold = sold.withColumn("column", F.explode(columns))
    sold = sold.withColumn("period", F.explode(F.sequence(F.floor((F.col("day") + 1) / PERIOD), F.floor((F.col("day") + DAYS) / PERIOD))))
    lists = sold.groupBy(*cell).agg(F.sort_array(F.collect_list(F.struct("price_m2", "day", "lat", "lon"))).alias("sales"))

    asking = placed.withColumns({"band": F.floor(F.col("lat") / reach), "period": F.floor(F.col("day") / PERIOD)})
    asking = asking.withColumn("column", column(F.col("lon"), F.col("band")))
    near = lambda sale: (
        (F.col("day") - sale["day"]).between(1, DAYS)
        & (F.abs(F.col("lat") - sale["lat"]) <= reach)
        & (_distance_km(F.col("lat"), F.col("lon"), sale["lat"], sale["lon"]) <= radius_km)
    )
    found = asking.join(lists.hint("merge"), cell, "left").select(*shown, F.filter("sales", near)["price_m2"].alias("prices"))
    number = F.coalesce(F.size("prices"), F.lit(0))
    found = found.select(*shown, F.greatest(number, F.lit(0)).cast("long").alias("comparables"), F.get("prices", F.floor((number - 1) / 2).cast("int")).alias("median_price_m2"))
    median = F.col("median_price_m2").cast("double")
    gap = half_up(F.try_divide(100.0 * (F.col("price_m2") - median), median), 1)
    return found.select(*shown, "comparables", median.alias("median_price_m2"), gap.alias("gap_pct"))


def run_comparables(spark: SparkSession, root: str) -> DataFrame:
    return comparables(lab_clean(mutations(spark, root)))
