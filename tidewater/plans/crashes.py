"""Road-crash analyses over four linked files: crashes (one row per crash),
places, vehicles and people, all keyed by the crash number ``num_acc``.

People and places may contain exact repeated rows, which are removed first.
A crash's road category comes from its place row only when it has exactly
one distinct place row.  People meet vehicles on (crash, vehicle id), so a
crash's people are never multiplied by its vehicles.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.numeric import half_up
from tidewater.operators.aggregate import column_audit, crosstab
from tidewater.operators.clean import dedup
from tidewater.operators.graph import connected_components
from tidewater.operators.relational import lookup, orphans
from tidewater.operators.windows import with_group_total
from tidewater.sources import schemas
from tidewater.sources.io import load_table, read_csv, read_parquet, write_results, write_table
from tidewater.workspace import checkpoint_root

# Injury severity codes and the cross-table column for each.
SEVERITY_LABELS = {1: "unhurt", 2: "killed", 3: "hospitalised", 4: "light"}

# Age bands: (label, lowest age, highest age or None).
AGE_BANDS = [("0-17", 0, 17), ("18-24", 18, 24), ("25-44", 25, 44), ("45-64", 45, 64), ("65+", 65, None)]

# Birth year used as a placeholder for unknown.
UNKNOWN_BIRTH_YEAR = 1900


def tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: load_table(spark, root, n) for n in ("road_crashes", "crash_places", "crash_vehicles", "crash_people")}


def people(crash_people: DataFrame) -> DataFrame:
    """Involved people, exact repeats once."""
    return dedup(crash_people)


def road_category(crash_places: DataFrame) -> DataFrame:
    """Per crash: catr when it has exactly one distinct place row, else NULL."""
    distinct_places = dedup(crash_places)
    return distinct_places.groupBy("num_acc").agg(
        F.when(F.count(F.lit(1)) == 1, F.min("catr")).alias("catr")
    )


# --------------------------------------------------------------------------
# Typed fields
# --------------------------------------------------------------------------

_HHMM = r"^([0-9]{1,2}):([0-9]{2})$"
_DIGITS = r"^([0-9]+)([0-9]{2})$"


def clock_parts(hrmn: Column) -> tuple[Column, Column]:
    """Hour and minute of 'HH:MM' or 'HMM'/'HHMM' text; NULL when unusable."""
    h = F.coalesce(
        F.when(hrmn.rlike(_HHMM), F.regexp_extract(hrmn, _HHMM, 1)),
        F.when(hrmn.rlike(_DIGITS), F.regexp_extract(hrmn, _DIGITS, 1)),
    ).try_cast("int")
    m = F.coalesce(
        F.when(hrmn.rlike(_HHMM), F.regexp_extract(hrmn, _HHMM, 2)),
        F.when(hrmn.rlike(_DIGITS), F.regexp_extract(hrmn, _DIGITS, 2)),
    ).try_cast("int")
    ok = (h >= 0) & (h <= 23) & (m >= 0) & (m <= 59)
    return F.when(ok, h), F.when(ok, m)


def clock_hour(hrmn: Column) -> Column:
    """Hour of the clock text: the part before ':' if present, else all digits but the last two.

    NULL when that part is not a number from 0 to 23.
    """
    text = F.when(hrmn.contains(":"), F.substring_index(hrmn, ":", 1)).otherwise(
        F.when(hrmn.rlike("^[0-9]{3,}$"), hrmn.substr(F.lit(1), F.length(hrmn) - 2))
    )
    h = F.when(text.rlike("^[0-9]+$"), text).try_cast("int")
    return F.when((h >= 0) & (h <= 23), h)


def decimal_comma(c: Column) -> Column:
    """Text with a decimal comma as a double; NULL when unparsable or exactly zero."""
    number = F.when(c.rlike(r"^\s*[+-]?[0-9]+([,.][0-9]+)?\s*$"), c)
    v = F.regexp_replace(number, ",", ".").try_cast("double")
    return F.when(v != 0, v)


def typed(road_crashes: DataFrame) -> DataFrame:
    """Crash rows with a zone-less timestamp, point coordinates and cleaned codes."""
    h, m = clock_parts(F.col("hrmn"))
    day = F.try_make_timestamp_ntz(F.col("an"), F.col("mois"), F.col("jour"), h, m, F.lit(0))
    return road_crashes.select(
        "num_acc",
        day.alias("occurred_at"),
        F.trim(F.col("dep")).alias("dep"),
        "com",
        decimal_comma(F.col("lat")).alias("lat"),
        decimal_comma(F.col("lon")).alias("lon"),
        F.when(F.col("atm") != -1, F.col("atm")).alias("atm"),
        "lum",
    )


# --------------------------------------------------------------------------
# Joined facts and reports
# --------------------------------------------------------------------------


def facts(road_crashes: DataFrame, crash_places: DataFrame, crash_vehicles: DataFrame, crash_people: DataFrame) -> DataFrame:
    """One row per distinct person with vehicle category, crash and road attributes."""
    vehicles = crash_vehicles.select("num_acc", "id_vehicule", "catv").dropDuplicates(["num_acc", "id_vehicule"])
    p = people(crash_people).select("id_usager", "num_acc", "id_vehicule", "catu", "grav", "an_nais")
    out = lookup(p, vehicles, ["num_acc", "id_vehicule"], ["num_acc", "id_vehicule"], how="left")
    out = lookup(out, road_crashes.select("num_acc", "an", "dep", "atm"), "num_acc", "num_acc", how="left")
    out = lookup(out, road_category(crash_places), "num_acc", "num_acc", how="left")
    return out.select("id_usager", "num_acc", "id_vehicule", "catu", "grav", "an_nais", "catv", "an", "dep", "atm", "catr")


def people_orphans(crash_people: DataFrame, crash_vehicles: DataFrame) -> DataFrame:
    """Distinct people naming a vehicle missing from their crash's vehicle rows."""
    p = people(crash_people)
    return orphans(p, crash_vehicles, ["num_acc", "id_vehicule"], ["num_acc", "id_vehicule"]).select(
        "id_usager", "num_acc", "id_vehicule"
    )


def severity_by_weather(road_crashes: DataFrame, crash_people: DataFrame, deduplicated: bool = False) -> DataFrame:
    """People per (weather, severity) and each cell's % of its weather total.

    ``deduplicated`` skips removing exact repeats when the input has none.
    """
    distinct_people = crash_people if deduplicated else people(crash_people)
    p = lookup(distinct_people.select("num_acc", "grav"), road_crashes.select("num_acc", "atm"), "num_acc", "num_acc")
    cells = p.groupBy("atm", "grav").agg(F.count(F.lit(1)).alias("people"))
    shared = with_group_total(cells, ["atm"], F.col("people"), "_atm_total")
    return shared.select(
        "atm", "grav", "people", half_up(F.col("people") * F.lit(100.0) / F.col("_atm_total"), 2).alias("share_pct")
    )


def time_profile(road_crashes: DataFrame) -> DataFrame:
    """Crashes per weekday (1 = Sunday) and hour; unreadable hours are left out."""
    hour = clock_hour(F.col("hrmn"))
    weekday = F.dayofweek(F.try_make_timestamp_ntz(F.col("an"), F.col("mois"), F.col("jour"), F.lit(0), F.lit(0), F.lit(0)))
    return (
        road_crashes.select(weekday.alias("weekday"), hour.alias("hour"))
        .where(F.col("hour").isNotNull() & F.col("weekday").isNotNull())
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("crashes"))
    )


def yearly_change(road_crashes: DataFrame, crash_people: DataFrame) -> DataFrame:
    """Crashes and people killed per year, with the change on the previous calendar year."""
    per_year = road_crashes.groupBy("an").agg(F.count(F.lit(1)).alias("crashes"))
    killed_people = people(crash_people).where(F.col("grav") == 2).select("num_acc")
    killed = lookup(killed_people, road_crashes.select("num_acc", "an"), "num_acc", "num_acc", how="inner")
    killed = killed.groupBy("an").agg(F.count(F.lit(1)).alias("killed"))
    out = lookup(per_year, killed.withColumnRenamed("an", "_an"), "an", "_an", how="left")
    prior = per_year.select((F.col("an") + 1).alias("_next"), F.col("crashes").alias("_prev"))
    out = lookup(out, prior, "an", "_next", how="left")
    change = F.col("crashes") - F.col("_prev")
    return out.select(
        "an",
        "crashes",
        F.coalesce(F.col("killed"), F.lit(0)).cast("long").alias("killed"),
        change.cast("long").alias("change"),
        half_up(F.try_divide(change * F.lit(100.0), F.col("_prev")), 1).alias("change_pct"),
    )


def department_rank(road_crashes: DataFrame) -> DataFrame:
    """Departments ranked by crashes (ties share a rank) with their % of all crashes.

    One row per department, a bounded table ranked in one task.
    """
    per_dep = road_crashes.groupBy("dep").agg(F.count(F.lit(1)).alias("crashes"))
    everything = Window.partitionBy()
    return per_dep.select(
        "dep",
        "crashes",
        F.rank().over(Window.orderBy(F.desc("crashes"))).cast("int").alias("rnk"),
        half_up(F.col("crashes") * F.lit(100.0) / F.sum("crashes").over(everything), 2).alias("share_pct"),
    )


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull() | (age < 0), F.lit(None).cast("string"))
    for label, low, high in AGE_BANDS:
        expr = expr.when(age <= high, F.lit(label)) if high is not None else expr.otherwise(F.lit(label))
    return expr


def user_profiles(road_crashes: DataFrame, crash_people: DataFrame) -> DataFrame:
    """People and the % seriously hurt (killed or hospitalised) per user category and age band."""
    p = lookup(people(crash_people).select("num_acc", "catu", "grav", "an_nais"), road_crashes.select("num_acc", "an"), "num_acc", "num_acc")
    birth = F.when(F.col("an_nais") != UNKNOWN_BIRTH_YEAR, F.col("an_nais"))
    banded = p.withColumn("age_band", age_band(F.col("an") - birth))
    return banded.groupBy("catu", "age_band").agg(
        F.count(F.lit(1)).alias("people"),
        half_up(F.count(F.when(F.col("grav").isin(2, 3), F.lit(1))) * F.lit(100.0) / F.count(F.lit(1)), 2).alias("severe_pct"),
    )


def road_severity_crosstab(crash_places: DataFrame, crash_people: DataFrame) -> DataFrame:
    """People per road category (rows) and severity (columns), unknown severities pooled."""
    p = lookup(people(crash_people).select("num_acc", "grav"), road_category(crash_places), "num_acc", "num_acc")
    labelled = p.withColumn(
        "severity",
        F.coalesce(*[F.when(F.col("grav") == k, F.lit(v)) for k, v in SEVERITY_LABELS.items()], F.lit("unknown")),
    )
    labels = list(SEVERITY_LABELS.values()) + ["unknown"]
    return crosstab(labelled, "catr", "severity", labels)


# --------------------------------------------------------------------------
# Medallion: semicolon Latin-1 CSV -> silver Parquet by year -> gold
# --------------------------------------------------------------------------

CSV_SCHEMAS = {
    "road_crashes": schemas.ROAD_CRASHES,
    "crash_places": schemas.CRASH_PLACES,
    "crash_vehicles": schemas.CRASH_VEHICLES,
    "crash_people": schemas.CRASH_PEOPLE,
}


def crash_year(num_acc: Column) -> Column:
    """The year a crash number starts with."""
    return F.substring(num_acc.cast("string"), 1, 4).cast("int")


def yearly_totals(crashes: DataFrame, vehicles: DataFrame, people_rows: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per crash year: crashes, linked vehicle rows, linked distinct people and people killed."""
    c = crashes.groupBy("an").agg(F.count(F.lit(1)).alias("crashes"))
    keys = crashes.select("num_acc", F.col("an").alias("_an"))
    v = lookup(vehicles.select("num_acc"), keys, "num_acc", "num_acc", how="inner").groupBy("_an").agg(F.count(F.lit(1)).alias("vehicles"))
    distinct_people = people_rows if deduplicated else dedup(people_rows)
    p = lookup(distinct_people.select("num_acc", "grav"), keys, "num_acc", "num_acc", how="inner").groupBy("_an").agg(
        F.count(F.lit(1)).alias("people"), F.count(F.when(F.col("grav") == 2, F.lit(1))).alias("killed")
    )
    out = lookup(c, v, "an", "_an", how="left")
    out = lookup(out, p, "an", "_an", how="left")
    return out.select(
        "an",
        "crashes",
        F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"),
        F.coalesce("people", F.lit(0)).cast("long").alias("people"),
        F.coalesce("killed", F.lit(0)).cast("long").alias("killed"),
    )


def run_medallion(spark: SparkSession, sources: Mapping[str, str], root: str, encoding: str = "ISO-8859-1", sep: str = ";") -> DataFrame:
    """Crash CSVs to a de-duplicated silver layer by year, then gold results.

    ``sources`` maps each table name to its CSV path.  Silver tables are
    Parquet partitioned by crash year; gold results are read from silver and
    written as one small file set each; the yearly totals are returned, read
    back from their gold files.
    """
    silver = f"{root.rstrip('/')}/silver"
    for name, schema in CSV_SCHEMAS.items():
        raw = read_csv(spark, sources[name], schema, sep=sep, encoding=encoding)
        year = F.col("an") if name == "road_crashes" else crash_year(F.col("num_acc"))
        layer = dedup(raw).withColumn("year", year)
        write_table(layer, f"{silver}/{name}", "parquet", partition_by=["year"])
    s = {name: read_parquet(spark, f"{silver}/{name}").drop("year") for name in CSV_SCHEMAS}
    gold = {
        "yearly_totals": yearly_totals(s["road_crashes"], s["crash_vehicles"], s["crash_people"], deduplicated=True),
        "severity_by_weather": severity_by_weather(s["road_crashes"], s["crash_people"], deduplicated=True),
        "department_rank": department_rank(s["road_crashes"]),
    }
    paths = write_results(gold, f"{root.rstrip('/')}/gold")
    return read_parquet(spark, paths["yearly_totals"])


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------


def run_typed(spark: SparkSession, root: str) -> DataFrame:
    return typed(tables(spark, root)["road_crashes"])


def run_facts(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return facts(t["road_crashes"], t["crash_places"], t["crash_vehicles"], t["crash_people"])


def run_severity_weather(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return severity_by_weather(t["road_crashes"], t["crash_people"])


def run_time_profile(spark: SparkSession, root: str) -> DataFrame:
    return time_profile(tables(spark, root)["road_crashes"])


def run_yearly_change(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return yearly_change(t["road_crashes"], t["crash_people"])


def run_department_rank(spark: SparkSession, root: str) -> DataFrame:
    return department_rank(tables(spark, root)["road_crashes"])


def run_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return user_profiles(t["road_crashes"], t["crash_people"])


def run_crosstab(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return road_severity_crosstab(t["crash_places"], t["crash_people"])


def run_people_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return people_orphans(t["crash_people"], t["crash_vehicles"])


def vehicle_severity(road_crashes: DataFrame, crash_places: DataFrame, crash_vehicles: DataFrame, crash_people: DataFrame) -> DataFrame:
    """People per vehicle category (NULL when the vehicle is not listed): killed,
    hospitalised and the percent seriously hurt."""
    f = facts(road_crashes, crash_places, crash_vehicles, crash_people)
    people_n = F.count(F.lit(1))
    killed = F.count(F.when(F.col("grav") == 2, F.lit(1)))
    hospital = F.count(F.when(F.col("grav") == 3, F.lit(1)))
    return f.groupBy("catv").agg(
        people_n.alias("people"),
        killed.alias("killed"),
        hospital.alias("hospitalised"),
        half_up((killed + hospital) * F.lit(100.0) / people_n, 2).alias("severe_pct"),
    )


def run_vehicle_severity(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return vehicle_severity(t["road_crashes"], t["crash_places"], t["crash_vehicles"], t["crash_people"])


_DEGREES = r"^(-?)([0-9]+)(?:,([0-9]+))?$"


def degree_cell(c: Column, digits: int) -> Column:
    """Text such as '48,8566' as whole 10 ** -``digits`` degrees, rounded down; NULL when zero or unreadable.

    Works on the digits, so no binary fraction can tip a value over a cell's edge.
    """
    text = F.trim(c)
    part = lambda i: F.regexp_extract(text, _DEGREES, i)
    whole = F.concat(part(2), F.rpad(F.substring(part(3), 1, digits), digits, "0")).try_cast("int")
    below = F.when(F.substring(part(3), digits + 1, 1_000).rlike("[1-9]"), 1).otherwise(0)
    cell = F.when(part(1) == "-", -whole - below).otherwise(whole)
    return F.when(text.rlike(_DEGREES) & text.rlike("[1-9]"), cell)


def tenth_degree(c: Column) -> Column:
    """The 0.1-degree cell of a coordinate as text."""
    return degree_cell(c, 1)


def hurt_people(crash_people: DataFrame) -> DataFrame:
    """Killed and hospitalised people per crash that has any."""
    return people(crash_people.where(F.col("grav").isin(2, 3))).groupBy("num_acc").agg(
        F.count(F.when(F.col("grav") == 2, F.lit(1))).alias("killed"),
        F.count(F.when(F.col("grav") == 3, F.lit(1))).alias("hospitalised"),
    )


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)


def department_map(road_crashes: DataFrame, crash_people: DataFrame) -> DataFrame:
    """Crashes, killed and hospitalised people per department and 0.1-degree cell.

    A crash without a usable point counts in its department's row without cells.
    """
    lat, lon = tenth_degree(F.col("lat")), tenth_degree(F.col("lon"))
    placed = lat.isNotNull() & lon.isNotNull()
    cells = ["dep", "lat_cell", "lon_cell"]
    crashes = road_crashes.select("num_acc", "dep", F.when(placed, lat).alias("lat_cell"), F.when(placed, lon).alias("lon_cell"))
    crashes = crashes.groupBy("num_acc", *cells).agg(F.count(F.lit(1)).alias("crashes"))
    found = lookup(crashes, hurt_people(crash_people), "num_acc", "num_acc", how="left")
    return found.groupBy(*cells).agg(*map(_total, ("crashes", "killed", "hospitalised")))


def black_spots(road_crashes: DataFrame, crash_people: DataFrame, min_crashes: int = 5) -> DataFrame:
    """Places where crashes cluster, named by their southernmost, then westernmost 0.01-degree cell.

    A cell is dense if it holds a crash and, with its eight neighbours, at least
    ``min_crashes``.  Dense cells that touch make up one spot, however long the
    chain.  Crashes are added up per cell first, so a busy crossing is one row.
    """
    checkpoint_root(road_crashes.sparkSession)
    lat, lon = (degree_cell(F.col(name), 2).cast("long") for name in ("lat", "lon"))
    # One number per cell, in the order of latitude and then longitude; a step north adds one to the upper half.
    north = 1 << 32
    placed = road_crashes.select("num_acc", (lat * north + lon + (north >> 1)).alias("cell")).where("cell IS NOT NULL")
    found = lookup(placed.groupBy("num_acc", "cell").agg(F.count(F.lit(1)).alias("crashes")), hurt_people(crash_people), "num_acc", "num_acc", how="left")
    cells = found.groupBy("cell").agg(*map(_total, ("crashes", "killed", "hospitalised"))).checkpoint()

    neighbours = lambda steps: F.explode(F.array(*[F.col("cell") + step for step in steps]))
    around = cells.select(neighbours([y * north + x for y in (-1, 0, 1) for x in (-1, 0, 1)]).alias("near"), "crashes")
    dense = around.groupBy("near").agg(F.sum("crashes").alias("n")).where(F.col("n") >= min_crashes).select("near")
    dense = cells.join(dense, F.col("cell") == F.col("near"), "left_semi").checkpoint()

    links = dense.select(F.col("cell").alias("a"), neighbours([1, north - 1, north, north + 1]).alias("b"))
    spots = connected_components(links.join(dense.select(F.col("cell").alias("b")), "b", "left_semi"))
    named = lookup(dense, spots, "cell", "node", how="left").withColumn("spot", F.coalesce("component", "cell"))
    totals = named.groupBy("spot").agg(F.count(F.lit(1)).alias("cells"), *map(_total, ("crashes", "killed", "hospitalised")))
    return totals.select(
        F.shiftright("spot", 32).cast("int").alias("lat_cell"),
        (F.col("spot").bitwiseAND(north - 1) - (north >> 1)).cast("int").alias("lon_cell"),
        "cells", "crashes", "killed", "hospitalised",
    )


def run_black_spots(spark: SparkSession, root: str, min_crashes: int = 5) -> DataFrame:
    t = tables(spark, root)
    return black_spots(t["road_crashes"], t["crash_people"], min_crashes)


def run_department_map(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return department_map(t["road_crashes"], t["crash_people"])


def run_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing, distinct and repeated values of every column of the four crash files; -1 means unknown."""
    audits = [column_audit(df, missing_number=-1).select(F.lit(name).alias("table_name"), "*") for name, df in tables(spark, root).items()]
    return reduce(DataFrame.unionByName, audits)
