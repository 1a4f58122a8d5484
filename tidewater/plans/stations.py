"""Bike-station feeds: raw JSON documents flattened to one row per station.

``station_status`` documents arrive every few minutes and may repeat or be
cut off; ``station_info`` documents describe the stations and change slowly.
Invalid documents are set aside with their fetch time rather than failing
the job.  The latest entry per station is a partial aggregate (``max`` over
a struct led by the fetch time), so no station's history is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.numeric import half_up
from tidewater.functions.temporal import epoch_to_wall_clock
from tidewater.functions.variant import count_field, elements, field, keyed_value, parse
from tidewater.operators.asof import asof_join
from tidewater.operators.clean import dedup
from tidewater.operators.relational import lookup
from tidewater.sources.io import load_table, write_table
from tidewater.workspace import fresh_dir


def tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, root, "station_status"), load_table(spark, root, "station_info")


def split_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document with a parsed ``doc`` column, and the distinct invalid ones.

    An invalid body parses to a NULL ``doc``, which yields no station entry,
    so the first frame needs no filter; the second holds the invalid documents
    for quarantine, and only their bodies are shuffled to remove repeats.
    """
    parsed = docs.withColumn("doc", parse("body"))
    return parsed, dedup(parsed.where(F.col("doc").isNull()).drop("doc"))


def status_entries(valid: DataFrame, *identity: Column) -> DataFrame:
    """One typed row per (document, station entry) of valid status documents.

    ``identity`` columns of the document come first, followed by the entry's
    ``place`` in it, if any are given.
    """
    updated = epoch_to_wall_clock(field("doc", "$.lastUpdatedOther", "long")).alias("last_updated")
    stations = F.posexplode(elements("doc", "$.data.stations")).alias("place", "e")
    rows = valid.select(*identity, "fetched_at", updated, stations)
    return rows.select(
        *(rows.columns[: len(identity)] + ["place"] if identity else []),
        "fetched_at",
        "last_updated",
        field("e", "$.station_id", "long").alias("station_id"),
        field("e", "$.stationCode", "string").alias("station_code"),
        field("e", "$.num_bikes_available", "int").alias("bikes"),
        keyed_value("e", "$.num_bikes_available_types", "mechanical", "int").alias("mechanical"),
        keyed_value("e", "$.num_bikes_available_types", "ebike", "int").alias("ebike"),
        field("e", "$.num_docks_available", "int").alias("docks"),
        field("e", "$.is_installed", "int").alias("is_installed"),
        field("e", "$.is_renting", "int").alias("is_renting"),
        epoch_to_wall_clock(field("e", "$.last_reported", "long")).alias("last_reported"),
    )


def flatten(status_docs: DataFrame) -> DataFrame:
    """Valid status documents flattened to one row per station per document.

    A document that arrives again counts once.  Repeats are removed from the
    typed entries, known by a digest of their document, so that no JSON body is
    shuffled.
    """
    valid, _ = split_documents(status_docs)
    entries = status_entries(valid, F.col("feed"), F.sha2("body", 256).alias("digest"))
    return dedup(entries).drop("feed", "digest", "place")


def info_entries(info_docs: DataFrame) -> DataFrame:
    """One typed row per (description document, station entry)."""
    parsed = info_docs.withColumn("doc", parse("body"))
    rows = parsed.select("fetched_at", F.explode(elements("doc", "$.data.stations")).alias("e"))
    return rows.select(
        "fetched_at",
        field("e", "$.station_id", "long").alias("station_id"),
        field("e", "$.stationCode", "string").alias("station_code"),
        field("e", "$.name", "string").alias("name"),
        field("e", "$.lat", "double").alias("lat"),
        field("e", "$.lon", "double").alias("lon"),
        count_field("e", "$.capacity").alias("capacity"),
        field("e", "$.rental_methods", "array<string>").alias("rental_methods"),
    )


def latest_per_station(entries: DataFrame, cols: list[str]) -> DataFrame:
    """Per station_id, the listed columns from its entry with the latest fetched_at."""
    best = F.max(F.struct("fetched_at", *cols)).alias("_b")
    return entries.groupBy("station_id").agg(best).select("station_id", "_b.*")


STATUS_COLUMNS = ["station_code", "bikes", "ebike", "docks", "last_reported"]


def availability(status_docs: DataFrame, info_docs: DataFrame) -> DataFrame:
    """Latest status of every station seen in a status entry, with its latest description."""
    status = latest_per_station(flatten(status_docs), STATUS_COLUMNS)
    info = latest_per_station(info_entries(info_docs), ["name", "capacity"]).select("station_id", "name", "capacity")
    joined = lookup(status, info.withColumnRenamed("station_id", "_sid"), "station_id", "_sid", how="left")
    return joined.select("station_id", "station_code", "name", "capacity", "bikes", "ebike", "docks", "last_reported", "fetched_at")


def run_flatten(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Flatten the status feed; invalid documents are written to ``quarantine``."""
    status, _ = tables(spark, root)
    _, invalid = split_documents(status)
    write_table(invalid.select("fetched_at", "feed", "body"), quarantine or fresh_dir(spark, "station-quarantine"), "parquet")
    return flatten(status)


def run_info_fields(spark: SparkSession, root: str) -> DataFrame:
    return info_entries(tables(spark, root)[1])


def run_availability(spark: SparkSession, root: str) -> DataFrame:
    return availability(*tables(spark, root))


def daily_empty(status_docs: DataFrame) -> DataFrame:
    """Per station and day: status snapshots, mean bikes available (2 dp) and
    the percent of snapshots with no bike (2 dp, over snapshots that report a
    count)."""
    entries = flatten(status_docs).withColumn("day", F.to_date("fetched_at"))
    return entries.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("snapshots"),
        half_up(F.avg("bikes"), 2).alias("mean_bikes"),
        half_up(F.try_divide(F.count(F.when(F.col("bikes") == 0, F.lit(1))) * F.lit(100.0), F.count("bikes")), 2).alias("empty_pct"),
    )


def run_daily_empty(spark: SparkSession, root: str) -> DataFrame:
    return daily_empty(tables(spark, root)[0])


def empty_spells(status_docs: DataFrame, info_docs: DataFrame) -> DataFrame:
    """Every unbroken run of readings without a bike, per station, with its latest name.

    A spell ends at the station's next reading with a bike, so one that is still
    going on has no end.  One station's readings are ordered in one task: they
    grow with time, not with the number of stations.
    """
    readings = flatten(status_docs).where(F.col("bikes").isNotNull()).select("station_id", "fetched_at", "bikes")
    order = Window.partitionBy("station_id").orderBy("fetched_at", "bikes")
    placed = readings.withColumns(
        {
            "place": F.row_number().over(order),
            "next_at": F.lead("fetched_at").over(order),
            "run": F.count(F.when(F.col("bikes") != 0, F.lit(1))).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    spells = placed.where(F.col("bikes") == 0).groupBy("station_id", "run").agg(
        F.min("fetched_at").alias("started_at"), F.max_by("next_at", "place").alias("ended_at"), F.count(F.lit(1)).alias("readings")
    )
    names = latest_per_station(info_entries(info_docs), ["name"]).select(F.col("station_id").alias("_sid"), "name")
    named = lookup(spells, names, "station_id", "_sid", how="left")
    minutes = half_up(F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / 60e6, 1)
    return named.select("station_id", "name", "started_at", "ended_at", "readings", minutes.alias("minutes"))


def run_empty_spells(spark: SparkSession, root: str) -> DataFrame:
    return empty_spells(*tables(spark, root))


def fill_history(status_docs: DataFrame, info_docs: DataFrame) -> DataFrame:
    """How full every station was at each reading, by the description that was valid then.

    A later new name or capacity doesn't change earlier rows.  A reading older
    than any description of its station keeps nulls.
    """
    readings = flatten(status_docs).select("station_id", "fetched_at", "bikes")
    described = asof_join(readings, info_entries(info_docs), "station_id", "fetched_at", ["name", "capacity"], "described_at")
    filled = F.when(F.col("capacity") > 0, half_up(F.col("bikes") * F.lit(100.0) / F.col("capacity"), 1))
    return described.select("station_id", "fetched_at", "described_at", "name", "capacity", "bikes", filled.alias("fill_pct"))


def run_fill_history(spark: SparkSession, root: str) -> DataFrame:
    return fill_history(*tables(spark, root))
