"""Streaming latest status per bike station from arriving feed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.stations import status_entries
from tidewater.functions.variant import parse
from tidewater.sources import schemas
from tidewater.streaming.files import last_emission, read_file_stream, run_batches

LATEST_COLUMNS = ["bikes", "docks", "last_reported"]


def latest_status(stream: DataFrame) -> DataFrame:
    """Per station, the entry of the latest valid document listing it.

    Invalid documents parse to NULL and contribute no entry; a repeated
    document yields the same maximum, so it changes nothing.
    """
    entries = status_entries(stream.withColumn("doc", parse("body")))
    best = F.max(F.struct("fetched_at", *LATEST_COLUMNS)).alias("_b")
    return entries.groupBy("station_id").agg(best).select("station_id", *[F.col(f"_b.{c}").alias(c) for c in LATEST_COLUMNS], F.col("_b.fetched_at").alias("fetched_at"))


def run_latest_status(spark: SparkSession, src: str, out: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Process every available document file; returns the latest status per station."""
    stream = read_file_stream(spark, src, schemas.FEED_DOCUMENTS, files_per_batch)
    run_batches(latest_status(stream), "update", out, checkpoint)
    return last_emission(spark, out, ["station_id"]).select("station_id", *LATEST_COLUMNS, "fetched_at")
