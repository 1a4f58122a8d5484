"""Rewrite partitioned Parquet datasets that have grown into many small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.layout import resize
from tidewater.sources.io import read_parquet, write_table


def file_layout(spark: SparkSession, path: str, schema: StructType, by: str) -> DataFrame:
    """Per value of the partition column ``by``: rows, files and the rows of its largest file.

    Only the files' own row counts are read.
    """
    rows = read_parquet(spark, path, schema).select(by, F.col("_metadata.file_path").alias("file"))
    return rows.groupBy(by, "file").agg(F.count(F.lit(1)).alias("n")).groupBy(by).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.max("n").alias("largest")
    )


def _planned(max_rows: int):
    return F.ceil(F.col("rows") / max_rows)


def compact(spark: SparkSession, path: str, schema: StructType, by: str, max_rows: int, staging: str) -> int:
    """Rewrite the partitions of ``path`` whose files are too many or too large; return how many.

    Afterwards no file there holds more than ``max_rows`` rows, and a partition of
    n rows has at most twice the n / ``max_rows`` files that it needs.  Partitions
    that are so already stay untouched.

    The rows are first copied to ``staging``, a new folder.  Unless every
    partition has as many rows there as in its old files, the job stops with an
    error and ``path`` is as it was.  Then the copy replaces the old files by a
    dynamic partition overwrite.  That isn't atomic, so nothing may write to
    ``path`` meanwhile; the copy stays in ``staging`` in case the job is broken off.
    ``schema`` includes ``by``, so values such as "01" stay text.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    poor = file_layout(spark, path, schema, by).where((F.col("files") > 2 * _planned(max_rows)) | (F.col("largest") > max_rows))
    # One row per partition folder.
    plan = {row[by]: row for row in poor.withColumn("planned", _planned(max_rows)).collect()}
    if not plan:
        return 0
    plans = spark.createDataFrame(
        [(value, row["planned"]) for value, row in plan.items()], StructType([schema[by]]).add("_planned", "long")
    ).withColumnRenamed(by, "_value")
    chosen = F.col(by).eqNullSafe(F.col("_value"))
    old = read_parquet(spark, path, schema)
    write_table(old.join(F.broadcast(plans), chosen, "left_semi").select(*schema.names), staging, partition_by=[by])

    copied = {row[by]: row["rows"] for row in file_layout(spark, staging, schema, by).collect()}
    wrong = [value for value, row in plan.items() if copied.get(value) != row["rows"]]
    if wrong or copied.keys() - plan.keys():
        raise RuntimeError(f"the copy in {staging} differs from {path} in {by} {wrong[:5]}; nothing was replaced")

    # A partition with k planned files goes to k places or fewer.  Each place fills its files up,
    # so it adds one file at most that isn't full.
    copy = read_parquet(spark, staging, schema).withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    placed = copy.join(F.broadcast(plans), chosen).withColumn("_place", F.pmod("_row", F.col("_planned")))
    tasks = min(sum(row["planned"] for row in plan.values()), 100_000)
    dealt = resize(placed, tasks, by=[by, "_place"]).select(*schema.names)
    writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", max_rows)
    writer.partitionBy(by).parquet(path)
    return len(plan)
