"""File and database readers and writers.

Text formats lose information by default: CSV writers trim spaces, and CSV
and JSON cut timestamps to milliseconds.  These helpers set the options that
make a write followed by a read with the same schema lossless: spaces kept,
microsecond timestamp formats on both sides, nulls as empty CSV fields.  The
one thing CSV cannot keep apart is an empty text from a NULL: with nulls as
empty fields, both read back as NULL (JSON and Parquet keep them apart).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Microsecond timestamp patterns used for every text write and read.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_TEXT_TIME_OPTIONS = {
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}

_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',  # a quote inside a field is doubled, as other readers expect
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TEXT_TIME_OPTIONS,
}


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_parquet(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read Parquet from a path, glob or list of paths.

    With ``merge_schema`` the file footers are reconciled, so columns that only
    later files carry read as NULL for the older ones.  A declared ``schema``
    also fixes the type of partition columns (a department "01" stays text).
    """
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    header: bool = True,
    sep: str = ",",
    encoding: str = "UTF-8",
    date_format: str | None = None,
    keep: Sequence[str] | None = None,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read CSV with a header.

    Without a ``schema`` the types are inferred, which costs an extra pass over
    the data.  With one, the file's header is checked against the schema's
    names (``enforceSchema`` off), so columns bind by name rather than
    silently by position.  ``keep`` projects the result; Spark then parses
    only those columns.  Use ``encoding="ISO-8859-1"`` for Latin-1 files.
    """
    reader = (
        spark.read.option("header", str(header).lower())
        .option("sep", sep)
        .option("encoding", encoding)
        .option("mode", mode)
        .option("multiLine", "false")
        .option("escape", '"')
        .options(**_TEXT_TIME_OPTIONS)
    )
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    df = reader.csv(path)
    return df.select(*keep) if keep else df


def read_json(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read JSON lines (or whole-file documents with ``multi_line``)."""
    reader = spark.read.options(**_TEXT_TIME_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_orc(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read ORC files."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.orc(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a database table, split into ``partitions`` ranges of ``column``.

    Spark issues one query per range; the first and last ranges are open, so
    rows outside ``[lower, upper]`` are still read exactly once.
    """
    props = dict(properties or {})
    if column is None or partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=int(lower),
        upperBound=int(upper),
        numPartitions=int(partitions),
        properties=props,
    )


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    *,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
    compression: str | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
) -> None:
    """Write a table as parquet, csv, json, orc or text.

    ``mode`` is one of errorifexists (the default: fail on an existing path),
    ignore, append or overwrite.  Text formats are written losslessly (see the
    module docstring).  ``partition_by`` writes one folder per value.
    """
    if partition_by:
        # Rebalance on the partition columns: one task per folder when rows are
        # few, several when a value is hot, instead of a file per task and folder.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        writer.options(**_CSV_WRITE_OPTIONS).option("sep", sep).option("encoding", encoding).csv(path)
    elif fmt == "json":
        writer.options(**_TEXT_TIME_OPTIONS).json(path)
    elif fmt in ("parquet", "orc", "text"):
        getattr(writer, fmt)(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def write_results(
    results: Mapping[str, DataFrame],
    root: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    large: Sequence[str] = (),
) -> dict[str, str]:
    """Write each named result under ``root/<name>``; returns each path.

    Bounded results (aggregates per zone, top-k lists) are written as one
    file after the work is done, in one last task.  Results named in ``large`` grow with the
    data (one row per user, say) and keep their partitions, which adaptive
    execution sizes, instead of passing through one task.
    """
    paths = {}
    for name, df in results.items():
        path = f"{root.rstrip('/')}/{name}"
        write_table(df if name in large else df.repartition(1), path, fmt, mode=mode)
        paths[name] = path
    return paths
