"""Tables written once in the shared work folder and read back, and files beside them."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from tidewater.workspace import fresh_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its own tasks, and nothing above is computed twice.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a URI as Spark writes it (``file:/a``) or of a plain path."""
    return fs.FileSystem.from_uri(path.replace(":/", ":///", 1) if ":/" in path and "://" not in path else path)
