"""Reading and writing tables: files, databases and keyed upserts."""

from tidewater.sources.io import (
    load_table,
    read_csv,
    read_jdbc,
    read_json,
    read_orc,
    read_parquet,
    write_results,
    write_table,
)

__all__ = [
    "load_table",
    "read_csv",
    "read_jdbc",
    "read_json",
    "read_orc",
    "read_parquet",
    "write_results",
    "write_table",
]
