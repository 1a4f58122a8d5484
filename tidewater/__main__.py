"""Run one report from the command line and write its rows as Parquet.

    python -m tidewater taxi zone_tips /data/tables /data/out/zone_tips
    python -m tidewater --list

The report is ``tidewater.plans.<module>.run_<report>``; it reads its tables
from ``<tables>/<table>.parquet``.  The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys

MODULES = [m.name for m in pkgutil.iter_modules(importlib.import_module("tidewater.plans").__path__) if not m.name.endswith("_sql")]


def reports() -> dict[str, list[str]]:
    """Report names per plans module."""
    out = {}
    for name in MODULES:
        module = importlib.import_module(f"tidewater.plans.{name}")
        found = sorted(a[len("run_"):] for a in dir(module) if a.startswith("run_") and a != "run_medallion")
        if found:
            out[name] = found
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater", description="Run a report and write it as Parquet.")
    parser.add_argument("module", nargs="?", help="plans module, e.g. taxi")
    parser.add_argument("report", nargs="?", help="report name, e.g. zone_tips")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the available reports")
    args = parser.parse_args(argv)
    if args.list:
        for module, names in reports().items():
            print(f"{module}: {', '.join(names)}")
        return 0
    if not all([args.module, args.report, args.tables, args.output]):
        parser.error("module, report, tables and output are required")
    if args.module not in MODULES:
        parser.error(f"unknown module {args.module!r}")
    job = getattr(importlib.import_module(f"tidewater.plans.{args.module}"), f"run_{args.report}", None)
    if job is None:
        parser.error(f"unknown report {args.report!r} in {args.module}")

    from pyspark.sql import SparkSession

    from tidewater.sources.io import write_table

    spark = SparkSession.builder.appName(f"tidewater-{args.module}-{args.report}").getOrCreate()
    write_table(job(spark, args.tables), args.output, "parquet")
    return 0


if __name__ == "__main__":
    sys.exit(main())
