"""tidewater: raw files to finished results on Apache Spark.

The library is a set of plain ``DataFrame -> DataFrame`` functions grouped by
role:

* :mod:`tidewater.sources` reads and writes tables (Parquet, CSV, JSON, ORC,
  text, JDBC) and applies keyed upserts to partitioned Parquet.
* :mod:`tidewater.functions` holds column expressions: exact rounding, money
  sums, safe ratios, durations, calendar parts, JSON field extraction, UDFs.
* :mod:`tidewater.operators` holds reusable relational building blocks:
  cleaning, joins, aggregates, windows, distributed ranking and
  positions, text splitting, layout and caching, model fitting.
* :mod:`tidewater.plans` composes those into the analyses of each data family
  (taxi trips, property transfers, road crashes, film ratings, bike stations).
* :mod:`tidewater.streaming` runs the incremental file-stream jobs.

Everything is lazy until a sink or an explicit action; nothing is collected to
the Spark driver except bounded, aggregated values.

``python -m tidewater --list`` lists the reports; ``python -m tidewater
<module> <report> <tables> <output>`` runs one and writes it as Parquet.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
