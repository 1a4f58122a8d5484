"""Analyses of each data family, built from the operators.

* :mod:`taxi` trip reports; :mod:`sql` the SQL-text forms; :mod:`formats`
  format copies and alternative sources; :mod:`tip_model` the tip regression.
* :mod:`property` property transfers; :mod:`crashes` road crashes;
  :mod:`films` film ratings and recommendations; :mod:`tags` tag words;
  :mod:`stations` bike-station feeds.
* Each ``*_sql`` module holds DuckDB statements of the reports beside it,
  used by the tests as an independent check.

Every report has a ``run_<report>(spark, folder)`` job that reads the tables
it needs from ``folder/<table>.parquet``.
"""
