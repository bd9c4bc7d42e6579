"""Predefined queries on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the initial delivery as ``<source>_raw.parquet`` and, for update queries, a
follow-up delivery as ``<source>_update.parquet``. Queries that can be expressed in plain SQL have
a reference ``.sql`` file alongside them, and the tests check that both produce the same result.
"""
