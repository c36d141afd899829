"""Predefined queries on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that publish data write to a new store in the cluster's shared directory and return what
they read back, so they never touch a production store. The ``sql`` directory holds reference DuckDB
SQL for the queries with exact results, which the tests compare against.
"""
