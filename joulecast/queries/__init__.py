"""Predefined analytical queries over a telemetry data directory.

Each query takes a SparkSession and the directory containing the tables in
``schemas.TABLE_SCHEMAS``, and returns a DataFrame. Intermediate output is written to a new
directory under ``spark.checkpoint.dir``. Where a query can be expressed in plain SQL, the matching
``*_sql`` module provides a DuckDB reference implementation, and the tests compare the two.
"""
