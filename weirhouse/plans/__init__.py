"""Predefined batch jobs for a messaging data lake.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Each ``x_sql`` module contains the DuckDB
reference queries that the tests use to verify the jobs in ``x``.
"""
