"""Runnable jobs.

A job is a function ``(spark, data_dir, ...) -> DataFrame``. Jobs that write tables also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A job module's
companion ``<module>_sql`` provides DuckDB reference queries for testing its deterministic results.
"""
