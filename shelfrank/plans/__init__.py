"""Batch jobs that read input tables, apply operators and write any persistent outputs.

A job is called as ``job(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each job module's ``*_sql`` counterpart holds equivalent DuckDB reference queries for the tests.
"""
