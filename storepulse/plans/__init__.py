"""Batch jobs and reports.

Each takes a SparkSession and ``source``, the folder containing the input tables, and returns a DataFrame. Jobs that
write data also take ``output``, which defaults to a new folder under ``spark.checkpoint.dir``.
The ``sql`` folder contains DuckDB reference queries for the exact results, which the tests compare against.
"""
