"""The named analytic jobs.

Each job is a function ``(spark, data_dir, **parameters) -> DataFrame`` that reads the
source tables below ``data_dir`` and returns its result lazily. The DataFrame-level
core of every job is a separate function, so the same logic runs on inline test rows
and, where Spark allows it, on streaming DataFrames. Reference SQL written for DuckDB
sits beside the jobs whose result SQL can state; the tests compare the two.
"""
