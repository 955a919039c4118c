"""Batch jobs and reports, organised into one package per subject area.

In each package, the topic modules transform DataFrames or update tables, and `queries` runs them
against a dataset folder. Each query takes `(spark, data_dir)`, plus `out_dir` if it writes tables.
The `sql` folder contains equivalent DuckDB queries that the tests use as reference implementations.
"""
