"""Predefined queries over a directory of Parquet tables, each taking ``(spark, data_dir)``.

Queries that write tables use a new warehouse in the session's shared scratch directory. The tests
check the results against the brute-force DuckDB reference queries in ``sql/``.
"""
