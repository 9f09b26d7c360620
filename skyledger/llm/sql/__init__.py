"""Brute-force DuckDB implementations of the corpus queries that are fully expressible in SQL."""

from pathlib import Path

SQL_FOLDER = Path(__file__).parent
