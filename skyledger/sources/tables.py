"""Read input tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder``, stored as a single file or a directory of files."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
