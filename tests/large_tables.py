"""Helpers for testing large-table code paths on small datasets."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import joins
from skyledger.session import session_settings


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable auto-broadcast and AQE coalescing and use a 20-row hot key threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings), patch.object(joins, "ROWS_PER_SLICE", 20):
        yield


def count_shuffles(df: DataFrame, column: str) -> int:
    """Count the shuffles in the physical plan whose input includes ``column``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan.getvalue()))


@contextmanager
def shuffles_per_write(spark: SparkSession, column: str) -> Iterator[list[int]]:
    """Record ``count_shuffles`` for each DataFrame with ``column`` written inside the block."""
    df_class, counts = type(spark.range(1)), []
    original_write = df_class.write.fget

    def record_write(df: DataFrame):
        if column in df.columns:
            counts.append(count_shuffles(df, column))
        return original_write(df)

    with patch.object(df_class, "write", property(record_write)):
        yield counts
