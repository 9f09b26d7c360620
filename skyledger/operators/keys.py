"""Per-key selection and aggregation. Rows are reduced before the shuffle to avoid hot-key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.ordering import sort_columns, sort_key_sql
from skyledger.functions.sql_text import struct_sql


def aggregate(
    rows: DataFrame, keys: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Compute named SQL aggregates per key, or over the whole table if no keys are given."""
    columns = [
        F.expr(f"{expression} AS {name}") for name, expression in aggregates.items()
    ]
    return rows.groupBy(*keys).agg(*columns)


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return each key's first row in the given order, plus any SQL aggregates over all its rows.

    Uses an aggregation rather than a window, so it also works on streaming DataFrames.
    """
    values = struct_sql(name for name in rows.columns if name not in keys)
    first = f"min_by({values}, {sort_key_sql(order_by)})"
    return aggregate(rows, keys, _first=first, **aggregates).select(
        *keys, "_first.*", *aggregates
    )


def get_top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str = "_rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1.

    Spark applies the limit in every input partition before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000). To number all rows, use
    ``ranking.rank_within``.
    """
    window = Window.partitionBy(*keys).orderBy(*sort_columns(order_by))
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {n}"
    )


def summarise_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return one row with the distinct and duplicate key counts and the maximum rows per key."""
    summary_df = aggregate(
        aggregate(rows, [key], n_rows="count(*)"),
        n_keys="count(*)",
        n_repeated_keys="count_if(n_rows > 1)",
        max_rows_per_key="coalesce(max(n_rows), 0)",
    )
    return summary_df.select(F.lit(key).alias("key_name"), "*")


def get_distinct_keys(rows: DataFrame, key: str, condition: str) -> DataFrame:
    """Return the distinct keys of rows that satisfy the condition. Null counts as one key."""
    return rows.filter(condition).select(key).distinct()
