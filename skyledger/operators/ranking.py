"""Skew-resistant row numbers, lags and medians within groups of any size.

A window function sends a whole group to one task. Here the rows are range-partitioned on both the
key and sort columns, so a large group spans as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.ordering import sort_columns
from skyledger.functions.sql_text import quoted
from skyledger.operators.joins import join_null_safe
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import checkpoint


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rank_col: str = "rank",
    size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, or across all rows if there are no keys.

    ``size_col`` optionally names an extra column for the number of rows that share the key.
    """
    # Sort by input partition ID last so that exact duplicates can also be split across partitions.
    sort_cols = sort_columns([*keys, *order_by, "_origin"])
    sorted_df = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _slot",
        )
        .drop("_origin")
    )

    # Aggregate by partition and key first, so each window sees only one row per partition.
    counts_df = aggregate(
        sorted_df, ["_part", *keys], _length="count(*)", _first_slot="min(_slot)"
    )
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("_length").over(window.orderBy("_part"))
    offsets_df = counts_df.select(
        "_part",
        *keys,
        (cumulative_count - F.expr("_length + _first_slot - 1")).alias("_offset"),
        F.sum("_length").over(window).alias("_group_size"),
    )
    if not keys:
        # Only one row per partition, but Spark would detect that only after shuffling both sides.
        offsets_df = F.broadcast(offsets_df)
    rank_exprs = [
        f"_slot + _offset AS {rank_col}",
        *([f"_group_size AS {size_col}"] if size_col else []),
    ]
    joined_df = join_null_safe(sorted_df, offsets_df, ["_part", *keys], "inner")
    return joined_df.selectExpr(*map(quoted, df.columns), *rank_exprs)


def lag_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Mapping[str, str],
) -> DataFrame:
    """Add values from the previous row per key. ``lag_cols`` maps source columns to new names."""
    ranked_df = rank_within(df, keys, order_by, "_rank")
    lagged_df = ranked_df.selectExpr(
        *keys,
        "_rank + 1 AS _rank",
        *(f"{name} AS {alias}" for name, alias in lag_cols.items()),
    )
    return join_null_safe(ranked_df, lagged_df, [*keys, "_rank"], "left").drop("_rank")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_sql: str, output_col: str
) -> DataFrame:
    """Compute an expression's median per key, averaging the two middle values for even counts."""
    values_df = df.selectExpr(*keys, f"{value_sql} AS _value").filter(
        "_value IS NOT NULL"
    )
    ranked_df = rank_within(values_df, keys, ["_value"], "_rank", "_size")
    middle_df = ranked_df.filter("abs(2 * _rank - _size - 1) <= 1")
    return middle_df.groupBy(*keys).agg(F.avg("_value").alias(output_col))
