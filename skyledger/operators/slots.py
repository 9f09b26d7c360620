"""Salted bucket joins that avoid shuffling wide rows.

Bucketing by the join key itself would put a hot key in one task, and Spark does not use buckets
for null-safe joins. Rows are therefore bucketed by a salted hash of the key (``SLOT``), with
several salts per hot key. The salt columns stay valid while the key's string value is unchanged.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from skyledger.functions.sql_text import quoted
from skyledger.operators.joins import estimate_key_counts, find_hot_keys
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import stage

SLOT, N_SLOTS = "_key_slot", "_n_key_slots"

# Each bucket is sorted in memory by one task. Smaller buckets are used only to avoid idle cores.
ROWS_PER_BUCKET = 300_000
MIN_ROWS_PER_BUCKET = 50_000
# Spark's default bucket limit.
MAX_BUCKETS = 100_000

_KEY_HASH_COLUMN = "_key_digest"


def with_salt(df: DataFrame, key: str, n_buckets: int | None = None) -> DataFrame:
    """Add the salted key and the key's salt count, unless the DataFrame is already salted.

    Does not repartition. ``n_buckets`` is stored as column metadata for the write, and defaults
    to a value based on the row count.
    """
    if has_salt(df):
        return df
    unsalted_df = drop_salt(df)
    hashed_df = _with_key_hash(unsalted_df, key)
    key_counts = stage(
        estimate_key_counts(hashed_df, [_KEY_HASH_COLUMN]), n_facts="sum(_n_facts)"
    )
    joined_df = hashed_df.join(
        F.broadcast(find_hot_keys(key_counts.rows, [_KEY_HASH_COLUMN])),
        _KEY_HASH_COLUMN,
        "left",
    )

    hashable_types = NumericType | StringType
    hash_cols = [
        quoted(f.name)
        for f in unsalted_df.schema
        if isinstance(f.dataType, hashable_types)
    ]
    n_salts = F.expr("coalesce(_n_slices, 1L)")
    salted_key = F.xxhash64(
        _KEY_HASH_COLUMN,
        F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), n_salts),
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = n_buckets or _choose_bucket_count(
        key_counts.metrics["n_facts"] or 0, n_cores
    )
    return joined_df.select(
        *map(quoted, unsalted_df.columns),
        salted_key.alias(SLOT, metadata={"n_buckets": n_buckets}),
        n_salts.alias(N_SLOTS),
    )


def drop_salt(df: DataFrame) -> DataFrame:
    """Drop the salt columns."""
    return df.drop(SLOT, N_SLOTS)


def has_salt(df: DataFrame) -> bool:
    """Return whether the DataFrame comes from ``with_salt`` or a read that preserves bucketing."""
    return SLOT in df.columns and "n_buckets" in df.schema[SLOT].metadata


def get_bucket_count(df: DataFrame) -> int:
    """Return the current or target bucket count of a salted DataFrame."""
    return df.schema[SLOT].metadata["n_buckets"]


def bucketed_lookup_join(
    facts_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Perform the equivalent of ``lookup_join`` for facts salted by ``key``.

    Lookup rows are replicated for every salt of their key. Facts read from a bucketed table are
    neither shuffled nor sorted, however large the lookup is. Other facts are shuffled into buckets.
    """
    skewed_df = _with_key_hash(facts_df.filter(f"{N_SLOTS} > 1"), key)
    hot_keys_df = aggregate(skewed_df, [_KEY_HASH_COLUMN], _n_slices=f"max({N_SLOTS})")
    replicated_df = (
        _with_key_hash(lookup_df, key)
        .join(F.broadcast(hot_keys_df), _KEY_HASH_COLUMN, "left")
        .withColumn(
            "_slice", F.expr("explode(sequence(0L, coalesce(_n_slices, 1L) - 1))")
        )
        .withColumn("_right_slot", F.xxhash64(_KEY_HASH_COLUMN, "_slice"))
        .withColumnRenamed(key, "_right_key")
        .drop(_KEY_HASH_COLUMN, "_n_slices", "_slice")
    )
    # Avoid <=> here: Spark would treat it as a join key and shuffle both sides.
    left_key = quoted(key)
    keys_match = (
        f"coalesce({left_key} = _right_key, {left_key} IS NULL AND _right_key IS NULL)"
    )
    condition = F.expr(f"{SLOT} = _right_slot AND {keys_match}")
    return facts_df.join(replicated_df.hint("shuffle_hash"), condition, how).drop(
        "_right_slot", "_right_key"
    )


def _with_key_hash(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(_KEY_HASH_COLUMN, F.expr(f"xxhash64(string({quoted(key)}))"))


def _choose_bucket_count(n_rows: float, n_cores: int) -> int:
    target_parallelism = min(n_cores, round(n_rows / MIN_ROWS_PER_BUCKET))
    # Spark does not recognise a single-bucket table as already partitioned.
    return min(
        max(2, target_parallelism, math.ceil(n_rows / ROWS_PER_BUCKET)), MAX_BUCKETS
    )
