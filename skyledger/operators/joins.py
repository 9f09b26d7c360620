"""Null-safe equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skyledger.functions.sql_text import quoted
from skyledger.operators.staging import SizedFrame, checkpoint, stage

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_SLICE = 50_000
MAX_SALT_BUCKETS = 250_000
# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Expected rows per salt bucket in the sample used to estimate key counts.
_SAMPLED_ROWS_PER_SALT_BUCKET = 100


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe key equality."""
    right_aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | SizedFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    rows_per_key: str | None = None,
    costly_facts: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup with few rows per key, using null-safe keys.

    The lookup's size is measured first. If it is within the broadcast threshold, it is broadcast
    and the facts are not shuffled. Otherwise each hot key is salted, and only that key's lookup
    rows are replicated to its salt buckets. ``how`` is ``left``, ``inner``, ``left_semi`` or
    ``left_anti``.

    Detecting hot keys takes an extra scan of the fact keys, unless ``rows_per_key`` names a lookup
    column holding their counts. Set ``costly_facts`` to checkpoint the facts before that scan.
    """
    if not isinstance(lookup, SizedFrame):
        lookup = stage(lookup)
    if lookup.fits_broadcast:
        return join_null_safe(facts, F.broadcast(lookup.rows), keys, how)

    if rows_per_key:
        counts = lookup.rows.select(*keys, F.col(rows_per_key).alias("_n_facts"))
    else:
        facts = checkpoint(facts) if costly_facts else facts
        counts = estimate_key_counts(facts, keys)
    hot_keys = F.broadcast(find_hot_keys(counts, keys))
    with_bucket_counts = (
        join_null_safe(side, hot_keys, keys, "left") for side in (facts, lookup.rows)
    )
    return _salted_join(*with_bucket_counts, keys, how)


def lookup_join_with_counts(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Run a left ``lookup_join`` where both tables hold the fact count per key in column ``count``.

    Each side derives the number of salt buckets itself, so no scan is needed to detect hot keys.
    """
    staged_lookup = stage(lookup)
    if staged_lookup.fits_broadcast:
        return join_null_safe(facts, staged_lookup.hinted.drop(count), keys, "left")
    n_buckets = F.expr(f"least(ceil({count} / {ROWS_PER_SLICE}), {MAX_SALT_BUCKETS})")
    lookup = staged_lookup.rows.withColumn("_n_slices", n_buckets).drop(count)
    return _salted_join(facts.withColumn("_n_slices", n_buckets), lookup, keys, "left")


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into hot keys (too large for one task) and the rest, without shuffling them."""
    hot_keys = F.broadcast(
        find_hot_keys(estimate_key_counts(rows, keys), keys).select(*keys)
    )
    return tuple(
        join_null_safe(rows, hot_keys, keys, how) for how in ("left_semi", "left_anti")
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with ``_n_slices`` salt buckets per key (one if null), replicating the lookup rows."""
    n_buckets_sql = "coalesce(_n_slices, 1)"
    salted_facts = facts.withColumn(
        "_slice", F.expr(f"pmod({_salt_hash_sql(facts)}, {n_buckets_sql})")
    )
    replicated_lookup = lookup.withColumn(
        "_slice", F.expr(f"explode(sequence(0L, {n_buckets_sql} - 1))")
    )
    joined = join_null_safe(
        salted_facts.drop("_n_slices"),
        replicated_lookup.drop("_n_slices"),
        [*keys, "_slice"],
        how,
    )
    return joined.drop("_slice")


def estimate_key_counts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate rows per key from a sample. This only sizes salt buckets; every row is joined."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / ROWS_PER_SLICE)
    sampled = facts.select(*keys).sample(fraction, seed=0)
    return sampled.groupBy(*keys).agg((F.count("*") / fraction).alias("_n_facts"))


def find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the salt bucket count per hot key, checkpointed so that both join sides agree."""
    n_buckets = F.expr(
        f"least(ceil(max(_n_facts) / {ROWS_PER_SLICE}), {MAX_SALT_BUCKETS}) AS _n_slices"
    )
    hot_keys = (
        counts.filter(f"_n_facts > {ROWS_PER_SLICE}").groupBy(*keys).agg(n_buckets)
    )
    return checkpoint(hot_keys.orderBy(F.desc("_n_slices")).limit(MAX_HOT_KEYS))


def _salt_hash_sql(facts: DataFrame) -> str:
    """Build a salt hash that is stable on task retry but spreads duplicate rows by partition id."""
    numeric_cols = [
        quoted(f.name) for f in facts.schema if isinstance(f.dataType, NumericType)
    ]
    return f"xxhash64({', '.join(['spark_partition_id()', *numeric_cols])})"
