"""Change detection between versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.sql_text import struct_sql
from skyledger.operators.joins import join_null_safe
from skyledger.operators.keys import aggregate


def diff_by_key(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` keys. Keys must be unique on each side.

    Values are returned in the ``old`` and ``new`` structs, null where that side lacks the key.
    """
    before = old.selectExpr(*keys, f"{struct_sql(value_cols)} AS old")
    after = new.selectExpr(*keys, f"{struct_sql(value_cols)} AS new")
    change_type_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    changes = join_null_safe(before, after, keys, "full").filter("NOT old <=> new")
    return changes.selectExpr("*", f"{change_type_sql} AS change_type")


def count_changes(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Diff tables without a key, returning each combination of values whose row count changed."""
    combined = before.selectExpr(*columns, "false AS _is_after").union(
        after.selectExpr(*columns, "true AS _is_after")
    )
    counts = aggregate(
        combined,
        columns,
        n_before="count_if(NOT _is_after)",
        n_after="count_if(_is_after)",
    )
    return counts.filter("n_before != n_after")


def get_new_or_changed_rows(
    snapshots: DataFrame, key: str, version_col: str, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose key was absent or had different values in the previous version.

    ``version_col`` must increment by one, with at most one row per key and version. This also
    bounds the window partition size here and in ``build_validity_ranges``.
    """
    return (
        _flag_range_starts(snapshots, key, version_col, value_cols)
        .filter("_starts")
        .drop("_starts")
    )


def build_validity_ranges(
    snapshots: DataFrame, key: str, version_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive versions with equal values into ``valid_from``/``valid_to`` ranges."""
    window = Window.partitionBy(key).orderBy(version_col)
    valid_from = F.max(F.expr(f"IF(_starts, {version_col}, NULL)")).over(window)
    with_valid_from = _flag_range_starts(
        snapshots, key, version_col, value_cols
    ).withColumn("valid_from", valid_from)
    return aggregate(
        with_valid_from,
        [key, "valid_from", *value_cols],
        valid_to=f"max({version_col})",
    )


def _flag_range_starts(
    snapshots: DataFrame, key: str, version_col: str, value_cols: Sequence[str]
) -> DataFrame:
    def build_state(version_sql: str) -> Column:
        return F.struct(F.expr(version_sql).alias("at"), *value_cols)

    previous = F.lag(build_state(f"{version_col} + 1")).over(
        Window.partitionBy(key).orderBy(version_col)
    )
    return snapshots.withColumn(
        "_starts", ~build_state(version_col).eqNullSafe(previous)
    )
