"""A shared sort order specification for sorts and aggregations.

A sort order is a sequence of SQL expressions, each sorted ascending with nulls last. Negate a
numeric expression to sort it descending, as in ``("-effexptm", "file")``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert a sort order to columns for a DataFrame or window ``orderBy``."""
    return [F.expr(expr).asc_nulls_last() for expr in order_by]


def sort_key_sql(order_by: Sequence[str]) -> str:
    """Build a struct sort key for ``min`` and ``min_by``; the first row has the smallest key."""
    return f"struct({', '.join(f'({expr}) IS NULL, {expr}' for expr in order_by)})"
