"""Helpers for building SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_sql(text: str) -> str:
    """Format a SQL string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_sql(value: float) -> str:
    """Format a double literal. Without the suffix, Spark would parse ``0.6`` as a decimal."""
    return f"{float(value)!r}D"


def struct_sql(columns: Iterable[str]) -> str:
    """Build a struct from the named columns."""
    return f"struct({', '.join(map(quoted, columns))})"


def weighted_sum_sql(
    intercept: float, weights: Iterable[float], terms: Iterable[str]
) -> str:
    """Build a linear combination of expressions plus an intercept."""
    products = (
        f"{double_sql(weight)} * {term}"
        for weight, term in zip(weights, terms, strict=True)
    )
    return f"({' + '.join([double_sql(intercept), *products])})"
