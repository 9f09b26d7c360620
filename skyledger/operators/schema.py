"""Schema enforcement for raw tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from skyledger.functions import casts
from skyledger.functions.sql_text import quoted
from skyledger.operators.frames import union_all

_TEXT_CASTS = {
    "double": casts.text_to_double_sql,
    "bigint": casts.text_to_bigint_sql,
    "int": casts.text_to_int_sql,
    "boolean": casts.text_to_boolean_sql,
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise an error listing any missing columns. Case-insensitive, like Spark name resolution."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"Required columns are missing: {', '.join(missing)}")


def convert_sql(value: str, source_type: str, target_type: str) -> str:
    """Build SQL that casts to the target type. Invalid, NaN and infinite values become null."""
    if source_type == target_type:
        return casts.finite_or_null_sql(value) if target_type == "double" else value
    if target_type in _TEXT_CASTS:
        return _TEXT_CASTS[target_type](f"CAST({value} AS STRING)")
    return f"try_cast({value} AS {target_type})"


def enforce_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Apply the declared column types and name casing, keeping all other columns and all rows."""
    require_columns(df, types)
    declared_names = {name.lower(): name for name in types}

    def cast_column(column: str, source_type: str) -> str:
        name = declared_names.get(column.lower())
        if name is None:
            return quoted(column)
        return (
            f"{convert_sql(quoted(column), source_type, types[name])} AS {quoted(name)}"
        )

    return df.selectExpr(
        *(cast_column(column, source_type) for column, source_type in df.dtypes)
    )


def union_losslessly(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, casting columns with conflicting types to string."""
    types = {(name.lower(), dtype) for df in dfs for name, dtype in df.dtypes}
    names = [name for name, _ in types]

    def align_type(name: str) -> str:
        as_string = f"string({quoted(name)}) AS {quoted(name)}"
        return as_string if names.count(name.lower()) > 1 else quoted(name)

    return union_all([df.selectExpr(*map(align_type, df.columns)) for df in dfs])


@dataclass(frozen=True)
class ColumnMapping:
    """A mapping from standard column names to the ``headers`` in the user's source data."""

    headers: Mapping[str, str] = field(default_factory=dict)

    def own(self, standard_name: str) -> str:
        """Return the source column name for a standard name."""
        return self.headers.get(standard_name, standard_name)

    def to_standard(self, df: DataFrame) -> DataFrame:
        """Rename source columns to standard names. Raises an error listing any missing headers."""
        require_columns(df, self.headers.values())
        return _rename_columns(
            df, {source: standard for standard, source in self._pairs().items()}
        )

    def to_own(self, df: DataFrame) -> DataFrame:
        """Restore the source column names, reversing ``to_standard``."""
        return _rename_columns(df, self._pairs())

    def _pairs(self) -> dict[str, str]:
        """Return ``headers``, plus a vacated name for any column colliding with a standard name."""
        standard_names = {name.lower(): name for name in self.headers}
        source_names = {name.lower(): name for name in self.headers.values()}
        vacated = (
            name for key, name in source_names.items() if key not in standard_names
        )
        colliding = (
            name for key, name in standard_names.items() if key not in source_names
        )
        return {**self.headers, **dict(zip(vacated, colliding))}


def _rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    lowercase_mapping = {old.lower(): new for old, new in new_names.items()}
    return df.toDF(*(lowercase_mapping.get(name.lower(), name) for name in df.columns))
