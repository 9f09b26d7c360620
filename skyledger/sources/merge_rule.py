"""Merge-on-read rules for applying appended rows to a table's existing rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.ordering import sort_key_sql
from skyledger.functions.sql_text import quoted, struct_sql
from skyledger.operators.slots import bucketed_lookup_join


@dataclass(frozen=True)
class MergeRule:
    """A rule that deduplicates rows on ``keys``, keeping the first by ``order``.

    If ``shared`` columns are given, all rows are kept instead, and the top-ranked appended row for
    each key overwrites those columns in every row with that key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    shared: Sequence[str] = ()

    def select_sql(
        self, columns: Sequence[str], all_rows: str, appended_rows: str
    ) -> str:
        """Build the SQL query that returns the merged table."""
        if not self.shared:
            value_columns = [name for name in columns if name not in self.keys]
            exprs = (
                f"_won.{quoted(c)}" if c in value_columns else quoted(c)
                for c in columns
            )
            return f"SELECT {', '.join(exprs)} FROM ({self._winners_sql(value_columns, all_rows)})"

        join_condition = " AND ".join(
            f"own.{key} <=> latest.{key}" for key in map(quoted, self.keys)
        )
        return f"""SELECT {', '.join(map(self._current_sql, columns))} FROM {all_rows} own
            LEFT JOIN ({self._winners_sql(self.shared, appended_rows)}) latest ON {join_condition}"""

    def share_in_buckets(self, df: DataFrame, appended_rows: str) -> DataFrame:
        """Merge the ``shared`` columns into ``df``, which must be bucketed on the single key."""
        (key,) = self.keys
        updates = df.sparkSession.sql(self._winners_sql(self.shared, appended_rows))
        joined = bucketed_lookup_join(df, updates, key).alias("own")
        return joined.selectExpr(*map(self._current_sql, df.columns))

    def _current_sql(self, column: str) -> str:
        original_sql = f"own.{quoted(column)}"
        merged_sql = f"IF(_won IS NULL, {original_sql}, _won.{quoted(column)}) AS {quoted(column)}"
        return merged_sql if column in self.shared else original_sql

    def _winners_sql(self, value_columns: Sequence[str], relation: str) -> str:
        keys_sql = ", ".join(map(quoted, self.keys))
        first_row_sql = (
            f"min_by({struct_sql(value_columns)}, {sort_key_sql(self.order)})"
        )
        return f"SELECT {keys_sql}, {first_row_sql} AS _won FROM {relation} GROUP BY {keys_sql}"
