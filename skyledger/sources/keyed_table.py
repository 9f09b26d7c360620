"""A warehouse table with one current row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.operators.joins import join_null_safe
from skyledger.operators.keys import get_first_per_key
from skyledger.operators.staging import stage
from skyledger.sources.merge_rule import MergeRule
from skyledger.sources.warehouse import Snapshot, Warehouse


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose upserts write only the incoming batch.

    Of all rows ever upserted for a key, the first by ``order`` is current. Only current rows are
    returned to readers or counted in the log. Every ``fold_every``-th upsert compacts the table,
    which keeps reads cheap without changing their results.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    order: Sequence[str]
    fold_every: int = 16

    def upsert(
        self, changes: DataFrame, inputs: Sequence[str] = (), run_id: str | None = None
    ) -> Snapshot:
        """Merge a batch of rows into the table."""
        warehouse = self.warehouse
        if existing_snapshot := warehouse.written_by(self.name, run_id):
            return existing_snapshot
        if not warehouse.exists(self.name):
            return warehouse.replace(self.name, self._winners(changes), inputs, run_id)
        if warehouse.snapshot(self.name).n_writes >= self.fold_every:
            compacted = self._winners(self.read().unionByName(changes))
            return warehouse.replace(self.name, compacted, inputs, run_id)

        batch = stage(self._winners(changes))
        matched = join_null_safe(
            self.read(), batch.hinted.select(*self.keys), self.keys, "left_semi"
        )
        rule = MergeRule(self.keys, self.order)
        return warehouse.append(
            self.name, batch.rows, inputs, run_id, rule, matched.count()
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.warehouse.read(self.name)

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_first_per_key(df, self.keys, self.order)
