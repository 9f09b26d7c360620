"""Expose warehouse tables to Spark SQL as views in the session catalog."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from skyledger.functions.sql_text import quoted, string_sql
from skyledger.sources.warehouse import Snapshot, Warehouse


class NamedWarehouse(Warehouse):
    """A warehouse that registers every existing or new table as a view of its latest snapshot.

    Each layer maps to a database whose name starts with ``prefix``. No data is copied or rewritten.
    Writes from other sessions become visible after the next ``register_all``.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        super().__init__(spark, root)
        self.prefix = prefix
        self.register_all()

    def sql_name(self, table: str) -> str:
        """Return the view name, hex-encoding capitals and symbols the catalog cannot preserve."""
        layer, _, name = table.partition(".")
        encoded_name = re.sub("[^a-z0-9_]", lambda match: f"_{ord(match[0]):x}_", name)
        return f"{quoted(self.prefix + layer)}.{quoted(encoded_name)}"

    def register_all(self) -> None:
        """Create or refresh each table's view to point at its latest snapshot."""
        for table in self.tables():
            self._register(table)

    def log_snapshot(self, snapshot: Snapshot) -> None:
        super().log_snapshot(snapshot)
        self._register(snapshot.table_name)

    def _register(self, table: str) -> None:
        layer = table.partition(".")[0]
        # Use a separate location so that dropping the database cannot delete table data.
        location = string_sql(f"{self.root}/sql_names/{layer}")
        database = quoted(self.prefix + layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(table)} AS {self.select_sql(table)}"
        )
