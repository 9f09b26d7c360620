"""Versioned tables stored as Parquet directories, with a run log that acts as the commit log.

    <root>/<layer>/<table>/<snapshot>-<unique>/              data files for one write
    <root>/run_log/<layer>/<table>/<snapshot>-<unique>.json  log entry, created on commit

Data is written before its log entry, and readers only see logged writes, so a failed write leaves
the table unchanged. Files are never overwritten or deleted, which keeps every snapshot readable.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.sql_text import quoted
from skyledger.operators.frames import create_literal_df
from skyledger.operators.schema import union_losslessly
from skyledger.operators.slots import (
    ROWS_PER_BUCKET,
    get_bucket_count,
    with_salt,
    drop_salt,
)
from skyledger.sources.bucket_files import read_buckets, write_buckets
from skyledger.sources.files import FileSystem, literal_path
from skyledger.sources.merge_rule import MergeRule

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = """table_name string, snapshot_id bigint, written_at timestamp, n_rows bigint,
    n_bytes bigint, inputs array<string>, run_id string"""

# All snapshots are retained, so compression ratio matters more than codec speed.
COMPRESSION = "zstd"
# Once appends grow buckets beyond this size, they are no longer read as one task each.
MAX_ROWS_PER_BUCKET = 8 * ROWS_PER_BUCKET


class SnapshotNotFoundError(LookupError):
    """Raised when the requested table or snapshot is not in the run log."""


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version, as stored in the run log.

    A snapshot covers all writes from ``base_snapshot_id`` (the last full replace) through its own.
    The optional ``merge`` rule is applied on read, and ``n_rows`` is the row count after merging.
    If ``bucket_key`` is set, all those writes have ``n_buckets`` buckets on that column.
    """

    table_name: str
    snapshot_id: int
    written_at: str
    n_rows: int
    n_bytes: int
    inputs: list[str]
    run_id: str | None
    base_snapshot_id: int
    folder: str
    schema: dict
    merge: dict | None = None
    bucket_key: str | None = None
    n_buckets: int | None = None

    @property
    def n_writes(self) -> int:
        """Number of writes included in this snapshot."""
        return self.snapshot_id - self.base_snapshot_id + 1


class Warehouse:
    """The tables under one root folder, named ``<layer>.<table>``.

    A write that is given a ``run_id`` happens once per table: repeating it changes nothing. That is
    what lets a stopped job or a replayed stream batch simply be run again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        inputs: Sequence[str] = (),
        run_id: str | None = None,
        bucket_by: str | None = None,
    ) -> Snapshot:
        """Commit a new snapshot that replaces the table's data and schema.

        If ``bucket_by`` is set, this write and later appends are bucketed by that column for
        ``read_by_key``. Input that is already salted must be salted on the same key.
        """
        return self.written_by(table, run_id) or self._write(
            table, rows, inputs, run_id, bucket_by
        )

    def append(
        self,
        table: str,
        rows: DataFrame,
        inputs: Sequence[str] = (),
        run_id: str | None = None,
        merge: MergeRule | None = None,
        n_superseded: int = 0,
    ) -> Snapshot:
        """Append rows as a new snapshot without rewriting existing data.

        A ``merge`` rule is stored in the run log and applied by all later reads (merge-on-read).
        ``n_superseded`` is the number of additional rows the rule hides as a result of this write.
        """
        if committed := self.written_by(table, run_id):
            return committed
        base = self.snapshot(table) if self.exists(table) else None
        schema = drop_salt(rows).schema
        if base and _column_types(StructType.fromJson(base.schema)) != _column_types(
            schema
        ):
            raise ValueError(f"Cannot append {schema.simpleString()} to {table}")
        bucket_by = base.bucket_key if base else None
        return self._write(
            table, rows, inputs, run_id, bucket_by, base, merge, n_superseded
        )

    def log_snapshot(self, snapshot: Snapshot) -> None:
        """Commit a snapshot to the run log. This single step makes the write visible to readers."""
        if snapshot.snapshot_id in self._entries(snapshot.table_name):
            raise FileExistsError(
                f"Another writer has changed {snapshot.table_name} meanwhile"
            )
        name = snapshot.folder + _entry_suffix(snapshot.run_id)
        entry = json.dumps(asdict(snapshot)) + "\n"
        self._files.publish_text(self._log_folder(snapshot.table_name), name, entry)
        log.info(
            "%s: snapshot %d, %d rows",
            snapshot.table_name,
            snapshot.snapshot_id,
            snapshot.n_rows,
        )

    def read(self, table: str, snapshot_id: int | None = None) -> DataFrame:
        """Read a snapshot (the latest by default) using the schema it was written with."""
        snapshot = self.snapshot(table, snapshot_id)
        if snapshot.merge:
            return self.spark.sql(self.select_sql(table, snapshot.snapshot_id))
        return self._scan(snapshot, self._folders(snapshot))

    def read_by_key(self, tables: Sequence[str], key: str) -> DataFrame:
        """Read the union of the tables' latest snapshots for a join on ``key``.

        If the tables share the same bucketing on that key, the result includes the salt, and
        ``bucketed_lookup_join`` does not need to shuffle it.
        """
        snapshots = [self.snapshot(table) for table in tables]
        if not (self._allows_buckets and _have_same_bucketing(snapshots, key)):
            return union_losslessly([self.read(table) for table in tables])
        first = snapshots[0]
        folders = (
            f"{_table_path(s.table_name)}/{f}"
            for s in snapshots
            for f in self._folders(s)
        )
        paths = f"{self._files.qualified(self.root)}/{_glob_alternation(folders)}"
        df = read_buckets(
            self.spark, paths, StructType.fromJson(first.schema), first.n_buckets
        )
        if not first.merge:
            return df
        appended_sql = self._scan_sql(first.table_name, self._folders(first)[1:])
        return MergeRule(**first.merge).share_in_buckets(df, appended_sql)

    def read_written(self, snapshot: Snapshot) -> DataFrame:
        """Read only the rows added by this snapshot's write."""
        return self._scan(snapshot, [snapshot.folder])

    def select_sql(self, table: str, snapshot_id: int | None = None) -> str:
        """Build a SQL query over the Parquet files that returns the same rows as ``read``."""
        snapshot = self.snapshot(table, snapshot_id)
        folders = self._folders(snapshot)
        columns = StructType.fromJson(snapshot.schema).names
        all_rows_sql = self._scan_sql(table, folders)
        if snapshot.merge:
            appended_sql = self._scan_sql(table, folders[1:])
            return MergeRule(**snapshot.merge).select_sql(
                columns, all_rows_sql, appended_sql
            )
        return f"SELECT {', '.join(map(quoted, columns))} FROM {all_rows_sql}"

    def read_or_empty(self, table: str, schema: str) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame with ``schema`` if none exists."""
        return (
            self.read(table)
            if self.exists(table)
            else create_literal_df(self.spark, [], schema)
        )

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed snapshot."""
        return bool(self._entries(table))

    def snapshot_ids(self, table: str) -> list[int]:
        """List the table's committed snapshot IDs, oldest first."""
        return list(self._entries(table))

    def snapshot(self, table: str, snapshot_id: int | None = None) -> Snapshot:
        """Return the metadata for a snapshot (the latest by default)."""
        entries = self._entries(table)
        target_id = max(entries, default=0) if snapshot_id is None else snapshot_id
        if target_id not in entries:
            raise SnapshotNotFoundError(f"{table} has no logged snapshot {target_id}")
        return self._load_entry(table, entries[target_id])

    def snapshot_before(self, table: str, later: Snapshot) -> Snapshot:
        """Return the table's latest snapshot as of the time ``later`` was written."""
        for name in reversed(self._entries(table).values()):
            if (
                snapshot := self._load_entry(table, name)
            ).written_at <= later.written_at:
                return snapshot
        raise SnapshotNotFoundError(f"{table} was not saved before {later.table_name}")

    def tables(self) -> list[str]:
        """List all table names, grouped by layer."""
        list_dir = self._files.names
        log_dir = f"{self.root}/run_log"
        candidates = (
            f"{layer}.{unquote(n)}"
            for layer in list_dir(log_dir)
            for n in list_dir(f"{log_dir}/{layer}")
        )
        return [table for table in candidates if self.exists(table)]

    def written_by(self, table: str, run_id: str | None) -> Snapshot | None:
        """Return the snapshot that ``run_id`` committed to the table, or None."""
        if run_id is None:
            return None
        names = [
            n
            for n in self._entries(table).values()
            if n.endswith(_entry_suffix(run_id))
        ]
        return self._load_entry(table, names[0]) if names else None

    def run_log(self) -> DataFrame:
        """Return the commit history of all tables, with each write's timestamp, size and inputs."""
        log_dir = f"{self.root}/run_log"
        if not self._files.names(log_dir):
            return create_literal_df(self.spark, [], RUN_LOG_SCHEMA)
        return self.spark.read.json(
            literal_path(log_dir), RUN_LOG_SCHEMA, recursiveFileLookup=True
        )

    @property
    def _allows_buckets(self) -> bool:
        """Whether the root path is free of glob characters, as bucketing requires.

        Spark treats a catalog table's path as a literal on write but as a glob on read.
        """
        root = self._files.qualified(self.root)
        return literal_path(root) == root

    def _write(
        self,
        table: str,
        rows: DataFrame,
        inputs: Sequence[str],
        run_id: str | None,
        bucket_by: str | None,
        base: Snapshot | None = None,
        merge: MergeRule | None = None,
        n_superseded: int = 0,
    ) -> Snapshot:
        snapshot_id = max(self._entries(table), default=-1) + 1
        folder = f"{snapshot_id:09d}-{uuid.uuid4().hex}"
        path = self._data_folder(table, folder)
        unsalted_df, n_buckets = drop_salt(rows), None
        if bucket_by and self._allows_buckets:
            salted_df = with_salt(rows, bucket_by)
            n_buckets = base.n_buckets if base else get_bucket_count(salted_df)
            write_buckets(
                salted_df,
                self._files.qualified(path),
                n_buckets,
                compression=COMPRESSION,
            )
            n_rows = self.spark.read.schema(unsalted_df.schema).parquet(path).count()
            if not n_rows:
                # An empty bucketed write creates no files, but SQL needs one to infer the schema.
                unsalted_df.limit(0).write.parquet(path, "append")
                n_buckets = None
        else:
            write_metrics = Observation()
            observed_df = unsalted_df.observe(
                write_metrics, F.expr("count(*) AS n_rows")
            )
            observed_df.write.parquet(path, compression=COMPRESSION)
            n_rows = write_metrics.get["n_rows"]
        snapshot = Snapshot(
            table_name=table,
            snapshot_id=snapshot_id,
            written_at=datetime.now(UTC).isoformat(timespec="microseconds"),
            n_rows=n_rows + (base.n_rows if base else 0) - n_superseded,
            n_bytes=self._files.size(path) + (base.n_bytes if base else 0),
            inputs=list(inputs),
            run_id=run_id,
            base_snapshot_id=base.base_snapshot_id if base else snapshot_id,
            folder=folder,
            schema=base.schema if base else unsalted_df.schema.jsonValue(),
            merge=asdict(merge) if merge else base and base.merge,
            bucket_key=bucket_by if n_buckets else None,
            n_buckets=n_buckets,
        )
        self.log_snapshot(snapshot)
        return snapshot

    def _entries(self, table: str) -> dict[int, str]:
        names = self._files.names(self._log_folder(table))
        return {
            int(name.partition("-")[0]): name
            for name in names
            if name.endswith(".json")
        }

    def _load_entry(self, table: str, name: str) -> Snapshot:
        return Snapshot(
            **json.loads(self._files.read_text(f"{self._log_folder(table)}/{name}"))
        )

    def _folders(self, snapshot: Snapshot) -> list[str]:
        """List the names of a snapshot's data directories, oldest first."""
        if snapshot.n_writes == 1:
            return [snapshot.folder]
        return [
            name.partition(".")[0]
            for snapshot_id, name in self._entries(snapshot.table_name).items()
            if snapshot.base_snapshot_id <= snapshot_id <= snapshot.snapshot_id
        ]

    def _scan(self, snapshot: Snapshot, folders: Sequence[str]) -> DataFrame:
        paths = (
            literal_path(self._data_folder(snapshot.table_name, name))
            for name in folders
        )
        return self.spark.read.schema(StructType.fromJson(snapshot.schema)).parquet(
            *paths
        )

    def _scan_sql(self, table: str, folders: Sequence[str]) -> str:
        return f"parquet.{quoted(literal_path(self._data_folder(table, '')) + _glob_alternation(folders))}"

    def _data_folder(self, table: str, name: str) -> str:
        return f"{self.root}/{_table_path(table)}/{name}"

    def _log_folder(self, table: str) -> str:
        return f"{self.root}/run_log/{_table_path(table)}"


def _have_same_bucketing(snapshots: Sequence[Snapshot], key: str) -> bool:
    """Return whether the snapshots can be read as a single table bucketed by ``key``."""
    first = snapshots[0]
    expected_types = _column_types(StructType.fromJson(first.schema))

    def is_compatible(snapshot: Snapshot) -> bool:
        merge = snapshot.merge
        return (
            (snapshot.bucket_key, snapshot.n_buckets) == (key, first.n_buckets)
            and _column_types(StructType.fromJson(snapshot.schema)) == expected_types
            and (
                not merge
                or (len(snapshots) == 1 and merge["shared"] and merge["keys"] == [key])
            )
        )

    n_rows = sum(snapshot.n_rows for snapshot in snapshots)
    return (
        all(map(is_compatible, snapshots))
        and n_rows <= first.n_buckets * MAX_ROWS_PER_BUCKET
    )


def _glob_alternation(names: Iterable[str]) -> str:
    return "{" + ",".join(names) + "}"


def _table_path(table: str) -> str:
    layer, _, name = table.partition(".")
    if not layer.isidentifier() or not name[:1].isalnum():
        raise ValueError(f"A table is named <layer>.<table>, not {table!r}")
    return f"{layer}/{quote(name, safe='')}"


def _entry_suffix(run_id: str | None) -> str:
    """Build a log file suffix with a hash of the run ID, so lookups only need a file listing."""
    if run_id is None:
        return ".json"
    return f".{hashlib.sha256(run_id.encode()).hexdigest()[:24]}.json"


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
