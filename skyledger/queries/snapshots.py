"""Queries on table snapshots and lineage."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.catalogue.observations import OBSERVATION_CHECKS, validate_observations
from skyledger.operators.frames import union_all
from skyledger.plans import tables
from skyledger.queries.inputs import create_empty_warehouse
from skyledger.reports import run_log as reports
from skyledger.sources.tables import read_table

AS_OF = datetime(2024, 1, 1, tzinfo=UTC)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each logged table's snapshots, with the row count change from the previous one."""
    return reports.snapshot_history(read_table(spark, data_dir, "run_log"))


def latest_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each table's latest and previous snapshots, and the one current at ``as_of``."""
    return reports.latest_snapshots(read_table(spark, data_dir, "run_log"), as_of)


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged tables that have not been rebuilt since one of their inputs changed."""
    return reports.stale_tables(read_table(spark, data_dir, "run_log"))


def rebuild_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logged tables to rebuild after upstream changes, with their build order."""
    return reports.rebuild_plan(read_table(spark, data_dir, "run_log"))


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive upstream dependencies of each logged table."""
    return reports.table_lineage(read_table(spark, data_dir, "run_log"))


def snapshot_time_travel(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write two snapshots of the silver table and read each back with its own rows and schema.

    The first contains rows delivered before ``as_of``, with only the blocking checks. The second
    replaces it with all rows and adds the advisory checks.
    """
    raw = read_table(spark, data_dir, "observations")
    blocking_checks = [check for check in OBSERVATION_CHECKS if check.blocking]
    advisory_columns = {
        check.name for check in OBSERVATION_CHECKS if not check.blocking
    }
    warehouse = create_empty_warehouse(spark)
    initial_load = validate_observations(
        raw.filter(F.col("delivered_at") < as_of), blocking_checks
    )
    for snapshot in (initial_load, validate_observations(raw)):
        warehouse.replace(tables.OBSERVATIONS, snapshot, [tables.RAW_OBSERVATIONS])

    def read_snapshot(snapshot_id: int) -> DataFrame:
        df = warehouse.read(tables.OBSERVATIONS, snapshot_id)
        has_advisory_flags = advisory_columns <= set(df.columns)
        return df.selectExpr(
            "*",
            f"{snapshot_id}L AS snapshot_id",
            f"{has_advisory_flags} AS has_advisory_flags",
        )

    snapshots = [read_snapshot(n) for n in warehouse.snapshot_ids(tables.OBSERVATIONS)]
    return union_all(snapshots).select(
        "snapshot_id",
        "id_new",
        "srcid",
        "qc_all_pass",
        "n_observations",
        "has_advisory_flags",
        "qc_zspec",
    )
