"""Bronze stage: land both catalogues in their raw form."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import tables
from skyledger.plans.config import ObservationExport, ReleaseFolder, Rules
from skyledger.plans.ingest import Load, ingest_releases
from skyledger.sources.csv_files import read_csv
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def read_export(spark: SparkSession, export: ObservationExport) -> DataFrame:
    """Read the raw observation export and apply its configured column renames."""
    df = read_csv(
        spark,
        export.path,
        export.schema,
        infer_types=export.infer_types,
        multiline=export.multiline,
    )
    return df.withColumnsRenamed(dict(export.column_names))


def land_observations(
    warehouse: Warehouse, export: ObservationExport, run_id: str | None = None
) -> int:
    """Overwrite the raw observation table with the uncleaned export and return its row count."""
    df = read_export(warehouse.spark, export)
    inputs = [export.path, *map(tables.delivery_table, export.includes_deliveries)]
    n_rows = warehouse.replace(tables.RAW_OBSERVATIONS, df, inputs, run_id).n_rows
    log.info("Ingested %d observations", n_rows)
    return n_rows


def list_exported_deliveries(warehouse: Warehouse) -> list[str]:
    """List the delivery tables already included in the latest export."""
    if not warehouse.exists(tables.RAW_OBSERVATIONS):
        return []
    return _filter_delivery_tables(warehouse.snapshot(tables.RAW_OBSERVATIONS).inputs)


def list_observation_tables(warehouse: Warehouse) -> list[str]:
    """List the bronze tables that together cover all raw observations without overlap."""
    unexported_tables = set(_filter_delivery_tables(warehouse.tables())) - set(
        list_exported_deliveries(warehouse)
    )
    return [tables.RAW_OBSERVATIONS, *sorted(unexported_tables)]


def read_observations(warehouse: Warehouse, rules: Rules = Rules()) -> DataFrame:
    """Read each raw observation once, preserving bucketing if bronze is bucketed by source."""
    return warehouse.read_by_key(
        list_observation_tables(warehouse), rules.names.own("id_new")
    )


def _filter_delivery_tables(names: list[str]) -> list[str]:
    return [name for name in names if name.startswith(tables.delivery_table(""))]


def refresh_bronze(
    warehouse: Warehouse,
    export: ObservationExport,
    folder: ReleaseFolder,
    feed: str,
    now: datetime,
    run_id: str | None = None,
) -> Load | None:
    """Land the observations, and ingest the feed's latest release if it is not already loaded."""
    land_observations(warehouse, export, run_id)
    loads = ingest_releases(warehouse, folder, now, [feed], run_id)
    return loads[0] if loads else None
