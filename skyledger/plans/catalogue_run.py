"""Scheduled pipeline that processes raw files through bronze, silver and gold."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Row

from skyledger.plans import tables
from skyledger.plans.bronze import (
    list_observation_tables,
    read_observations,
    refresh_bronze,
)
from skyledger.plans.config import ObservationExport, ReleaseFolder, Rules
from skyledger.plans.gold import GoldStage
from skyledger.plans.silver import SilverStage
from skyledger.session import scale_shuffle_partitions
from skyledger.sources.warehouse import Warehouse


def run_catalogue(
    warehouse: Warehouse,
    export: ObservationExport,
    folder: ReleaseFolder,
    feed: str,
    rules: Rules = Rules(),
    *,
    now: datetime | None = None,
    run_id: str | None = None,
) -> Row:
    """Run the three stages in order and return the gold table's redshift coverage.

    Stages share data only through persisted tables. An error in one, such as a failed quality
    gate, stops the downstream stages. To resume a failed run, call again with the same ``run_id``.
    """
    refresh_bronze(warehouse, export, folder, feed, now or datetime.now(UTC), run_id)
    refresh_silver(warehouse, feed, rules, run_id)
    return GoldStage(warehouse, rules, run_id).refresh()


def refresh_silver(
    warehouse: Warehouse, feed: str, rules: Rules = Rules(), run_id: str | None = None
) -> None:
    """Run the silver stage on the bronze tables, using the spectra from the given feed."""
    spectra_table = tables.feed_table(feed)
    bronze_tables = list_observation_tables(warehouse)
    raw_df = read_observations(warehouse, rules)
    with scale_shuffle_partitions(
        warehouse.spark, sum(warehouse.snapshot(t).n_bytes for t in bronze_tables)
    ):
        SilverStage(warehouse, rules, run_id).refresh(
            raw_df, warehouse.read(spectra_table), spectra_table, bronze_tables
        )
