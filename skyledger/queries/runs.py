"""Queries that run the pipeline in a new warehouse with no quality gate and read its output."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.catalogue.archive import get_latest_release
from skyledger.catalogue.id_repair import repair_ids
from skyledger.operators.frames import union_all
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import checkpoint, new_scratch_path
from skyledger.plans import tables
from skyledger.plans.bronze import read_observations
from skyledger.plans.catalogue_run import refresh_silver
from skyledger.plans.config import Rules
from skyledger.plans.deliveries import append_delivery
from skyledger.plans.gold import GoldStage
from skyledger.plans.saved_reports import SavedRun, reconcile_layers, run_counts
from skyledger.plans.silver import SilverStage
from skyledger.queries.inputs import (
    Inputs,
    create_empty_warehouse,
    land_bucketed_observations,
)
from skyledger.queries.observations import LATEST_DELIVERY_FROM
from skyledger.sources.named_tables import NamedWarehouse
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_UNGATED_RULES = Rules(gate_pct=None)


def delivery_through_to_gold(
    spark: SparkSession, data_dir: str, since: datetime = LATEST_DELIVERY_FROM
) -> DataFrame:
    """Summarise the gold table per source after each of three runs.

    The runs are an initial load, an incremental delivery, and a replay followed by a full rebuild.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    initial_load, delivery = inputs.observations_split_at(since)
    _run_pipeline(warehouse, initial_load, inputs.spectra)
    append_delivery(warehouse, delivery, f"{since:%Y%m%d}", _UNGATED_RULES)
    GoldStage(warehouse).refresh()
    append_delivery(warehouse, delivery, f"{since:%Y%m%d}", _UNGATED_RULES)
    _run_pipeline(warehouse)

    gold_snapshots = [
        warehouse.read(tables.GOLD, snapshot_id).withColumn("run_no", F.lit(run_no))
        for run_no, snapshot_id in enumerate(warehouse.snapshot_ids(tables.GOLD), 1)
    ]
    return aggregate(
        union_all(gold_snapshots),
        ["run_no", "id_new"],
        n_observations="max(n_observations)",
        n_rows="count(*)",
        zsp_new="max(zsp_new)",
        has_filled_gap="count_if(has_filled_gap) > 0",
        is_newly_added_specz="count_if(is_newly_added_specz) > 0",
    )


def named_tables_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source in every layer after each of two releases, using Spark SQL."""
    inputs = Inputs(spark, data_dir)
    # A unique prefix avoids name collisions with tables already registered in the session.
    prefix = f"run_{uuid.uuid4().hex[:8]}_"
    warehouse = NamedWarehouse(spark, new_scratch_path(spark, "warehouse"), prefix)
    counts = []
    for run_no, release in enumerate(
        [get_latest_release(inputs.archive), inputs.spectra], 1
    ):
        observations = (
            inputs.table("observations")
            if run_no == 1
            else read_observations(warehouse)
        )
        _run_pipeline(warehouse, observations, release)
        counts_by_source = reconcile_layers(warehouse)
        counts.append(
            checkpoint(counts_by_source.selectExpr(f"{run_no} AS run_no", "*"))
        )
    log.info("Named tables: %s", ", ".join(map(warehouse.sql_name, warehouse.tables())))
    return union_all(counts)


def saved_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored counts for one run on the previous release and two on the current release."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    _run_pipeline(
        warehouse, inputs.table("observations"), get_latest_release(inputs.archive)
    )
    _run_pipeline(warehouse, spectra=inputs.spectra)
    _run_pipeline(warehouse)
    return run_counts(warehouse)


def release_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the current release would change a gold table built from the previous one."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    _run_pipeline(
        warehouse, inputs.table("observations"), get_latest_release(inputs.archive)
    )
    return SavedRun(warehouse).try_release(inputs.spectra)


def repair_ids_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table after repairing the source IDs of orphaned observations."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    repaired = repair_ids(inputs.table("observations"), inputs.table("prior_sources"))
    SilverStage(warehouse, _UNGATED_RULES).refresh(
        repaired, inputs.spectra, "spectra", ["observations", "prior_sources"]
    )
    status_counts = warehouse.read(tables.OBSERVATIONS).groupBy("id_status").count()
    log.info(
        "Observations by the status of their id: %s", dict(status_counts.collect())
    )
    GoldStage(warehouse).refresh()
    return warehouse.read(tables.GOLD).select(
        *(
            "srcid",
            "id_original",
            "id_new",
            "id_status",
            "n_observations",
            "zsp_best_avail",
        ),
        *("zsp_new", "zsp_best_avail_updated", "has_filled_gap"),
    )


def _run_pipeline(
    warehouse: Warehouse,
    observations: DataFrame | None = None,
    spectra: DataFrame | None = None,
) -> None:
    """Overwrite any bronze tables provided, then rebuild silver and gold from stored bronze."""
    if observations is not None:
        land_bucketed_observations(warehouse, observations)
    if spectra is not None:
        warehouse.replace(tables.RAW_SPECTRA, spectra, ["spectra"])
    refresh_silver(warehouse, "spectra", _UNGATED_RULES)
    GoldStage(warehouse).refresh()
