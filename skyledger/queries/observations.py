"""Queries on the observation catalogue."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.catalogue.observations import (
    MEASUREMENTS,
    MULTIPLICITY_COLUMNS,
    OBSERVATION_CHECKS,
)
from skyledger.functions.times import in_utc_year_sql, utc_date_sql
from skyledger.operators import quality
from skyledger.plans import deliveries, incremental, tables
from skyledger.plans.config import Rules
from skyledger.plans.silver import SilverStage
from skyledger.queries.inputs import Inputs, create_empty_warehouse
from skyledger.reports import observations as reports

log = logging.getLogger(__name__)

LATEST_DELIVERY_FROM = datetime(2024, 7, 1, tzinfo=UTC)


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the silver observations and return them for inspection, even if the gate fails."""
    warehouse = create_empty_warehouse(spark)
    try:
        SilverStage(warehouse).save_observations(
            Inputs(spark, data_dir).table("observations")
        )
    except quality.QualityGateError as exc:
        log.error("%s", exc)
    return warehouse.read(tables.OBSERVATIONS)


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many observations pass all blocking checks and whether the quality gate passes."""
    return quality.quality_summary(Inputs(spark, data_dir).flagged)


def quality_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed and unknown results for each quality check."""
    return quality.failure_breakdown(
        Inputs(spark, data_dir).flagged, OBSERVATION_CHECKS
    )


def failed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations that do not pass validation, with their failed and unknown checks."""
    return quality.get_failing_rows(
        Inputs(spark, data_dir).flagged, OBSERVATION_CHECKS
    ).select(
        "id_new",
        "srcid",
        "projectid",
        "band",
        "qc_all_pass",
        "failed_checks",
        "unknown_checks",
    )


def quality_by_programme_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the pass rate by programme and band, with subtotals."""
    return reports.quality_by_programme_band(Inputs(spark, data_dir).flagged)


def observation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measurement column: count, mean, spread and range."""
    return quality.profile_columns(Inputs(spark, data_dir).flagged, MEASUREMENTS)


def peak_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations whose reported offset, which the quality check relies on, is incorrect."""
    return reports.peak_offset_audit(Inputs(spark, data_dir).flagged)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 30 passing and 30 failing observations per band for manual review."""
    return reports.review_sample(Inputs(spark, data_dir).flagged)


def source_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single prior position used to match each source."""
    return Inputs(spark, data_dir).sources()


def source_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources with conflicting positions or redshifts that deduplication would hide."""
    return reports.source_attribute_conflicts(Inputs(spark, data_dir).flagged)


def prior_catalogue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that are unobserved, unknown, missing a position or offset from their prior."""
    inputs = Inputs(spark, data_dir)
    return reports.prior_catalogue_reconciliation(
        inputs.flagged, inputs.table("prior_sources")
    )


def misfiled_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations with a missing or unknown source ID and suggest the most likely ID."""
    inputs = Inputs(spark, data_dir)
    return reports.misfiled_observations(inputs.flagged, inputs.table("prior_sources"))


def source_band_photometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the noise-weighted flux per source and band."""
    return reports.source_band_photometry(Inputs(spark, data_dir).flagged)


def sigma_clipped_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean flux per source and band after iterative sigma clipping."""
    return reports.sigma_clipped_flux(Inputs(spark, data_dir).flagged)


def silver_incremental_append(
    spark: SparkSession, data_dir: str, since: datetime = LATEST_DELIVERY_FROM
) -> DataFrame:
    """Build silver from the rows delivered before ``since``, then merge in the remaining rows."""
    initial_df, delivery_df = Inputs(spark, data_dir).observations_split_at(since)
    warehouse = create_empty_warehouse(spark)
    SilverStage(warehouse, Rules(gate_pct=None)).save_observations(
        initial_df, ["observations"]
    )
    deliveries.append_delivery(warehouse, delivery_df, f"{since:%Y%m%d}")
    return deliveries.read_merge_actions(warehouse).select(
        "id_new", "srcid", "band", "qc_all_pass", *MULTIPLICITY_COLUMNS, "merge_action"
    )


def observation_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries in yearly batches and return each observation's latest measurement."""
    raw_df = Inputs(spark, data_dir).table("observations")
    delivery_year = F.expr(f"year({utc_date_sql('delivered_at')})")
    warehouse = create_empty_warehouse(spark)
    incremental.apply_corrections(
        warehouse, raw_df.filter("delivered_at IS NULL"), "undated"
    )
    for year in sorted(raw_df.agg(F.collect_set(delivery_year)).first()[0]):
        batch_df = raw_df.filter(in_utc_year_sql("delivered_at", year))
        incremental.apply_corrections(warehouse, batch_df, f"delivered-{year}")
    return (
        incremental.latest_measurements(warehouse)
        .read()
        .select("srcid", "id_new", "band", "flux_peak", "noise", "delivered_at")
    )
