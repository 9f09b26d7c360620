"""Queries on the gold table and its redshift updates.

Gold reads only matched rows, so these queries use radius-bounded matching. A "next run" processes
the current release after a run on the latest archived release.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalogue.gold import enrich_observations, compute_outcomes_from_matches
from skyledger.catalogue.matches import (
    SourceMatcher,
    select_closest_matches,
    match_within_radius,
)
from skyledger.catalogue.observations import (
    MULTIPLICITY_COLUMNS,
    flag_observations,
    summarise_sources,
)
from skyledger.catalogue.spectra import cast_spectra
from skyledger.operators.frames import create_literal_df
from skyledger.operators.quality import QualityGateError
from skyledger.operators.staging import checkpoint
from skyledger.plans import gold, tables
from skyledger.plans.bronze import read_observations
from skyledger.plans.config import Rules
from skyledger.plans.silver import SilverStage
from skyledger.queries.inputs import (
    Inputs,
    create_empty_warehouse,
    land_bucketed_observations,
)
from skyledger.reports import redshifts as reports
from skyledger.reports import release_history
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def gap_filled_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sources whose missing redshift is filled from a secure spectrum (the main query)."""
    return reports.gap_filled_sources(Inputs(spark, data_dir).matches("n_gap_rows"))


def highest_new_redshifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten gap-filled sources with the highest redshifts."""
    return reports.highest_new_redshifts(gap_filled_sources(spark, data_dir))


def withdrawn_redshifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources that lose their filled redshift in a next run, with the reason."""
    inputs = Inputs(spark, data_dir)
    matcher = SourceMatcher(inputs.sources("n_gap_rows"))
    previous_df = matcher.match(inputs.previous_primaries)
    current_df = matcher.match(inputs.primaries)
    return reports.withdrawn_redshifts(previous_df, current_df)


def remeasured_redshifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing redshifts that a matched spectrum confirms, contradicts or invalidates."""
    return reports.remeasured_redshifts(Inputs(spark, data_dir).matches("z_original"))


def gold_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first gold snapshot, in which every filled redshift is flagged as new."""
    inputs = Inputs(spark, data_dir)
    return publish_gold_snapshots(spark, inputs, inputs.primaries).read(tables.GOLD)


def gold_next_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold snapshot after a next run, flagging only redshifts not previously filled."""
    inputs = Inputs(spark, data_dir)
    warehouse = publish_gold_snapshots(
        spark, inputs, inputs.previous_primaries, inputs.primaries
    )
    return warehouse.read(tables.GOLD)


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a next run's row-level changes, for updating gold replicas without a full reload."""
    inputs = Inputs(spark, data_dir)
    warehouse = publish_gold_snapshots(
        spark, inputs, inputs.previous_primaries, inputs.primaries
    )
    return gold.gold_change_feed(warehouse, *warehouse.snapshot_ids(tables.GOLD))


def gate_halts_gold(
    spark: SparkSession, data_dir: str, thresholds_pct: Sequence[int] = (90, 99)
) -> DataFrame:
    """Report warehouse state after a run at each threshold. A failed gate leaves gold unchanged."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    land_bucketed_observations(warehouse, inputs.table("observations"))
    observations_df = read_observations(warehouse)
    spectra_df = inputs.table("spectra")
    run_states = []
    for run_no, threshold_pct in enumerate(thresholds_pct, 1):
        gate_passed = True
        try:
            SilverStage(warehouse, Rules(gate_pct=threshold_pct)).refresh(
                observations_df, spectra_df
            )
            gold.GoldStage(warehouse).refresh()
        except QualityGateError as exc:
            log.warning("%s", exc)
            gate_passed = False
        output_tables = (tables.OBSERVATIONS, tables.MATCHES, tables.GOLD)
        n_snapshots = [len(warehouse.snapshot_ids(table)) for table in output_tables]
        n_gold_rows = (
            warehouse.snapshot(tables.GOLD).n_rows if n_snapshots[-1] else None
        )
        run_states.append(
            (run_no, threshold_pct, gate_passed, *n_snapshots, n_gold_rows)
        )
    return create_literal_df(
        spark,
        run_states,
        """run_no int, threshold_pct int, gate_passed boolean, n_silver_snapshots bigint,
        n_match_snapshots bigint, n_gold_snapshots bigint, n_gold_rows bigint""",
    )


def gold_one_match_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich observations with only the closest match per source to avoid join fan-out."""
    inputs = Inputs(spark, data_dir)
    observations_df = inputs.flagged.select("id_new", "srcid", "zsp_best_avail", "file")
    leading_cols = ("id_new", "srcid", "zsp_best_avail", "objid")
    enriched_df = enrich_observations(
        observations_df, select_closest_matches(inputs.matches()), ["objid"]
    )
    return enriched_df.selectExpr(
        *leading_cols, f"* EXCEPT ({', '.join(leading_cols)})"
    )


def redshift_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sources with a redshift originally, after a next run, and newly added by that run."""
    return reports.coverage_summary(
        Inputs(spark, data_dir).outcomes(since_previous=True)
    )


def gold_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold row count per source, numbered in lexicographic ID order."""
    return reports.source_summary(Inputs(spark, data_dir).outcomes())


def sky_coverage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the sky distribution of the sources and their gains in redshift coverage."""
    return reports.sky_coverage_map(Inputs(spark, data_dir).outcomes())


def photometric_redshift_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure photometric redshift error against the updated spectroscopic redshifts."""
    outcomes_df = Inputs(spark, data_dir).outcomes("z_photometric")
    return reports.photometric_redshift_accuracy(
        outcomes_df.filter("id_new IS NOT NULL")
    )


def follow_up_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-S/N sources that still lack a redshift, with nearby insecure spectra."""
    inputs = Inputs(spark, data_dir)
    return reports.follow_up_targets(
        inputs.outcomes("best_sn"), cast_spectra(inputs.spectra)
    )


def stage_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts before and after each stage from raw to gold."""
    inputs = Inputs(spark, data_dir)
    sources_df = inputs.all_sources()
    objects_df = inputs.primaries.select(
        "objid", "ra", "dec", "zgrade", "n_rows_per_objid"
    )
    matches_df = checkpoint(
        match_within_radius(
            objects_df, sources_df.select("id_new", "ra_parent", "dec_parent")
        )
    )
    outcomes_df = compute_outcomes_from_matches(sources_df, matches_df)
    return reports.stage_retention(
        inputs.flagged, inputs.spectra, matches_df, outcomes_df
    )


def newly_added_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources each release would flag as newly filled if processed in order."""
    inputs = Inputs(spark, data_dir)
    return release_history.newly_added_by_release(
        inputs.series(), inputs.sources("n_gap_rows")
    )


def source_redshift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's matched redshift and file across releases, as validity ranges."""
    inputs = Inputs(spark, data_dir)
    return release_history.source_redshift_history(inputs.series(), inputs.sources())


def publish_gold_snapshots(
    spark: SparkSession,
    inputs: Inputs,
    *releases: DataFrame,
    through_bronze: bool = False,
) -> Warehouse:
    """Create a warehouse with one gold snapshot per set of primary spectra, in the order given.

    ``through_bronze`` first writes the raw observations to bronze as input for these and later runs.
    """
    warehouse = create_empty_warehouse(spark)
    flagged_df = inputs.flagged
    if through_bronze:
        land_bucketed_observations(warehouse, inputs.table("observations"))
        flagged_df = flag_observations(read_observations(warehouse))
    sources_df = checkpoint(
        summarise_sources(flagged_df, "position", *MULTIPLICITY_COLUMNS)
    )
    matcher = SourceMatcher(sources_df.drop(*MULTIPLICITY_COLUMNS))
    multiplicity_df = sources_df.select("id_new", *MULTIPLICITY_COLUMNS)
    for primaries_df in releases:
        gold.GoldStage(warehouse).publish(
            flagged_df,
            matcher.match(primaries_df),
            multiplicity_df,
            ["observations", "spectra"],
        )
    return warehouse
