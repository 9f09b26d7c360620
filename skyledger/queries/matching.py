"""Queries that crossmatch the spectra and observation catalogues by sky position."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalogue.gold import SOURCE_ROW_COUNT_COLUMN
from skyledger.catalogue.matches import MATCH_RADIUS_ARCSEC, SourceMatcher
from skyledger.catalogue.observations import source_points
from skyledger.operators.quality import QualityGateError
from skyledger.operators.sky import SEPARATION, linked_groups
from skyledger.plans import tables
from skyledger.plans.incremental import merge_matches
from skyledger.plans.silver import SilverStage
from skyledger.queries.inputs import Inputs, create_empty_warehouse
from skyledger.reports import matching as reports
from skyledger.reports.astrometry import realign_masks

log = logging.getLogger(__name__)


def crossmatch_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the match table: each primary spectrum's nearest source, at any distance."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    SilverStage(warehouse).save_matches(inputs.primaries, inputs.flagged)
    return warehouse.read(tables.MATCHES).drop(SOURCE_ROW_COUNT_COLUMN)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full silver stage and return a single-row summary of its output tables."""
    inputs = Inputs(spark, data_dir)
    raw_df = inputs.table("observations")
    silver = SilverStage(create_empty_warehouse(spark))
    try:
        silver.refresh(raw_df, inputs.table("spectra"))
    except QualityGateError as exc:
        log.error("%s", exc)
    return silver.status(raw_df)


def match_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each primary spectrum's nearest source, limiting the search to the match radius."""
    return (
        Inputs(spark, data_dir)
        .matches()
        .select("objid", "id_new", SEPARATION, "is_matched")
    )


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate of the primary spectra, per mask and overall."""
    return reports.match_rate(Inputs(spark, data_dir).matches())


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List object-source pairs within two arcseconds, to review crowded and ambiguous matches."""
    inputs = Inputs(spark, data_dir)
    return reports.candidate_pairs(inputs.primaries, inputs.sources())


def nearest_three_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest sources for each primary spectrum."""
    inputs = Inputs(spark, data_dir)
    return reports.nearest_sources(inputs.primaries, inputs.sources(), k=3)


def nearest_spectrum_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's nearest primary spectrum and flag mutual matches."""
    inputs = Inputs(spark, data_dir)
    return reports.nearest_spectrum_per_source(inputs.primaries, inputs.sources())


def match_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count real and chance matches for radii up to two arcseconds, to justify the match radius."""
    inputs = Inputs(spark, data_dir)
    return reports.match_radius_sweep(inputs.primaries, inputs.sources())


def crossmatch_to_prior_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how matches change against the full prior catalogue, including unobserved sources."""
    inputs = Inputs(spark, data_dir)
    prior_df = inputs.table("prior_sources")
    return reports.match_to_prior_catalogue(
        inputs.primaries, inputs.sources(), prior_df
    )


def peak_versus_prior_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how matches change when using measured peak positions instead of prior positions."""
    inputs = Inputs(spark, data_dir)
    return reports.peak_versus_prior_match(inputs.matches(), inputs.flagged)


def crossmatch_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the previous release's saved matches, rematching only new and moved objects."""
    inputs = Inputs(spark, data_dir)
    matcher = SourceMatcher(inputs.sources())
    warehouse = create_empty_warehouse(spark)
    merge_matches(warehouse, inputs.previous_primaries, matcher)
    merge_matches(warehouse, inputs.primaries, matcher)
    return warehouse.read(tables.NEARBY_MATCHES).select(
        "objid", "id_new", SEPARATION, "is_matched", "merge_action"
    )


def ambiguous_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sources matched by multiple objects, whose observations fan out in the gold join."""
    return reports.ambiguous_sources(Inputs(spark, data_dir).matches("n_observations"))


def one_to_one_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches in which each object and each source appears at most once."""
    inputs = Inputs(spark, data_dir)
    return reports.one_to_one_match(inputs.primaries, inputs.sources())


def duplicate_source_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of sources close enough to match the same spectrum."""
    return linked_groups(
        source_points(Inputs(spark, data_dir).sources()), 2 * MATCH_RADIUS_ARCSEC
    )


def astrometric_realignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each mask's pointing error and the matches recovered by correcting it."""
    inputs = Inputs(spark, data_dir)
    return realign_masks(inputs.primaries, inputs.sources())
