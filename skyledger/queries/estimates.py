"""Queries based on approximate aggregations (sketches) or machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalogue.matches import match_within_radius
from skyledger.catalogue.spectra import cast_spectra
from skyledger.learning.anomalies import score_anomalies
from skyledger.learning.grade import score_spectra
from skyledger.learning.redshift import estimate_redshifts
from skyledger.learning.reliability import SEARCH_RADIUS_ARCSEC, score_match_reliability
from skyledger.queries.inputs import Inputs
from skyledger.reports import estimates


def approx_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sources per programme, in total and with a redshift."""
    return estimates.source_counts(Inputs(spark, data_dir).flagged)


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate noise percentiles for each band."""
    return estimates.depth_quantiles(Inputs(spark, data_dir).flagged)


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently observed sources (heavy hitters), which skew per-source work."""
    return estimates.heavy_sources(Inputs(spark, data_dir).table("observations"))


def approx_release_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the secure-object overlap per release pair, as a cheap check before reprocessing."""
    return estimates.release_overlap(Inputs(spark, data_dir).series())


def learned_redshift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each prior source's redshift from its magnitudes, using gold redshifts as labels."""
    inputs = Inputs(spark, data_dir)
    return estimate_redshifts(inputs.table("prior_sources"), inputs.outcomes())


def learned_secure_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each spectrum is graded secure."""
    return score_spectra(cast_spectra(Inputs(spark, data_dir).table("spectra")))


def learned_match_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each nearby match is a true counterpart."""
    inputs = Inputs(spark, data_dir)
    return score_match_reliability(
        match_within_radius(inputs.primaries, inputs.sources(), SEARCH_RADIUS_ARCSEC)
    )


def learned_observation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank passing observations by anomaly score relative to their band and programme."""
    return score_anomalies(Inputs(spark, data_dir).flagged)
