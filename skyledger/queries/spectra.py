"""Queries on the spectrum catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalogue.spectra import (
    SPECTRUM_TYPES,
    rank_spectra,
    filter_secure_spectra,
)
from skyledger.operators.keys import summarise_duplicate_keys
from skyledger.plans import tables
from skyledger.plans.silver import SilverStage
from skyledger.queries.inputs import Inputs, create_empty_warehouse
from skyledger.reports import spectra as reports


def curate_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the silver spectra: one primary, securely graded spectrum per object."""
    warehouse = create_empty_warehouse(spark)
    SilverStage(warehouse).save_spectra(Inputs(spark, data_dir).table("spectra"))
    return warehouse.read(tables.SPECTRA).select(
        *SPECTRUM_TYPES,
        "catalogue_version",
        "n_rows_per_objid",
        "has_multiple_rows",
        "row_rank_within_objid",
    )


def ranked_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all secure spectra within each object, keeping non-primary spectra for inspection."""
    return rank_spectra(filter_secure_spectra(Inputs(spark, data_dir).spectra)).select(
        "objid",
        "row_rank_within_objid",
        "file",
        "root",
        "ra",
        "dec",
        "zgrade",
        "effexptm",
        "n_rows_per_objid",
        "has_multiple_rows",
    )


def spectrum_redshift_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose secure spectra have conflicting redshifts."""
    return reports.redshift_conflicts(
        filter_secure_spectra(Inputs(spark, data_dir).spectra)
    )


def repeated_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sources with multiple observations and objects with multiple secure spectra."""
    inputs = Inputs(spark, data_dir)
    sources = summarise_duplicate_keys(inputs.table("observations"), "id_new")
    return sources.union(
        summarise_duplicate_keys(filter_secure_spectra(inputs.spectra), "objid")
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the current release's secure catalogue against the latest archived release."""
    inputs = Inputs(spark, data_dir)
    return reports.release_diff(inputs.previous_primaries, inputs.primaries)
