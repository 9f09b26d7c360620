"""Input tables and preprocessing steps shared by the queries."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.catalogue.archive import ReleaseSeries, get_latest_release
from skyledger.catalogue.gold import OUTCOME_AGGREGATES, compute_outcomes_from_matches
from skyledger.catalogue.matches import SourceMatcher, match_within_radius
from skyledger.catalogue.observations import (
    flag_observations,
    get_source_positions,
    summarise_sources,
)
from skyledger.catalogue.spectra import SPECTRUM_TYPES, select_primary_spectra
from skyledger.operators.staging import checkpoint, new_scratch_path
from skyledger.plans import tables
from skyledger.sources.tables import read_table
from skyledger.sources.warehouse import Warehouse

_SPECTRUM_COLUMNS = (*SPECTRUM_TYPES, "catalogue_version")


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the session's shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def land_bucketed_observations(
    warehouse: Warehouse, observations_df: DataFrame
) -> None:
    """Overwrite the bronze observations, bucketed by source ID for reuse across runs."""
    warehouse.replace(
        tables.RAW_OBSERVATIONS, observations_df, ["observations"], bucket_by="id_new"
    )


class Inputs:
    """Reads the tables in a data directory and applies the catalogue rules to them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self._spark, self._data_dir, name)

    def observations_split_at(self, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
        """Split raw observations into (delivered before ``cutoff``, all others including undated)."""
        raw_df = self.table("observations")
        is_before_cutoff = (F.col("delivered_at") < cutoff).eqNullSafe(True)
        return raw_df.filter(is_before_cutoff), raw_df.filter(~is_before_cutoff)

    @cached_property
    def flagged(self) -> DataFrame:
        """The observations with column types cast and quality flags added."""
        return flag_observations(self.table("observations"))

    @cached_property
    def spectra(self) -> DataFrame:
        """The required columns of the current release, before casting."""
        return self.table("spectra").selectExpr(*_SPECTRUM_COLUMNS)

    @cached_property
    def archive(self) -> DataFrame:
        """The required columns of the archived releases, before casting."""
        return self.table("spectra_archive").selectExpr(*_SPECTRUM_COLUMNS)

    @cached_property
    def primaries(self) -> DataFrame:
        """The primary spectra of the current release."""
        return select_primary_spectra(self.spectra)

    @cached_property
    def previous_primaries(self) -> DataFrame:
        """The primary spectra of the latest archived release."""
        return select_primary_spectra(get_latest_release(self.archive))

    def series(self) -> ReleaseSeries:
        """Return the archived and current releases in order."""
        return ReleaseSeries.of(self.archive, self.spectra)

    def sources(self, *aggregates: str) -> DataFrame:
        """Return the sources that have a position, with the requested aggregates."""
        return get_source_positions(self.flagged, *aggregates)

    def matches(self, *aggregates: str) -> DataFrame:
        """Match the primary spectra to sources, including the requested source aggregates."""
        return match_within_radius(self.primaries, self.sources(*aggregates))

    def all_sources(self, *aggregates: str) -> DataFrame:
        """Checkpoint a summary per ``id_new`` for matching and ``compute_outcomes_from_matches``."""
        return checkpoint(
            summarise_sources(
                self.flagged, "position", *OUTCOME_AGGREGATES, *aggregates
            )
        )

    def outcomes(self, *aggregates: str, since_previous: bool = False) -> DataFrame:
        """Compute per-source gold outcomes for a first run, or relative to the previous release."""
        sources_df = self.all_sources(*aggregates)
        matcher = SourceMatcher(sources_df.select("id_new", "ra_parent", "dec_parent"))
        previous_df = matcher.match(self.previous_primaries) if since_previous else None
        return compute_outcomes_from_matches(
            sources_df, matcher.match(self.primaries), previous_df
        )
