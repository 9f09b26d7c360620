"""Cross-match spectra to sources. Several objects may match the same source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.catalogue.observations import source_points
from skyledger.catalogue.spectra import spectrum_points
from skyledger.functions.sql_text import double_sql
from skyledger.operators.keys import get_first_per_key
from skyledger.operators.sky import NEIGHBOUR_RANK, SEPARATION, SkyIndex, SkyTree

MATCH_RADIUS_ARCSEC = 0.5

# Spectrum columns retained in the match table: id, position, provenance and redshift.
MATCH_COLUMNS = ("objid", "ra", "dec", "catalogue_version", "root", "file", "zgrade")


def crossmatch(
    primary_spectra: DataFrame,
    sources: DataFrame,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Find each object's nearest source at any distance, and flag matches within the radius."""
    query_points = spectrum_points(primary_spectra.select(*MATCH_COLUMNS))
    nearest = SkyTree(source_points(sources)).nearest(query_points).drop(NEIGHBOUR_RANK)
    return _with_match_flag(nearest, radius_arcsec)


class SourceMatcher:
    """A reusable spatial index of sources for matching multiple tables or micro-batches."""

    def __init__(self, sources: DataFrame, radius_arcsec: float = MATCH_RADIUS_ARCSEC):
        self._index = SkyIndex(source_points(sources), radius_arcsec)
        self._radius_arcsec = radius_arcsec

    def match(self, spectra: DataFrame) -> DataFrame:
        """Add the source columns, ``separation_arcsec`` and ``is_matched`` to every spectrum."""
        return _with_match_flag(
            self._index.nearest(spectrum_points(spectra)), self._radius_arcsec
        )


def match_within_radius(
    spectra: DataFrame, sources: DataFrame, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Find the same matches as ``crossmatch`` much more cheaply; unmatched rows get no source."""
    return SourceMatcher(sources, radius_arcsec).match(spectra)


def select_closest_matches(matches: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the closest matched object per source, breaking ties by the smallest ``objid``."""
    return get_first_per_key(
        matches.filter("is_matched"), [*within, "id_new"], [SEPARATION, "objid"]
    )


def _with_match_flag(nearest: DataFrame, radius_arcsec: float) -> DataFrame:
    return nearest.selectExpr(
        "* EXCEPT (ra_parent, dec_parent)",
        f"coalesce({SEPARATION} < {double_sql(radius_arcsec)}, false) AS is_matched",
    )
