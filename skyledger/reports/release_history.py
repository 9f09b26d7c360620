"""Reports on the history of matched redshifts across releases.

All releases are curated and matched in a single pass, keyed by ``run_no``, instead of rerunning
the job for each release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.catalogue.archive import ReleaseSeries
from skyledger.catalogue.matches import select_closest_matches, match_within_radius
from skyledger.catalogue.spectra import select_primary_spectra
from skyledger.operators.changes import get_new_or_changed_rows, build_validity_ranges
from skyledger.operators.keys import aggregate


def newly_added_by_release(series: ReleaseSeries, sources: DataFrame) -> DataFrame:
    """Return sources filled by each release but not the previous one. Requires ``n_gap_rows``."""
    gap_matches = _matches(series, sources).filter(
        "is_matched AND zgrade > 0 AND n_gap_rows > 0"
    )
    filled = aggregate(
        gap_matches, ["run_no", "release_label", "id_new"], zsp_new="max(zgrade)"
    )
    return get_new_or_changed_rows(filled, "id_new", "run_no")


def source_redshift_history(series: ReleaseSeries, sources: DataFrame) -> DataFrame:
    """Return each source's closest matched redshift and file, with validity ranges by release."""
    closest = select_closest_matches(_matches(series, sources), within=["run_no"])
    return build_validity_ranges(
        closest, "id_new", "run_no", ["zgrade", "file"]
    ).selectExpr(
        "id_new",
        "valid_from AS first_run",
        "valid_to AS last_run",
        "zgrade AS zsp_new",
        "file",
        f"valid_to = {series.last_run} AS is_current",
    )


def _matches(series: ReleaseSeries, sources: DataFrame) -> DataFrame:
    primaries = select_primary_spectra(
        series.spectra, within=["run_no", "release_label"]
    )
    required_columns = [
        "run_no",
        "release_label",
        "objid",
        "ra",
        "dec",
        "zgrade",
        "file",
    ]
    return match_within_radius(primaries.select(*required_columns), sources)
