"""Spectrum schema, secure-grade filtering and selection of each object's primary spectrum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.sql_text import quoted
from skyledger.operators.keys import get_first_per_key
from skyledger.operators.ranking import rank_within
from skyledger.operators.schema import enforce_schema
from skyledger.operators.sky import SkyPoints

# Grades are categorical, not ordinal: only this value marks a secure redshift.
SECURE_GRADE = 3

# Required columns of a release. Extra columns pass through.
SPECTRUM_TYPES = {
    "objid": "bigint",
    "ra": "double",
    "dec": "double",
    "file": "string",
    "root": "string",
    "valid": "boolean",
    "grade": "int",
    "zgrade": "double",
    "effexptm": "double",
}

# The primary spectrum has the longest exposure; the other columns are deterministic tiebreakers.
PRIMARY_ORDER = (
    "-effexptm",
    "file",
    "root",
    "ra",
    "dec",
    "zgrade",
    "catalogue_version",
    "valid",
)


def cast_spectra(raw: DataFrame) -> DataFrame:
    """Cast an ingested release to the spectrum schema. Stateless, so it also works on streams."""
    return enforce_schema(raw, {**SPECTRUM_TYPES, "catalogue_version": "string"})


def filter_secure_spectra(raw: DataFrame, grade: int = SECURE_GRADE) -> DataFrame:
    """Return the typed spectra whose redshift is graded secure enough to update the catalogue."""
    return cast_spectra(raw).filter(f"grade = {int(grade)}")


def select_primary_spectra(
    raw: DataFrame, grade: int = SECURE_GRADE, within: Sequence[str] = ()
) -> DataFrame:
    """Build the silver rows: each object's best secure spectrum and its number of candidates.

    ``within`` lists additional grouping columns, such as the release.
    """
    secure_spectra = filter_secure_spectra(raw, grade)
    primary_spectra = get_first_per_key(
        secure_spectra,
        [*within, "objid"],
        _order_with_tiebreaker(secure_spectra),
        n_rows_per_objid="count(*)",
    )
    return primary_spectra.selectExpr(
        "*", "n_rows_per_objid > 1 AS has_multiple_rows", "1 AS row_rank_within_objid"
    )


def rank_spectra(secure_spectra: DataFrame) -> DataFrame:
    """Rank the secure spectra within each object, with the primary spectrum first."""
    ranked = rank_within(
        secure_spectra,
        ["objid"],
        _order_with_tiebreaker(secure_spectra),
        "_rank",
        "n_rows_per_objid",
    )
    return ranked.selectExpr(
        "* EXCEPT (_rank)",
        "n_rows_per_objid > 1 AS has_multiple_rows",
        "int(_rank) AS row_rank_within_objid",
    )


def spectrum_points(spectra: DataFrame) -> SkyPoints:
    """Build ``SkyPoints`` from typed spectra."""
    return SkyPoints(spectra, "objid", "ra", "dec")


def _order_with_tiebreaker(spectra: DataFrame) -> list[str]:
    """Return ``PRIMARY_ORDER`` plus a hash of any extra columns as the final tiebreaker."""
    extra_columns = [
        quoted(name)
        for name in spectra.columns
        if name not in {*SPECTRUM_TYPES, *PRIMARY_ORDER}
    ]
    return [
        *PRIMARY_ORDER,
        *([f"xxhash64({', '.join(extra_columns)})"] if extra_columns else []),
    ]
