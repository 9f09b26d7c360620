"""Data quality predicates. Each returns true, false, or null if a required value is missing.

Each check has two forms: one takes column names, which may contain special characters, and returns
a ``Column``; the other takes SQL expressions and returns a SQL string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.sql_text import double_sql, quoted


def valid_coords(ra: str, dec: str) -> Column:
    """Apply ``valid_coords_sql`` to the named columns."""
    return F.expr(valid_coords_sql(quoted(ra), quoted(dec)))


def positive(value: str) -> Column:
    """Apply ``positive_sql`` to the named column."""
    return F.expr(positive_sql(quoted(value)))


def ratio_consistent(flux: str, noise: str, snr: str, **thresholds: float) -> Column:
    """Apply ``ratio_consistent_sql`` to the named columns."""
    return F.expr(
        ratio_consistent_sql(quoted(flux), quoted(noise), quoted(snr), **thresholds)
    )


def offset_within_beam(offset: str, beam: str, **thresholds: float) -> Column:
    """Apply ``offset_within_beam_sql`` to the named columns."""
    return F.expr(offset_within_beam_sql(quoted(offset), quoted(beam), **thresholds))


def valid_coords_sql(ra: str, dec: str) -> str:
    """Check that both coordinates are within their valid ranges, inclusive."""
    return f"({ra} >= 0 AND {ra} <= 360 AND abs({dec}) <= 90)"


def positive_sql(value: str) -> str:
    """Check that the value is positive. Catalogues use negative sentinels for "not measured"."""
    return f"({value} > 0)"


def ratio_consistent_sql(
    flux: str, noise: str, snr: str, tolerance: float = 0.5
) -> str:
    """Check that the reported signal-to-noise ratio matches flux / noise within ``tolerance``.

    Without a positive flux there is no ratio to compare, so only the noise must be positive.
    """
    within_tolerance = (
        f"abs(try_divide({flux}, {noise}) - {snr}) < {double_sql(tolerance)}"
    )
    return f"IF({flux} > 0, {within_tolerance}, {noise} > 0)"


def offset_within_beam_sql(
    offset: str,
    beam: str,
    min_beam: float = 0.25,
    factor: float = 0.6,
    fallback: float = 0.2,
) -> str:
    """Check the peak offset against ``factor * beam``, or ``fallback`` for a small or null beam."""
    max_offset = f"{double_sql(factor)} * {beam}"
    return f"({offset} < IF({beam} > {double_sql(min_beam)}, {max_offset}, {double_sql(fallback)}))"
