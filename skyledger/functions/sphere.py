"""Geometry on the celestial sphere. Coordinates are in degrees and distances in arcseconds."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.casts import is_finite_sql

ARCSEC_PER_DEGREE = 3600
ARCSEC_PER_RADIAN = math.degrees(ARCSEC_PER_DEGREE)
AXES = ("x", "y", "z")

# Margin added to a chord length before pruning; well above the rounding error of a unit vector.
CHORD_TOLERANCE = 1e-14


def chord_length(arcsec: float) -> float:
    """Convert an angular separation to the Euclidean distance between two unit vectors."""
    return 2 * math.sin(min(arcsec / ARCSEC_PER_RADIAN, math.pi) / 2)


def is_valid_position_sql(ra: str, dec: str) -> str:
    """Check that a position is valid; never null. Any finite RA is accepted because it wraps."""
    return f"coalesce({is_finite_sql(ra)} AND abs({dec}) <= 90, false)"


def unit_vector_sql(ra: str, dec: str) -> dict[str, str]:
    """Return unit vector components by axis, avoiding special cases for poles and RA wraparound."""
    longitude = f"radians({ra} % 360)"
    return {
        "x": f"({_cosine_sql(dec)} * cos({longitude}))",
        "y": f"({_cosine_sql(dec)} * sin({longitude}))",
        "z": f"sin(radians({dec}))",
    }


def position_sql(x: str, y: str, z: str) -> tuple[str, str]:
    """Convert a Cartesian vector of any length to right ascension and declination."""
    return f"degrees(atan2({y}, {x}))", f"degrees(atan2({z}, hypot({x}, {y})))"


def vector_norm_sql(template: str) -> str:
    """Compute the Euclidean norm from a component template with an ``{axis}`` placeholder."""
    squares = (f"pow({template.format(axis=axis)}, 2)" for axis in AXES)
    return f"sqrt({' + '.join(squares)})"


def separation_sql(ra1: str, dec1: str, ra2: str, dec2: str) -> str:
    """Compute the great-circle distance, numerically stable from coincident to antipodal points.

    The haversine and its complement are each summed from non-negative terms to avoid catastrophic
    cancellation.
    """
    delta_ra = f"({ra1} % 360 - {ra2} % 360)"
    half_delta_ra = f"radians({delta_ra} - 360 * rint({delta_ra} / 360)) / 2"
    cos_product = f"{_cosine_sql(dec1)} * {_cosine_sql(dec2)}"
    haversine = f"pow(sin(radians({dec1} - {dec2}) / 2), 2) + {cos_product} * pow(sin({half_delta_ra}), 2)"
    complement = f"pow(sin(radians({dec1} + {dec2}) / 2), 2) + {cos_product} * pow(cos({half_delta_ra}), 2)"
    return f"(degrees(2 * atan2(sqrt({haversine}), sqrt({complement}))) * {ARCSEC_PER_DEGREE})"


def separation_arcsec(ra1: str, dec1: str, ra2: str, dec2: str) -> Column:
    """Return the great-circle distance between two positions, from 0 to 648,000 arcseconds."""
    return F.expr(separation_sql(ra1, dec1, ra2, dec2))


def _cosine_sql(dec: str) -> str:
    """Compute the cosine of a declination so that it is exactly zero at the poles."""
    return f"sin(radians(90 - abs({dec})))"
