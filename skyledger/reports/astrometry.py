"""Pointing errors per mask, where a mask is the telescope pointing a spectrum was taken in."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.catalogue.matches import MATCH_RADIUS_ARCSEC
from skyledger.catalogue.observations import source_points
from skyledger.catalogue.spectra import spectrum_points
from skyledger.functions.sphere import (
    ARCSEC_PER_RADIAN,
    AXES,
    vector_norm_sql,
    position_sql,
    unit_vector_sql,
)
from skyledger.functions.sql_text import double_sql
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.sky import SEPARATION, SkyIndex
from skyledger.operators.staging import checkpoint


def realign_masks(
    primaries: DataFrame,
    sources: DataFrame,
    *,
    n_iterations: int = 5,
    min_pairs: int = 5,
    pairing_radius_arcsec: float = 1.0,
    match_radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Estimate each mask's shift and count its matched objects before and after correction.

    Uses translation-only iterative closest point (ICP): pair every object with its nearest source,
    shift the mask by the mean offset, and repeat. All masks are processed together against a
    single spatial index of the sources.
    """
    index = SkyIndex(
        source_points(sources), max(pairing_radius_arcsec, match_radius_arcsec)
    )
    points = spectrum_points(primaries.filter("root IS NOT NULL"))
    objects = checkpoint(
        points.usable_rows().selectExpr("root", *points.vector_columns(""))
    )

    def shift_and_match(with_shifts: DataFrame) -> DataFrame:
        ra, dec = position_sql(*(f"{axis} + shift_{axis}" for axis in AXES))
        corrected = with_shifts.selectExpr(
            "* EXCEPT (x, y, z)", f"{ra} AS ra", f"{dec} AS dec"
        )
        return index.nearest(spectrum_points(corrected))

    is_paired = f"{SEPARATION} < {double_sql(pairing_radius_arcsec)}"
    target = unit_vector_sql("ra_parent", "dec_parent")
    current = unit_vector_sql("ra", "dec")
    next_shift_exprs = {
        f"shift_{axis}": f"""max(shift_{axis}) + IF(count_if({is_paired}) >= {min_pairs},
            avg(IF({is_paired}, {target[axis]} - {current[axis]}, NULL)), 0)"""
        for axis in AXES
    }
    n_matched = f"count_if({SEPARATION} < {double_sql(match_radius_arcsec)})"
    n_matched_before = f"coalesce(max(n_matched_before), {n_matched})"

    zero_shift = [f"0D AS shift_{axis}" for axis in AXES]
    pairs = shift_and_match(
        objects.selectExpr("*", *zero_shift, "bigint(NULL) AS n_matched_before")
    )
    for _ in range(n_iterations):
        masks = aggregate(
            pairs,
            ["root"],
            n_objects="count(*)",
            n_matched_before=n_matched_before,
            **next_shift_exprs,
        )
        pairs = shift_and_match(
            lookup_join(objects, masks, ["root"], rows_per_key="n_objects")
        )
    return aggregate(
        pairs,
        ["root"],
        n_objects="count(*)",
        shift_arcsec=f"max({vector_norm_sql('shift_{axis}')}) * {double_sql(ARCSEC_PER_RADIAN)}",
        n_matched_before=n_matched_before,
        n_matched_after=n_matched,
    )
