"""Reports on cross-match quality and its sensitivity to the matching strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.catalogue.matches import MATCH_RADIUS_ARCSEC, match_within_radius
from skyledger.catalogue.observations import source_points
from skyledger.catalogue.spectra import spectrum_points
from skyledger.functions.sphere import ARCSEC_PER_DEGREE
from skyledger.functions.sql_text import double_sql
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.sky import (
    NEIGHBOUR_RANK,
    SEPARATION,
    SkyPoints,
    SkyTree,
    match_one_to_one,
    pairs_within,
    summarise_nearby,
)
from skyledger.operators.staging import checkpoint

REVIEW_RADIUS_ARCSEC = 2.0


def match_rate(matches: DataFrame) -> DataFrame:
    """Compute the object match rate per mask and in total. A low rate indicates a bad pointing."""
    masks = checkpoint(
        aggregate(
            matches, ["root"], n_total="count(*)", n_matched="count_if(is_matched)"
        )
    )
    total = aggregate(
        masks,
        n_total="coalesce(sum(n_total), 0)",
        n_matched="coalesce(sum(n_matched), 0)",
    )
    levels = [
        masks.selectExpr("'mask' AS level", "*"),
        total.selectExpr("'total' AS level", "*"),
    ]
    return union_all(levels).selectExpr(
        "*", "try_divide(100 * n_matched, n_total) AS match_pct"
    )


def candidate_pairs(
    primaries: DataFrame,
    sources: DataFrame,
    radius_arcsec: float = REVIEW_RADIUS_ARCSEC,
) -> DataFrame:
    """Return object-source pairs within the radius, with the candidate count for each side."""
    candidates = pairs_within(
        source_points(checkpoint(sources)), _to_object_points(primaries), radius_arcsec
    )
    pairs = with_counts = checkpoint(candidates.select("objid", "id_new", SEPARATION))
    for key, count_column in (
        ("objid", "n_sources_near"),
        ("id_new", "n_objects_near"),
    ):
        counts = aggregate(pairs, [key], **{count_column: "count(*)"})
        with_counts = lookup_join(with_counts, counts, [key], rows_per_key=count_column)
    return with_counts


def one_to_one_match(
    primaries: DataFrame, sources: DataFrame, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Greedily match objects to sources one-to-one, taking the closest pairs first."""
    return match_one_to_one(
        _to_object_points(primaries), source_points(sources), radius_arcsec
    )


def nearest_sources(primaries: DataFrame, sources: DataFrame, k: int = 3) -> DataFrame:
    """Return each object's ``k`` nearest sources at any distance, to assess match ambiguity."""
    nearest = SkyTree(source_points(sources), k).nearest(_to_object_points(primaries))
    return nearest.dropna(subset=NEIGHBOUR_RANK).select(
        "objid", NEIGHBOUR_RANK, "id_new", SEPARATION
    )


def nearest_spectrum_per_source(
    primaries: DataFrame, sources: DataFrame, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Reverse-match each source to its nearest object and flag mutual matches."""
    sources = checkpoint(sources)
    objects = match_within_radius(
        _to_object_points(primaries).rows, sources, radius_arcsec
    ).selectExpr("objid", "ra", "dec", "id_new AS chosen_source")
    nearest = SkyTree(spectrum_points(objects)).nearest(source_points(sources))
    is_matched = f"coalesce({SEPARATION} < {double_sql(radius_arcsec)}, false)"
    return nearest.selectExpr(
        "id_new",
        "objid",
        SEPARATION,
        f"{is_matched} AS is_matched",
        f"{is_matched} AND chosen_source <=> id_new AS is_mutual",
    )


def match_radius_sweep(
    primaries: DataFrame,
    sources: DataFrame,
    radii_mas: Sequence[int] = range(100, 2001, 100),
    displacement_arcsec: float = 30,
) -> DataFrame:
    """Count real and chance matches at each radius, using a single search at the largest radius.

    Chance matches are estimated by offsetting every object towards the equator, far enough to miss
    its true counterpart while staying in the same field.
    """
    shift = double_sql(displacement_arcsec / ARCSEC_PER_DEGREE)
    probes = (
        _to_object_points(primaries)
        .usable_rows()
        .selectExpr(
            "ra",
            f"stack(2, true, dec, false, dec - IF(dec >= 0, {shift}, -{shift})) AS (is_real, dec)",
        )
    )
    nearest = match_within_radius(probes, sources, max(radii_mas) / 1000)
    count_structs = (
        f"""struct(
            {radius} AS radius_mas,
            count_if(is_real) AS n_objects,
            count_if(is_real AND {SEPARATION} < {double_sql(radius / 1000)}) AS n_matched,
            count_if(NOT is_real AND {SEPARATION} < {double_sql(radius / 1000)}) AS n_chance)"""
        for radius in radii_mas
    )
    return aggregate(nearest, tallies=f"array({', '.join(count_structs)})").selectExpr(
        "inline(tallies)"
    )


def match_to_prior_catalogue(
    primaries: DataFrame,
    sources: DataFrame,
    prior: DataFrame,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Compare each object's match in the full prior catalogue with its observed-source match."""
    observed_matches = match_within_radius(
        _to_object_points(primaries).rows, sources, radius_arcsec
    ).selectExpr("objid", "ra", "dec", "id_new AS observed_id_new")
    prior_sources = prior.select("id_new", "ra_parent", "dec_parent")
    return match_within_radius(
        observed_matches, prior_sources, radius_arcsec
    ).selectExpr(
        "objid",
        "id_new",
        SEPARATION,
        "observed_id_new",
        "NOT id_new <=> observed_id_new AS is_changed",
    )


def peak_versus_prior_match(
    matches: DataFrame,
    observations: DataFrame,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Check whether each object matches the same source by measured peak as by prior position."""
    objects = matches.selectExpr(
        "objid", "ra", "dec", "IF(is_matched, id_new, NULL) AS prior_id_new"
    )
    peaks = observations.filter("id_new IS NOT NULL").select(
        "id_new", "ra_peak", "dec_peak"
    )
    with_peaks = summarise_nearby(
        spectrum_points(objects),
        SkyPoints(peaks, "id_new", "ra_peak", "dec_peak"),
        radius_arcsec,
        count="n_peaks",
        nearest="peak_id_new",
    )
    agreement_expr = """CASE
        WHEN prior_id_new = peak_id_new THEN 'same'
        WHEN prior_id_new != peak_id_new THEN 'different'
        WHEN prior_id_new IS NOT NULL THEN 'prior_only'
        WHEN peak_id_new IS NOT NULL THEN 'peak_only'
        ELSE 'neither'
    END"""
    return with_peaks.selectExpr(
        "objid",
        "prior_id_new",
        "peak_id_new",
        "n_peaks",
        f"{agreement_expr} AS agreement",
    )


def ambiguous_sources(matches: DataFrame) -> DataFrame:
    """Find sources matched by multiple objects. ``matches`` must include ``n_observations``."""
    sources = aggregate(
        matches.filter("is_matched"),
        ["id_new"],
        n_objects="count(*)",
        objids="sort_array(collect_list(objid))",
        z_min="min(zgrade)",
        z_max="max(zgrade)",
        n_extra_rows="max(n_observations) * (count(*) - 1)",
    )
    return sources.filter("n_objects > 1")


def _to_object_points(primaries: DataFrame) -> SkyPoints:
    return spectrum_points(primaries.select("objid", "ra", "dec"))
