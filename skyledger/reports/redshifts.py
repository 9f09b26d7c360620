"""Reports on how the update changed the catalogue's redshifts.

``outcomes`` has one row per source, from ``summarise_gold_outcomes`` or
``compute_outcomes_from_matches``. Where a report takes ``matches``, it must include the
source-level columns named in that report's docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.catalogue.matches import MATCH_RADIUS_ARCSEC
from skyledger.catalogue.observations import filter_matchable_sources, source_points
from skyledger.catalogue.spectra import SECURE_GRADE, spectrum_points
from skyledger.functions.redshifts import relative_offset_sql
from skyledger.functions.sql_text import double_sql
from skyledger.operators.frames import combine_summaries
from skyledger.operators.joins import join_null_safe, lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.ranking import exact_median, rank_within
from skyledger.operators.sky import summarise_nearby
from skyledger.operators.staging import checkpoint, stage
from skyledger.reports.spectra import REDSHIFT_TOLERANCE

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def gap_filled_sources(matches: DataFrame) -> DataFrame:
    """Return matches that fill a source's missing redshift. Requires ``n_gap_rows``."""
    return matches.filter("is_matched AND zgrade > 0 AND n_gap_rows > 0").selectExpr(
        "id_new",
        "objid",
        "zgrade AS zsp_new",
        "catalogue_version AS updated_version",
        "file",
        "root",
        "n_gap_rows AS n_rows_filled",
    )


def highest_new_redshifts(gap_fills: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` sources by new redshift, from gap-filling matches or gold rows."""
    order = [F.desc("zsp_new"), F.asc("id_new")]
    top_n = (
        aggregate(gap_fills, ["id_new"], zsp_new="max(zsp_new)")
        .orderBy(*order)
        .limit(n)
    )
    return top_n.select(
        F.row_number().over(Window.orderBy(*order)).alias("list_position"), "*"
    )


def withdrawn_redshifts(previous_matches: DataFrame, matches: DataFrame) -> DataFrame:
    """Find previously filled redshifts that are missing again, with the reason for each.

    The gold table flags only additions, so these removals would otherwise go unreported. Returns
    one row for each object that previously supplied the redshift. Requires ``n_gap_rows``.
    """
    matches = checkpoint(matches)
    filled_ids = gap_filled_sources(matches).select("id_new").distinct()
    previous_fills = gap_filled_sources(previous_matches)
    withdrawn = lookup_join(
        previous_fills, filled_ids, ["id_new"], "left_anti", costly_facts=True
    )
    current_matches = matches.selectExpr("objid", "struct(is_matched, id_new) AS now")
    reason_expr = """CASE
        WHEN now IS NULL THEN 'no_secure_spectrum'
        WHEN NOT now.is_matched THEN 'moved_away'
        WHEN now.id_new != id_new THEN 'matched_elsewhere'
        ELSE 'redshift_retracted'
    END"""
    return join_null_safe(withdrawn, current_matches, ["objid"], "left").selectExpr(
        "id_new",
        "objid",
        "zsp_new AS zsp_lost",
        "updated_version",
        "file",
        f"{reason_expr} AS reason",
    )


def remeasured_redshifts(
    matches: DataFrame, tolerance: float = REDSHIFT_TOLERANCE
) -> DataFrame:
    """Label remeasured redshifts as confirmed, conflicting or spoiled. Requires ``z_original``."""
    offset_expr = relative_offset_sql("zgrade", "z_original")
    verdict_expr = f"""CASE
        WHEN zgrade <= 0 THEN 'spoiled'
        WHEN abs({offset_expr}) <= {double_sql(tolerance)} THEN 'confirmed'
        ELSE 'conflicting'
    END"""
    remeasured = matches.filter("is_matched").dropna(subset=["zgrade", "z_original"])
    return remeasured.selectExpr(
        "id_new",
        "objid",
        "z_original AS z_old",
        "zgrade AS z_new",
        f"{verdict_expr} AS verdict",
    )


def coverage_summary(outcomes: DataFrame) -> DataFrame:
    """Return one row counting all sources and those with an original, updated or new redshift."""
    return aggregate(
        outcomes,
        n_sources="count(*)",
        n_original="count(z_original)",
        n_updated="count(z_updated)",
        n_newly_added="count_if(is_newly_added)",
    )


def source_summary(outcomes: DataFrame) -> DataFrame:
    """Return gold row counts per source, ranked lexicographically by ID with nulls first."""
    counts = checkpoint(outcomes.select("id_new", "n_rows", "n_filled"))
    return rank_within(counts, [], ["id_new IS NOT NULL", "id_new"], "sort_position")


def sky_coverage_map(outcomes: DataFrame, cells_per_degree: int = 16) -> DataFrame:
    """Compute source counts and redshift coverage per sky grid cell. Requires ``position``."""
    # Wrap before scaling to avoid integer overflow for any finite right ascension.
    ra_cell_expr = (
        f"pmod(floor(ra_parent % 360 * {cells_per_degree}), {360 * cells_per_degree})"
    )
    with_cells = filter_matchable_sources(outcomes).selectExpr(
        "*",
        f"int({ra_cell_expr}) AS ra_cell",
        f"int(floor(dec_parent * {cells_per_degree})) AS dec_cell",
    )
    return aggregate(
        with_cells,
        ["ra_cell", "dec_cell"],
        n_sources="count(*)",
        n_original="count(z_original)",
        n_updated="count(z_updated)",
        n_filled="count(z_filled)",
    )


def photometric_redshift_accuracy(
    outcomes: DataFrame, max_bin: int = 6, outlier_threshold: float = 0.15
) -> DataFrame:
    """Compute ``z_photometric`` bias, scatter and outliers per unit spectroscopic redshift bin."""
    offsets = checkpoint(
        outcomes.dropna(subset=["z_photometric", "z_updated"]).selectExpr(
            f"int(least(z_updated, {max_bin})) AS z_bin",
            f"{relative_offset_sql('z_photometric', 'z_updated')} AS delta",
        )
    )
    bias = stage(exact_median(offsets, ["z_bin"], "delta", "bias"))
    with_bias = lookup_join(offsets, bias, ["z_bin"])
    mad_by_bin = exact_median(with_bias, ["z_bin"], "abs(delta - bias)", "deviation")
    bin_counts = aggregate(
        with_bias,
        ["z_bin", "bias"],
        n_sources="count(*)",
        n_outliers=f"count_if(abs(delta) > {double_sql(outlier_threshold)})",
    )
    return bin_counts.join(mad_by_bin, "z_bin").selectExpr(
        "z_bin",
        "n_sources",
        "bias",
        f"{double_sql(MAD_TO_SIGMA)} * deviation AS scatter",
        "n_outliers",
    )


def follow_up_targets(
    outcomes: DataFrame,
    typed_spectra: DataFrame,
    min_sn: float = 5,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Find high-S/N sources with no redshift and count the nearby insecure spectra to review.

    ``outcomes`` must include each source's ``position`` and ``best_sn``.
    """
    targets = outcomes.filter(
        f"best_sn >= {double_sql(min_sn)} AND z_updated IS NULL"
    ).select("id_new", "ra_parent", "dec_parent", "best_sn")
    insecure = typed_spectra.filter(f"NOT grade <=> {SECURE_GRADE}").select(
        "objid", "ra", "dec"
    )
    return summarise_nearby(
        source_points(targets),
        spectrum_points(insecure),
        radius_arcsec,
        "n_insecure_spectra",
    )


def stage_retention(
    raw_observations: DataFrame,
    raw_spectra: DataFrame,
    matches: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Count rows before and after each stage to show where they are dropped or fan out.

    Requires ``n_rows_per_objid`` in ``matches`` and each source's ``position`` in ``outcomes``.
    """
    counts = combine_summaries(
        aggregate(raw_observations, observed="count(*)"),
        aggregate(raw_spectra, spectra="count(*)"),
        aggregate(
            matches,
            secure="sum(n_rows_per_objid)",
            primaries="count(*)",
            searched="count(*)",
            matched="count_if(is_matched)",
        ),
        aggregate(
            outcomes,
            validated="sum(n_observations)",
            positions="count(id_new, ra_parent)",
            gold="sum(n_rows)",
        ),
    )
    return retention_by_stage(counts)


def retention_by_stage(counts: DataFrame) -> DataFrame:
    """Unpivot a single row of table counts into one row of retention metrics per stage."""
    unpivot_expr = """stack(6,
        'validation', observed, validated,
        'grade_filter', spectra, secure,
        'primary_choice', secure, primaries,
        'unique_positions', observed, positions,
        'match', searched, matched,
        'enrichment', observed, gold) AS (stage, n_before, n_after)"""
    return (
        counts.fillna(0)
        .selectExpr(unpivot_expr)
        .selectExpr(
            "*",
            "n_before = n_after AS counts_agree",
            "try_divide(100 * n_after, n_before) AS kept_pct",
        )
    )
