"""Audits and aggregate measurements over flagged or validated observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.catalogue.id_repair import POSITION_TOLERANCE_ARCSEC
from skyledger.catalogue.observations import SOURCE_AGGREGATES, summarise_sources
from skyledger.functions.sphere import (
    is_valid_position_sql,
    separation_arcsec,
    separation_sql,
)
from skyledger.functions.sql_text import double_sql
from skyledger.operators.clipping import sigma_clip
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.quality import GATE_THRESHOLD_PCT, meets_gate_sql
from skyledger.operators.sampling import stratified_sample
from skyledger.operators.sky import SkyIndex, SkyPoints
from skyledger.operators.staging import checkpoint

_HAS_POSITION = is_valid_position_sql("ra_parent", "dec_parent")


def quality_by_programme_band(
    flagged_observations: DataFrame, threshold_pct: float = GATE_THRESHOLD_PCT
) -> DataFrame:
    """Roll up pass rates by programme and band, by programme and overall, labelled by ``level``."""
    per_source = aggregate(
        flagged_observations,
        ["projectid", "band", "id_new"],
        n="count(*)",
        n_passed="count_if(qc_all_pass)",
    )
    level_expr = """CASE grouping_id()
        WHEN 0 THEN 'programme_band'
        WHEN 1 THEN 'programme'
        ELSE 'total'
    END"""
    rollup_counts = per_source.rollup("projectid", "band").agg(
        F.expr(f"{level_expr} AS level"),
        F.sum("n").alias("n_rows"),
        F.count_distinct("id_new").alias("n_sources"),
        F.sum("n_passed").alias("n_pass"),
    )
    return rollup_counts.filter("n_rows > 0").selectExpr(
        "level",
        "* EXCEPT (level)",
        "n_pass / n_rows AS pass_rate",
        f"NOT {meets_gate_sql('n_pass', 'n_rows', threshold_pct)} AS below_gate",
    )


def peak_offset_audit(
    typed_observations: DataFrame, tolerance_arcsec: float = 0.05
) -> DataFrame:
    """Find observations whose reported peak-to-prior offset differs from the computed one."""
    separation = separation_arcsec("ra_parent", "dec_parent", "ra_peak", "dec_peak")
    return (
        typed_observations.filter(
            f"{_HAS_POSITION} AND {is_valid_position_sql('ra_peak', 'dec_peak')}"
        )
        .select(
            "id_new", "srcid", "separation_prior", separation.alias("measured_arcsec")
        )
        .filter(
            f"abs(measured_arcsec - separation_prior) > {double_sql(tolerance_arcsec)}"
        )
    )


def source_attribute_conflicts(typed_observations: DataFrame) -> DataFrame:
    """Find sources whose observations have conflicting prior positions or original redshifts."""
    attributes = typed_observations.filter("id_new IS NOT NULL").selectExpr(
        "id_new",
        f"IF({_HAS_POSITION}, ra_parent, NULL) AS ra_parent",
        f"IF({_HAS_POSITION}, dec_parent, NULL) AS dec_parent",
        "zsp_best_avail",
    )
    variants = checkpoint(aggregate(attributes, attributes.columns, n="count(*)"))
    conflicts = aggregate(
        variants,
        ["id_new"],
        n_observations="sum(n)",
        n_positions="count(DISTINCT ra_parent, dec_parent)",
        n_redshifts="count(DISTINCT zsp_best_avail)",
        n_variants="count(*)",
        chosen=SOURCE_AGGREGATES["position"],
    ).filter("n_positions > 1 OR n_redshifts > 1")
    offset_expr = separation_sql(
        "chosen.ra_parent", "chosen.dec_parent", "ra_parent", "dec_parent"
    )
    return aggregate(
        lookup_join(
            variants, conflicts, ["id_new"], "inner", rows_per_key="n_variants"
        ),
        ["id_new", "n_observations", "n_positions", "n_redshifts"],
        max_offset_arcsec=f"max(IF(n_positions > 1, {offset_expr}, NULL))",
    )


def prior_catalogue_reconciliation(
    typed_observations: DataFrame,
    prior: DataFrame,
    tolerance_arcsec: float = POSITION_TOLERANCE_ARCSEC,
) -> DataFrame:
    """Reconcile observed and prior sources, flagging missing sources and position mismatches."""
    observed = summarise_sources(
        typed_observations.filter("id_new IS NOT NULL"), "position", "n_observations"
    )
    prior_sources = prior.filter("id_new IS NOT NULL").selectExpr(
        "id_new",
        "true AS is_listed",
        "ra_parent AS ra_listed",
        "dec_parent AS dec_listed",
    )
    offset_expr = separation_sql("ra_parent", "dec_parent", "ra_listed", "dec_listed")
    status_expr = f"""CASE
        WHEN n_observations IS NULL THEN 'unobserved'
        WHEN is_listed IS NULL THEN 'unknown'
        WHEN NOT ({_HAS_POSITION} AND {is_valid_position_sql("ra_listed", "dec_listed")}) THEN 'unplaced'
        WHEN {offset_expr} >= {double_sql(tolerance_arcsec)} THEN 'displaced'
        ELSE 'consistent'
    END"""
    return observed.join(prior_sources, "id_new", "full").selectExpr(
        "id_new",
        "coalesce(n_observations, 0) AS n_observations",
        f"{status_expr} AS status",
    )


def misfiled_observations(
    typed_observations: DataFrame,
    prior: DataFrame,
    tolerance_arcsec: float = POSITION_TOLERANCE_ARCSEC,
) -> DataFrame:
    """Find observations whose ID is not in the prior catalogue and propose a corrected ID.

    A missing or misspelt ID splits a source in two, and only one part gets the matched redshift.
    ``evidence`` records how ``proposed_id`` was matched: by ``spelling`` (ignoring case and
    padding), by ``position``, ``both``, or ``none``. If the two methods disagree, it is
    ``conflict`` and ``proposed_id`` is null.
    """
    prior_sources = prior.filter("id_new IS NOT NULL")
    df = typed_observations.select("id_new", "srcid", "ra_parent", "dec_parent")
    orphans = checkpoint(
        lookup_join(df, prior_sources.select("id_new"), ["id_new"], "left_anti")
    )

    normalised_id_expr = "upper(trim(id_new)) AS folded_id"
    id_lookup = aggregate(
        prior_sources.selectExpr("id_new", normalised_id_expr),
        ["folded_id"],
        by_spelling="IF(count(*) = 1, min(id_new), NULL)",
    )
    id_matches = lookup_join(
        orphans.selectExpr("*", normalised_id_expr), id_lookup, ["folded_id"]
    )
    positions = prior_sources.selectExpr(
        "id_new AS by_position", "ra_parent AS ra", "dec_parent AS dec"
    )
    index = SkyIndex(SkyPoints(positions, "by_position", "ra", "dec"), tolerance_arcsec)
    evidence_expr = """CASE
        WHEN by_spelling = by_position THEN 'both'
        WHEN by_spelling != by_position THEN 'conflict'
        WHEN by_spelling IS NOT NULL THEN 'spelling'
        WHEN by_position IS NOT NULL THEN 'position'
        ELSE 'none'
    END"""
    return index.nearest(
        SkyPoints(id_matches, "srcid", "ra_parent", "dec_parent")
    ).selectExpr(
        "id_new",
        "srcid",
        "IF(by_spelling != by_position, NULL, coalesce(by_spelling, by_position)) AS proposed_id",
        f"{evidence_expr} AS evidence",
    )


def source_band_photometry(flagged_observations: DataFrame) -> DataFrame:
    """Compute the inverse-variance weighted flux of passing observations per source and band."""
    per_programme = aggregate(
        _filter_valid_fluxes(flagged_observations),
        ["id_new", "band", "projectid"],
        n="count(*)",
        least_noise="min(noise)",
        weight="sum(pow(noise, -2))",
        weighted_flux="sum(flux_peak * pow(noise, -2))",
    )
    return aggregate(
        per_programme,
        ["id_new", "band"],
        n_used="sum(n)",
        n_programmes="count(projectid)",
        best_noise="min(least_noise)",
        flux_combined=_snap_to_zero_sql("try_divide(sum(weighted_flux), sum(weight))"),
        noise_combined="pow(sum(weight), -0.5D)",
    )


def sigma_clipped_flux(
    flagged_observations: DataFrame, n_sigma: float = 3
) -> DataFrame:
    """Compute mean flux per source and band, sigma-clipping outliers that row-level checks miss."""
    clipped = sigma_clip(
        _filter_valid_fluxes(flagged_observations),
        ["id_new", "band"],
        "flux_peak",
        n_sigma,
    )
    return clipped.selectExpr(
        "* EXCEPT (mean, stddev)",
        f"{_snap_to_zero_sql('mean')} AS flux_mean",
        f"{_snap_to_zero_sql('stddev')} AS flux_stddev",
    )


def review_sample(
    flagged_observations: DataFrame, size: int = 30, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of observations, stratified by band and pass/fail status."""
    key_columns = ["id_new", "srcid", "projectid"]
    df = flagged_observations.selectExpr(
        "band", "qc_all_pass IS TRUE AS passed", *key_columns
    )
    sample = stratified_sample(df, ["band", "passed"], size, seed)
    return sample.select("band", "passed", "draw_no", "n_stratum", *key_columns)


def _filter_valid_fluxes(flagged_observations: DataFrame) -> DataFrame:
    return flagged_observations.filter("qc_all_pass").dropna(
        subset=["id_new", "band", "flux_peak"]
    )


def _snap_to_zero_sql(expr: str) -> str:
    """Return SQL that zeroes the floating-point residue left when fluxes cancel.

    The residue depends on summation order, so it is not deterministic.
    """
    return f"IF(abs({expr}) <= 1e-12, 0, {expr})"
