"""Observation schema, data quality checks and per-source aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions import checks
from skyledger.functions.sphere import is_valid_position_sql
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.quality import Check, apply_checks
from skyledger.operators.schema import enforce_schema
from skyledger.operators.sky import SkyPoints
from skyledger.operators.slots import has_salt, bucketed_lookup_join

MEASUREMENTS = (
    "ra_parent",
    "dec_parent",
    "ra_peak",
    "dec_peak",
    "frequency",
    "beam_maj",
    "separation_prior",
    "flux_peak",
    "noise",
    "sn",
    "flux_aper",
    "eflux_aper",
    "z_phot",
    "zsp_best_avail",
)

# Required columns of an observation export. Extra columns pass through.
OBSERVATION_TYPES = {
    "id_new": "string",
    "srcid": "bigint",
    "band": "string",
    "projectid": "string",
    "file": "string",
    **dict.fromkeys(MEASUREMENTS, "double"),
}

OBSERVATION_CHECKS = (
    Check("qc_valid_coords", checks.valid_coords_sql("ra_peak", "dec_peak")),
    Check("qc_positive_noise", checks.positive_sql("noise")),
    Check("qc_sn_consistent", checks.ratio_consistent_sql("flux_peak", "noise", "sn")),
    Check(
        "qc_separation", checks.offset_within_beam_sql("separation_prior", "beam_maj")
    ),
    Check("qc_zphot", checks.positive_sql("z_phot"), blocking=False),
    Check("qc_zspec", checks.positive_sql("zsp_best_avail"), blocking=False),
)

# Per-source aggregate expressions over flagged observations. The position is the smallest valid
# coordinate pair, so the result is deterministic regardless of row order.
SOURCE_AGGREGATES = {
    "position": f"""min(IF({is_valid_position_sql("ra_parent", "dec_parent")},
        struct(ra_parent, dec_parent), NULL))""",
    "n_observations": "count(*)",
    "has_multiple_observations": "count(*) > 1",
    "bands_observed": "sort_array(collect_set(band))",
    "last_observed_at": "max(observed_at)",
    "n_gap_rows": "count_if(zsp_best_avail < 0)",
    "z_original": "max(IF(zsp_best_avail > 0, zsp_best_avail, NULL))",
    "z_photometric": "max(IF(z_phot > 0, z_phot, NULL))",
    "best_sn": "max(IF(qc_all_pass, sn, NULL))",
}

MULTIPLICITY_COLUMNS = ("n_observations", "has_multiple_observations", "bands_observed")

# Counts across sources. These require the ``position`` and ``n_observations`` aggregates.
SOURCE_COUNTS = {
    "n_repeated_sources": "count_if(n_observations > 1)",
    "n_positions": "count(id_new, ra_parent)",
}


def flag_observations(
    raw: DataFrame, rules: Sequence[Check] = OBSERVATION_CHECKS
) -> DataFrame:
    """Cast raw rows to the schema and add quality flags. Stateless, so it also works on streams."""
    return apply_checks(enforce_schema(raw, OBSERVATION_TYPES), rules)


def validate_observations(
    raw: DataFrame, rules: Sequence[Check] = OBSERVATION_CHECKS
) -> DataFrame:
    """Build typed silver rows with quality flags and per-source observation counts and bands.

    No rows are dropped: repeat observations are valid data, and failing rows are kept for auditing.
    """
    return with_multiplicity(flag_observations(raw, rules))


def with_multiplicity(flagged: DataFrame) -> DataFrame:
    """Add the per-source ``MULTIPLICITY_COLUMNS`` to every observation."""
    multiplicity = summarise_sources(flagged, *MULTIPLICITY_COLUMNS)
    return join_by_source(flagged, multiplicity, rows_per_key="n_observations")


def join_by_source(
    observations: DataFrame,
    lookup: DataFrame,
    how: str = "left",
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join ``lookup`` on ``id_new``, using a bucketed join if the observations are bucketed."""
    if has_salt(observations):
        return bucketed_lookup_join(observations, lookup, "id_new", how)
    return lookup_join(observations, lookup, ["id_new"], how, rows_per_key=rows_per_key)


def summarise_sources(observations: DataFrame, *agg_names: str) -> DataFrame:
    """Compute the named ``SOURCE_AGGREGATES`` per ``id_new``, including null, in a single scan.

    ``position`` expands to ``ra_parent`` and ``dec_parent``, null if there is no valid position.
    """
    sources = aggregate(
        observations,
        ["id_new"],
        **{name: SOURCE_AGGREGATES[name] for name in agg_names},
    )
    return sources.select(
        "id_new", *("position.*" if name == "position" else name for name in agg_names)
    )


def get_source_positions(observations: DataFrame, *agg_names: str) -> DataFrame:
    """Return one prior position per matchable source, plus any requested aggregates."""
    return filter_matchable_sources(
        summarise_sources(observations, "position", *agg_names)
    )


def filter_matchable_sources(sources: DataFrame) -> DataFrame:
    """Keep the summarised sources that have both an id and a position."""
    return sources.filter("id_new IS NOT NULL AND ra_parent IS NOT NULL")


def source_points(sources: DataFrame) -> SkyPoints:
    """Build ``SkyPoints`` from prior source positions, which are more precise than measured peaks."""
    return SkyPoints(
        filter_matchable_sources(sources), "id_new", "ra_parent", "dec_parent"
    )
