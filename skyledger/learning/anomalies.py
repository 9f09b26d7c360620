"""Detect observations that pass all quality checks but are outliers for their band and programme.

Each feature's baseline is a centre (median) and a spread (median absolute deviation, MAD), so
outliers cannot mask each other until they make up half of a group. Every group's estimate is shrunk
towards that of its parent group, weighted by sample size.

A programme may also use a less common instrument setting, such as a second beam size. Its spread is
widened to cover that setting, but only within the plausible range for the band.

For small tables, medians are aggregated and joined back with a broadcast join. In large tables,
most groups have only a few rows per partition, so the quantile sketches are larger than the rows
themselves. In that case ``use_window`` shuffles the rows by group once, and only hot keys use
map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from skyledger.functions.casts import finite_or_null_sql
from skyledger.functions.sql_text import double_sql
from skyledger.operators.frames import union_all
from skyledger.operators.joins import join_null_safe, lookup_join, split_hot_keys
from skyledger.operators.keys import aggregate
from skyledger.operators.ranking import rank_within
from skyledger.operators.staging import SizedFrame, checkpoint

# Flux differences are normalised by the noise combined with a fractional calibration error, so a
# source is not flagged just for being bright. The square root corrects for each flux contributing
# to the median it is compared with.
FEATURES = {
    "flux_change": """try_divide(
        flux_peak - usual_flux, hypot(noise, 0.1D * usual_flux) * sqrt(1 - 1 / n_fluxes))""",
    "aperture_excess": "try_divide(flux_aper - flux_peak, hypot(eflux_aper, 0.3D * flux_aper))",
    "log_noise": "log10(noise)",
    "log_error_ratio": "log10(eflux_aper) - log10(noise)",
    "log_beam": "log10(beam_maj)",
    "log_frequency": "log10(frequency)",
}

# Weight of the parent group's baseline, as an equivalent number of observations.
PRIOR_SAMPLE_SIZE = 3
# Lower bound on the spread, so small changes in an otherwise constant feature are not extreme.
MIN_SPREAD = 0.02
# A setting's minimum share of a programme, and its maximum distance in spreads from the band centre.
SETTING_SHARE = 0.02
PLAUSIBLE_SPREADS = 3

_IDENTITY_COLUMNS = ("id_new", "srcid", "band", "projectid")
_SERIES_KEYS = ["id_new", "band"]
_LEVEL_KEYS = ["depth", "band", "projectid"]
_GROUP_KEYS = ["trait", *_LEVEL_KEYS]
_FEATURE_ROW_BYTES = 128
_QUANTILE_ACCURACY = 1000
# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def score_anomalies(flagged_df: DataFrame, score_threshold: float = 5.0) -> DataFrame:
    """Score and rank the observations that pass quality checks by their most anomalous feature.

    ``anomaly_score`` is that feature's distance from ``usual_value`` in robust standard deviations.
    ``programme_weight`` is the weight of the row's own programme in the baseline.
    """
    n_rows = flagged_df.count()
    use_window = not SizedFrame(
        flagged_df, n_rows, n_rows * _FEATURE_ROW_BYTES
    ).fits_broadcast
    features_df = checkpoint(
        compute_features(flagged_df.filter("qc_all_pass"), use_window)
    )

    def feature_score_sql(name: str) -> str:
        baseline = f"normal['{name}']"
        spread = f"IF({name} < {baseline}.centre, {baseline}.below, {baseline}.above)"
        return f"""struct(
            abs({name} - {baseline}.centre) / {spread} AS anomaly_score,
            '{name}' AS trait,
            {name} AS trait_value,
            {baseline}.centre AS usual_value,
            {spread} AS usual_spread,
            {baseline}.weight AS programme_weight)"""

    baselines_df = fit_baselines(features_df, use_window)
    joined_df = lookup_join(
        features_df, baselines_df, ["band", "projectid"], rows_per_key="n_rows"
    )
    scored_df = joined_df.selectExpr(
        *_IDENTITY_COLUMNS,
        f"inline(array(greatest({', '.join(map(feature_score_sql, FEATURES))})))",
    )
    ranked_df = rank_within(
        checkpoint(scored_df),
        [],
        ["-anomaly_score", *_IDENTITY_COLUMNS],
        "anomaly_rank",
    )
    return ranked_df.selectExpr(
        "anomaly_rank",
        "* EXCEPT (anomaly_rank)",
        f"anomaly_score >= {double_sql(score_threshold)} AS is_suspicious",
    )


def compute_features(valid_df: DataFrame, use_window: bool = False) -> DataFrame:
    """Return each observation's identifiers and ``FEATURES``, null where they cannot be computed."""
    measurements_df = valid_df.select(
        *_IDENTITY_COLUMNS,
        "flux_peak",
        "noise",
        "flux_aper",
        "eflux_aper",
        "beam_maj",
        "frequency",
    )
    if use_window:
        hot_df, non_hot_df = split_hot_keys(measurements_df, _SERIES_KEYS)
        with_median_df = _median_flux_via_join(hot_df).unionByName(
            _median_flux_via_window(non_hot_df)
        )
    else:
        with_median_df = _median_flux_via_join(measurements_df)
    return with_median_df.selectExpr(
        *_IDENTITY_COLUMNS,
        *(f"{finite_or_null_sql(expr)} AS {name}" for name, expr in FEATURES.items()),
    )


def fit_baselines(features_df: DataFrame, use_window: bool = False) -> DataFrame:
    """Fit ``normal`` per band and programme: a map of feature to centre and lower/upper spread."""
    stats_df = checkpoint(
        _group_stats_via_window(features_df)
        if use_window
        else _group_stats_via_join(features_df)
    )
    bands_df = _shrink_estimates(
        stats_df.filter("depth = 1"), stats_df.filter("depth = 0"), ["trait"]
    )
    programmes_df = _shrink_estimates(
        stats_df.filter("depth = 2"), bands_df, ["trait", "band"]
    )
    lower_bound = (
        f"greatest(tails[0], wider_centre - {PLAUSIBLE_SPREADS} * wider_spread)"
    )
    upper_bound = f"least(tails[1], wider_centre + {PLAUSIBLE_SPREADS} * wider_spread)"
    tail_z_score = NormalDist().inv_cdf(1 - SETTING_SHARE)
    baseline = f"""struct(
        centre,
        greatest(spread, (centre - {lower_bound}) / {tail_z_score}) AS below,
        greatest(spread, ({upper_bound} - centre) / {tail_z_score}) AS above,
        weight)"""
    return aggregate(
        programmes_df,
        ["band", "projectid"],
        n_rows="max(n)",
        normal=f"map_from_entries(collect_list(struct(trait, {baseline})))",
    )


def _median_flux_via_join(measurements_df: DataFrame) -> DataFrame:
    medians_df = aggregate(
        measurements_df.filter("id_new IS NOT NULL AND flux_peak IS NOT NULL"),
        _SERIES_KEYS,
        n_fluxes="count(*)",
        usual_flux=_median_sql("flux_peak"),
    )
    return lookup_join(measurements_df, medians_df, _SERIES_KEYS)


def _median_flux_via_window(measurements_df: DataFrame) -> DataFrame:
    flux = "IF(id_new IS NULL, NULL, flux_peak)"
    over = _over_sql(_SERIES_KEYS)
    return measurements_df.selectExpr(
        "*",
        f"nullif(count({flux}) {over}, 0) AS n_fluxes",
        f"{_median_bounds_sql(flux)} {over} AS middle",
    ).selectExpr("* EXCEPT (middle)", f"{_midpoint_sql('middle')} AS usual_flux")


def _group_stats_via_join(features_df: DataFrame) -> DataFrame:
    """Compute ``n``, ``centre``, ``spread`` and ``tails`` per non-empty ``_GROUP_KEYS`` group."""
    unpivoted_df = features_df.unpivot(
        ["band", "projectid"], list(FEATURES), "trait", "value"
    )
    values_df = _explode_levels(unpivoted_df.filter("value IS NOT NULL"))
    medians_df = aggregate(
        values_df, _GROUP_KEYS, n="count(*)", centre=_median_sql("value")
    )
    return aggregate(
        lookup_join(values_df, medians_df, _GROUP_KEYS, rows_per_key="n"),
        [*_GROUP_KEYS, "n", "centre"],
        spread=_spread_sql("value", "centre"),
        tails=_tail_quantiles_sql("value"),
    )


def _group_stats_via_window(features_df: DataFrame) -> DataFrame:
    """Compute the same statistics as ``_group_stats_via_join`` with one shuffle of wide rows."""
    exploded_df = _explode_levels(features_df.select("band", "projectid", *FEATURES))
    hot_df, non_hot_df = split_hot_keys(exploded_df, _LEVEL_KEYS)
    median_bounds = {f"{name}_middle": _median_bounds_sql(name) for name in FEATURES}
    window_exprs = (
        f"{expr} {_over_sql(_LEVEL_KEYS)} AS {name}"
        for name, expr in median_bounds.items()
    )
    dfs_with_bounds = [
        lookup_join(
            hot_df,
            aggregate(hot_df, _LEVEL_KEYS, n="count(*)", **median_bounds),
            _LEVEL_KEYS,
            rows_per_key="n",
        ),
        non_hot_df.selectExpr("*", *window_exprs),
    ]

    def feature_stats_sql(name: str) -> str:
        centre = _midpoint_sql(f"{name}_middle")
        return f"""struct(
            '{name}' AS trait,
            count({name}) AS n,
            max({centre}) AS centre,
            {_spread_sql(name, centre)} AS spread,
            {_tail_quantiles_sql(name)} AS tails)"""

    stats_expr = f"array({', '.join(map(feature_stats_sql, FEATURES))})"
    stats_df = union_all(
        [aggregate(df, _LEVEL_KEYS, estimates=stats_expr) for df in dfs_with_bounds]
    )
    return stats_df.selectExpr(*_LEVEL_KEYS, "inline(estimates)").filter("n > 0")


def _explode_levels(rows: DataFrame) -> DataFrame:
    """Explode each row into three rollup levels: global (depth 0), band (1) and programme (2)."""
    return rows.selectExpr("*", "explode(array(0, 1, 2)) AS depth").selectExpr(
        "* EXCEPT (band, projectid)",
        "IF(depth > 0, band, NULL) AS band",
        "IF(depth > 1, projectid, NULL) AS projectid",
    )


def _shrink_estimates(
    own: DataFrame, parent_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    prior_df = parent_df.selectExpr(
        *join_keys, "centre AS wider_centre", "spread AS wider_spread"
    )
    weighted_df = join_null_safe(own, prior_df, join_keys, "inner").selectExpr(
        "*", f"n / (n + {PRIOR_SAMPLE_SIZE}) AS weight"
    )
    return weighted_df.selectExpr(
        "* EXCEPT (centre, spread)",
        "weight * centre + (1 - weight) * wider_centre AS centre",
        "pow(spread, weight) * pow(wider_spread, 1 - weight) AS spread",
    )


def _median_sql(value: str) -> str:
    """Approximate the median in bounded memory, averaging the middle pair of small even samples."""
    return _midpoint_sql(_median_bounds_sql(value))


def _median_bounds_sql(value: str) -> str:
    return f"percentile_approx({value}, array(0.5, 0.500001), {_QUANTILE_ACCURACY})"


def _midpoint_sql(bounds: str) -> str:
    return f"({bounds}[0] / 2 + {bounds}[1] / 2)"


def _spread_sql(value: str, centre: str) -> str:
    return f"greatest({_MAD_TO_SIGMA} * {_median_sql(f'abs({value} - {centre})')}, {MIN_SPREAD})"


def _tail_quantiles_sql(value: str) -> str:
    probabilities = f"array({SETTING_SHARE}, {1 - SETTING_SHARE})"
    return f"percentile_approx({value}, {probabilities}, {_QUANTILE_ACCURACY})"


def _over_sql(partition_keys: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_keys)})"
