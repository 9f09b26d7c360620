"""Approximate aggregates using mergeable sketches. Each scans once and shuffles no raw keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.catalogue.archive import ReleaseSeries
from skyledger.catalogue.spectra import filter_secure_spectra
from skyledger.functions.sql_text import double_sql
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import checkpoint

# Distinct counts use 2^14 registers, for a standard error below 1%.
SKETCH_BITS = 14
# The rank error of a percentile is at most n_values / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Pre-merge sketches into this many groups so that no single task receives every partition's sketch.
MERGE_GROUPS = 256


def source_counts(typed_observations: DataFrame) -> DataFrame:
    """Estimate distinct sources, and those with a redshift, per programme and in total."""
    hashed = typed_observations.selectExpr(
        "projectid",
        "zsp_best_avail",
        "IF(id_new IS NULL, NULL, xxhash64(id_new)) AS source",
    )
    programme_sketches = aggregate(
        hashed,
        ["projectid"],
        n="count(*)",
        sources=f"hll_sketch_agg(source, {SKETCH_BITS})",
        with_redshift=f"hll_sketch_agg(IF(zsp_best_avail > 0, source, NULL), {SKETCH_BITS})",
    )
    levels_expr = (
        "stack(2, 'programme', projectid, 'total', NULL) AS (level, projectid)"
    )
    return aggregate(
        programme_sketches.selectExpr(levels_expr, "n", "sources", "with_redshift"),
        ["level", "projectid"],
        n_rows="sum(n)",
        approx_sources="hll_sketch_estimate(hll_union_agg(sources))",
        approx_with_redshift="hll_sketch_estimate(hll_union_agg(with_redshift))",
    )


def depth_quantiles(
    typed_observations: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate noise percentiles per band, as a baseline for choosing a threshold."""
    fractions = ", ".join(double_sql(percentile / 100) for percentile in percentiles)
    band_stats = aggregate(
        typed_observations.filter("noise > 0"),
        ["band"],
        n_values="count(*)",
        noise_values=f"percentile_approx(noise, array({fractions}), {QUANTILE_ACCURACY})",
    )
    quantile_structs = (
        f"struct({percentile} AS pct, n_values, noise_values[{index}] AS noise_value)"
        for index, percentile in enumerate(percentiles)
    )
    return band_stats.selectExpr(
        "band", f"inline(array({', '.join(quantile_structs)}))"
    )


def heavy_sources(observations: DataFrame, min_share: float = 0.0002) -> DataFrame:
    """Find heavy hitters: all sources that account for at least ``min_share`` of the rows.

    The frequent-items sketch never undercounts, and overcounts by at most
    ``3.5 * n_total / n_counters``. It is sized to keep that error below half of ``min_share``,
    so the result may also include sources with more than half that share.
    """
    n_counters = math.ceil(7 / min_share)
    top_k = math.ceil(2 / min_share)
    ids = observations.filter("id_new IS NOT NULL").selectExpr(
        "id_new", f"pmod(spark_partition_id(), {MERGE_GROUPS}) AS merge_group"
    )
    sketches = aggregate(
        ids,
        ["merge_group"],
        n="count(*)",
        sketch=f"approx_top_k_accumulate(id_new, {n_counters})",
    )
    merged = aggregate(
        sketches.selectExpr("*", "0 AS whole"),
        ["whole"],
        n_total="sum(n)",
        sketch=f"approx_top_k_combine(sketch, {n_counters})",
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (id_new, approx_rows)",
        "n_total",
    ).filter(f"approx_rows >= {min_share}BD * n_total")


def release_overlap(series: ReleaseSeries) -> DataFrame:
    """Estimate the secure object counts and their intersection for each pair of releases."""
    sketches = aggregate(
        filter_secure_spectra(series.spectra),
        ["run_no"],
        objects=f"theta_sketch_agg(objid, {SKETCH_BITS})",
    )
    releases = checkpoint(
        series.releases.rows.join(sketches, "run_no", "left").selectExpr(
            "*", "coalesce(theta_sketch_estimate(objects), 0) AS n_objects"
        )
    )
    # Self-join only the sketches (one per release), not the underlying rows.
    earlier = releases.filter(f"run_no < {series.last_run}").selectExpr(
        "struct(*) AS earlier",
        f"explode(sequence(run_no + 1, {series.last_run})) AS later_run",
    )
    later = releases.selectExpr("struct(*) AS later", "run_no AS later_run")
    intersection_expr = "theta_intersection(earlier.objects, later.objects)"
    overlap_expr = f"coalesce(theta_sketch_estimate({intersection_expr}), 0)"
    return earlier.join(later, "later_run").selectExpr(
        "earlier.release_label AS earlier_release",
        "later.release_label AS later_release",
        "earlier.n_objects AS approx_earlier",
        "later.n_objects AS approx_later",
        f"least({overlap_expr}, earlier.n_objects, later.n_objects) AS approx_shared",
    )
