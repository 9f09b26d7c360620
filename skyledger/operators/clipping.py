"""Outlier-robust means using sigma clipping."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.sql_text import double_sql
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import checkpoint, stage

_STATS_AGGREGATES = {
    "n_kept": "count(*)",
    "mean": "avg(_value)",
    "stddev": "stddev_samp(_value)",
    "_low": "min(_value)",
    "_high": "max(_value)",
}


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, n_sigma: float = 3
) -> DataFrame:
    """Per key, drop values beyond ``n_sigma`` standard deviations from the mean until convergence.

    Returns ``n_input``, plus the ``n_kept``, ``mean`` and ``stddev`` of the retained values. These
    always form an interval, so each pass is a plain aggregation and no group is ever collected.
    Converged groups are excluded from later passes, and most converge on the first.
    """

    def within_bounds_sql(column: str) -> str:
        return f"abs({column} - mean) <= {double_sql(n_sigma)} * stddev"

    is_converged_sql = f"_low = _high OR ({within_bounds_sql('_low')} AND {within_bounds_sql('_high')})"
    values = df.selectExpr(*keys, f"{value_col} AS _value").filter("_value IS NOT NULL")
    n_values = math.inf
    stats = aggregate(values, keys, n_input="count(*)", **_STATS_AGGREGATES)
    converged = []
    while True:
        groups = stage(stats, n_open_values=f"sum(IF({is_converged_sql}, 0, n_kept))")
        converged.append(groups.rows.filter(is_converged_sql))
        n_unconverged_values = groups.metrics["n_open_values"]
        if not n_unconverged_values:
            return union_all(converged).drop("_low", "_high")

        unconverged = groups.reduced_to(groups.rows.filter(f"NOT ({is_converged_sql})"))
        inliers = lookup_join(values, unconverged, keys, "inner").filter(
            f"_value >= _low AND _value <= _high AND {within_bounds_sql('_value')}"
        )
        # Checkpoint the values again only if that at least halves the input to later passes.
        if 2 * n_unconverged_values < n_values:
            inliers = checkpoint(inliers.select(*keys, "n_input", "_value"))
            values = inliers.drop("n_input")
            n_values = n_unconverged_values
        stats = aggregate(inliers, [*keys, "n_input"], **_STATS_AGGREGATES)
