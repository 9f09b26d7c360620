"""Deterministic random sampling based on row content, independent of order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.sql_text import quoted
from skyledger.operators.joins import join_null_safe
from skyledger.operators.keys import aggregate, get_top_n_per_key


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, adding ``draw_no`` and ``n_stratum``.

    Each row gets an exponentially distributed sort key from a hash of its content, and the rows
    with the smallest keys are selected. Exact duplicates need independent keys. For ``m``
    duplicates these are generated as order statistics, with successive gaps at rates ``m``,
    ``m - 1`` and so on, so only the first ``size`` copies of a row are ever generated.
    """
    columns = [quoted(name) for name in df.columns]
    uniform_sql = f"(shiftrightunsigned(xxhash64(_hash, _i), 12) + 0.5D) / {2**52}"
    exponential_sql = f"""aggregate(
        sequence(0L, _copy), 0D, (_time, _i) -> _time - ln({uniform_sql}) / (_copies - _i))"""
    scored_df = (
        aggregate(df, columns, _copies="count(*)")
        .selectExpr(
            "*",
            f"xxhash64({seed}, {', '.join(columns)}) AS _hash",
            f"explode(sequence(0L, least(_copies, {size}) - 1)) AS _copy",
        )
        .selectExpr(*columns, f"{exponential_sql} AS _wait")
    )
    sample_df = get_top_n_per_key(
        scored_df, strata, ["_wait", *columns], size, "draw_no"
    ).drop("_wait")
    return join_null_safe(
        sample_df, aggregate(df, strata, n_stratum="count(*)"), strata, "inner"
    )
