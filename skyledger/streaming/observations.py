"""Streaming jobs for raw observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.catalogue.observations import (
    MULTIPLICITY_COLUMNS,
    flag_observations,
    summarise_sources,
)
from skyledger.functions.times import is_later_by_sql, utc_date_sql
from skyledger.operators.keys import aggregate
from skyledger.operators.quality import meets_gate_sql
from skyledger.plans.config import Rules
from skyledger.streaming.runner import StreamSink

LATE_AFTER_DAYS = 60


def validate_arrivals(
    raw: DataFrame, sink: StreamSink, rules: Rules = Rules()
) -> StreamingQuery:
    """Append each observation exactly once, with typed columns and quality flags."""
    return sink.append(flag_observations(raw, rules.checks))


def monitor_quality(
    raw: DataFrame,
    sink: StreamSink,
    rules: Rules = Rules(),
    late_after_days: int = LATE_AFTER_DAYS,
) -> StreamingQuery:
    """Upsert counts and the quality gate result per observation month, keyed by ``month_start``."""
    observations_df = flag_observations(raw, rules.checks).selectExpr(
        "*", f"trunc({utc_date_sql('observed_at')}, 'month') AS month_start"
    )
    monthly_df = aggregate(
        observations_df,
        ["month_start"],
        n_total="count(*)",
        n_pass="count_if(qc_all_pass)",
        n_late=f"count_if({is_later_by_sql('delivered_at', 'observed_at', late_after_days)})",
    )
    gate_sql = meets_gate_sql("n_pass", "n_total", rules.gate_pct or 0)
    return sink.upsert(
        monthly_df.selectExpr("*", f"{gate_sql} AS gate_passed"), ["month_start"]
    )


def track_multiplicity(raw: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Upsert each source's observation count, bands and latest timestamp, keyed by ``id_new``."""
    sources_df = summarise_sources(
        flag_observations(raw), *MULTIPLICITY_COLUMNS, "last_observed_at"
    )
    return sink.upsert(sources_df, ["id_new"])
