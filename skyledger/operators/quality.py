"""Data quality checks that flag rather than drop rows, with summaries and a pass-rate gate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from skyledger.operators.frames import create_literal_df
from skyledger.operators.keys import aggregate

ALL_PASS_COLUMN = "qc_all_pass"
GATE_THRESHOLD_PCT = 90


@dataclass(frozen=True)
class Check:
    """A named SQL condition. Only blocking checks determine whether a row passes."""

    name: str
    condition: str
    blocking: bool = True


class QualityGateError(ValueError):
    """Raised when too few rows pass the blocking checks for the run to continue."""

    def __init__(self, summary: Row, threshold_pct: float):
        self.summary = summary
        self.threshold_pct = threshold_pct
        if summary.n_total:
            reason = f"{summary.pass_pct:.2f}% of {summary.n_total} rows pass"
        else:
            reason = "there are no rows"
        super().__init__(
            f"Quality gate failed: {reason}, and {threshold_pct}% must pass."
        )


def apply_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add the blocking flags, their three-valued AND, then the advisory flags. Keeps all rows."""
    blocking = [check for check in checks if check.blocking]
    advisory = [check for check in checks if not check.blocking]
    all_pass_sql = " AND ".join(check.name for check in blocking) or "true"
    flagged_df = df.selectExpr(
        "*", *(f"{check.condition} AS {check.name}" for check in blocking)
    )
    return flagged_df.selectExpr(
        "*",
        f"{all_pass_sql} AS {ALL_PASS_COLUMN}",
        *(f"{check.condition} AS {check.name}" for check in advisory),
    )


def meets_gate_sql(
    n_pass: str, n_total: str, threshold_pct: float = GATE_THRESHOLD_PCT
) -> str:
    """Build the gate's SQL predicate. Exact arithmetic lets a rate equal to the threshold pass."""
    return f"({n_total} > 0 AND 100 * {n_pass} >= {threshold_pct}BD * {n_total})"


def quality_report(
    flagged_df: DataFrame,
    checks: Sequence[Check],
    threshold_pct: float = GATE_THRESHOLD_PCT,
) -> DataFrame:
    """Return one row of pass/fail totals, the gate result and per-check counts, in a single scan.

    A null result counts as failed in the totals, but as unknown in the per-check counts.
    """
    check_counts = (f"""struct(
            '{check.name}' AS check_name,
            {check.blocking} AS is_blocking,
            count_if(NOT {check.name}) AS n_failed,
            count_if({check.name} IS NULL) AS n_unknown,
            count_if({check.name}) AS n_passed)""" for check in checks)
    counts_df = aggregate(
        flagged_df,
        n_total="count(*)",
        n_pass=f"count_if({ALL_PASS_COLUMN})",
        checks=f"array({', '.join(check_counts)})",
    )
    return counts_df.selectExpr(
        "n_total",
        "n_pass",
        "n_total - n_pass AS n_fail",
        "try_divide(100 * n_pass, n_total) AS pass_pct",
        "try_divide(100 * (n_total - n_pass), n_total) AS fail_pct",
        f"{meets_gate_sql('n_pass', 'n_total', threshold_pct)} AS gate_passed",
        "checks",
    )


def quality_summary(
    flagged_df: DataFrame, threshold_pct: float = GATE_THRESHOLD_PCT
) -> DataFrame:
    """Return the totals and the gate result, without per-check counts."""
    return quality_report(flagged_df, (), threshold_pct).drop("checks")


def failure_breakdown(flagged_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its failed, unknown and passed row counts."""
    return quality_report(flagged_df, checks).selectExpr("inline(checks)")


def get_failing_rows(flagged_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return rows that do not pass, with the names of their failed and unknown blocking checks."""

    def check_names_sql(state: str) -> str:
        names = (
            f"IF({c.name} IS {state}, '{c.name}', NULL)" for c in checks if c.blocking
        )
        return f"array_compact(array({', '.join(names)}))"

    return flagged_df.filter(f"{ALL_PASS_COLUMN} IS NOT TRUE").selectExpr(
        "*",
        f"{check_names_sql('FALSE')} AS failed_checks",
        f"{check_names_sql('NULL')} AS unknown_checks",
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts, mean, standard deviation and range per numeric column, in a single scan."""
    unpivoted_df = df.select(*columns).unpivot(
        [], list(columns), "column_name", "value"
    )
    profiles_df = aggregate(
        unpivoted_df,
        ["column_name"],
        n_values="count(value)",
        n_null="count(*) - count(value)",
        mean_value="avg(value)",
        stddev_value="stddev_samp(value)",
        min_value="min(value)",
        max_value="max(value)",
    )
    names_df = create_literal_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(profiles_df, "column_name", "left").fillna(
        0, ["n_values", "n_null"]
    )
