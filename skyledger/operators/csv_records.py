"""Reassembly of CSV records with multiline quoted cells. A stray quote affects only its line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.csv_cells import quoting_status_sql, strip_trailing_cr_sql
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import checkpoint, stage

LINES_PER_BLOCK = 10_000

_BLOCK_KEYS = ["part", "block"]
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_PRECEDING_LINES_WINDOW = (
    f"OVER (PARTITION BY part, block ORDER BY line_no {_PRECEDING_FRAME})"
)
_FOLLOWING_LINES_WINDOW = (
    f"OVER (PARTITION BY part, block ORDER BY line_no DESC {_PRECEDING_FRAME})"
)
_PRECEDING_BLOCKS_WINDOW = f"OVER (PARTITION BY part ORDER BY block {_PRECEDING_FRAME})"
_FOLLOWING_BLOCKS_WINDOW = (
    f"OVER (PARTITION BY part ORDER BY block DESC {_PRECEDING_FRAME})"
)


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge ``(part, line_no, line_text)`` rows into records, each numbered by its first line.

    The first line of a part is its header and is numbered 0. After that, a record is the shortest
    well-formed run of lines; a line that starts no such run is a record by itself. Lines are sorted
    only within blocks, and quoting state is propagated between blocks via one summary row each.
    """
    # A line that can open a multiline record closes one instead if it is already inside it. The
    # state is therefore the parity of the count of such lines since the last close-only line.
    counted = _flag_multiline_starts(lines).selectExpr(
        "*", f"count_if(can_open) {_PRECEDING_LINES_WINDOW} AS n_openers"
    )
    last_reset_sql = "max(IF(continued = 'whole' AND NOT can_open, n_openers, NULL))"
    last_opener_sql = "max(IF(can_open, n_above, NULL))"
    blocks = aggregate(
        counted,
        _BLOCK_KEYS,
        n="count_if(can_open)",
        settled=last_reset_sql,
        opener=last_opener_sql,
    )
    running_totals = blocks.selectExpr(
        "*", f"coalesce(sum(n) {_PRECEDING_BLOCKS_WINDOW}, 0) AS n_before"
    )
    block_state = running_totals.selectExpr(
        *_BLOCK_KEYS,
        f"coalesce(max(n_before + settled) {_PRECEDING_BLOCKS_WINDOW}, 0) - n_before AS settled_before",
        f"max(opener) {_PRECEDING_BLOCKS_WINDOW} AS opener_before",
    )
    line_state = counted.selectExpr(
        "*",
        f"{last_reset_sql} {_PRECEDING_LINES_WINDOW} AS settled",
        f"{last_opener_sql} {_PRECEDING_LINES_WINDOW} AS opener",
    )
    is_continuation_sql = "(n_openers - coalesce(settled, settled_before)) % 2 = 1"
    record_lines = line_state.join(stage(block_state).hinted, _BLOCK_KEYS).selectExpr(
        "part",
        "struct(line_no, line_text) AS line",
        f"IF({is_continuation_sql}, coalesce(opener, opener_before), n_above) AS line_no",
    )
    record_text_sql = r"array_join(sort_array(collect_list(line)).line_text, '\n')"
    return aggregate(record_lines, ["part", "line_no"], line_text=record_text_sql)


def _flag_multiline_starts(lines: DataFrame) -> DataFrame:
    """Add ``block``, ``n_above`` (preceding lines in the part) and the ``can_open`` flag."""
    continuation_status_sql = quoting_status_sql("""concat('"', bare)""")
    partitioned = lines.selectExpr(
        "*", f"line_no DIV {LINES_PER_BLOCK} AS block"
    ).repartition(*_BLOCK_KEYS)
    classified = checkpoint(
        partitioned.selectExpr(
            "*", f"{strip_trailing_cr_sql('line_text')} AS bare"
        ).selectExpr(
            "* EXCEPT (bare)",
            f"{quoting_status_sql('bare')} AS afresh",
            f"{continuation_status_sql} AS continued",
        )
    )
    first_ending_sql = "min_by(continued, line_no) FILTER (WHERE continued != 'open')"
    block_state = aggregate(
        classified, _BLOCK_KEYS, n="count(*)", ending=first_ending_sql
    ).selectExpr(
        *_BLOCK_KEYS,
        f"coalesce(sum(n) {_PRECEDING_BLOCKS_WINDOW}, 0) AS lines_before",
        f"last(ending, true) {_FOLLOWING_BLOCKS_WINDOW} AS ending_after",
    )
    next_ending_sql = f"coalesce(last(nullif(continued, 'open'), true) {_FOLLOWING_LINES_WINDOW}, ending_after)"
    joined = classified.join(stage(block_state).hinted, _BLOCK_KEYS)
    return (
        joined.selectExpr("*", f"{next_ending_sql} <=> 'whole' AS is_closed_below")
        .selectExpr(
            "*", f"lines_before + count(*) {_PRECEDING_LINES_WINDOW} AS n_above"
        )
        .selectExpr(
            "*", "afresh = 'open' AND is_closed_below AND n_above > 0 AS can_open"
        )
    )
