"""One-to-one cross-matching by sky position."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from skyledger.operators.assignment import greedy_assignment
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.ranking import rank_within
from skyledger.operators.sky.grid import max_cell_occupancy, pairs_within
from skyledger.operators.sky.points import SEPARATION, SkyPoints
from skyledger.operators.staging import checkpoint

# Above this many rows at one position, candidate pairs are derived by rank, not fully enumerated.
MAX_COPIES = 32
SMALL_CANDIDATE_COUNT = 8
RADIUS_GROWTH_FACTOR = 6


def match_one_to_one(
    left: SkyPoints, right: SkyPoints, radius_arcsec: float
) -> DataFrame:
    """Greedily match rows strictly within the radius, closest first, using each row at most once.

    Returns the two keys, which must be unique on their sides, and ``separation_arcsec``.

    Where both sides are dense, the search starts at a radius that gives each row only a few
    candidates, and then expands. The closest pairs take priority anyway, and removing matched rows
    reduces the density, so the full set of pairs in a dense region is never materialised.
    """
    left, right = (
        side.with_rows(checkpoint(side.usable_rows().select(side.key, *side.position)))
        for side in (left, right)
    )
    density_ratio = max(
        max_cell_occupancy(left, right, radius_arcsec) / SMALL_CANDIDATE_COUNT, 1
    )
    match_dfs = []
    for remaining_steps in range(
        math.ceil(math.log(density_ratio, RADIUS_GROWTH_FACTOR**2)), 0, -1
    ):
        match_dfs.append(
            _match_within_radius(
                left, right, radius_arcsec / RADIUS_GROWTH_FACTOR**remaining_steps
            )
        )
        left, right = (
            _get_unmatched_points(side, match_dfs[-1]) for side in (left, right)
        )
        if left.rows.isEmpty() or right.rows.isEmpty():
            return union_all(match_dfs)
    return union_all([*match_dfs, _match_within_radius(left, right, radius_arcsec)])


def _get_unmatched_points(points: SkyPoints, matches_df: DataFrame) -> SkyPoints:
    unmatched_df = lookup_join(
        points.rows, matches_df.select(points.key), [points.key], "left_anti"
    )
    return points.with_rows(checkpoint(unmatched_df))


def _match_within_radius(
    left: SkyPoints, right: SkyPoints, radius_arcsec: float
) -> DataFrame:
    hot_positions_df = aggregate(left.rows, left.position, n="count(*)").filter(
        f"n > {MAX_COPIES}"
    )
    if hot_positions_df.isEmpty():
        pairs_df = pairs_within(right, left, radius_arcsec, min_cell_arcsec=0)
    else:
        pairs_df = _find_rank_aligned_pairs(left, right, radius_arcsec)
    columns = (left.key, right.key, SEPARATION)
    return greedy_assignment(pairs_df.select(*columns), *columns)


def _find_rank_aligned_pairs(
    left: SkyPoints, right: SkyPoints, radius_arcsec: float
) -> DataFrame:
    """Return pairs within the radius, pruning those that greedy assignment can never select.

    Rows that share a position are matched in key order, so rows at two positions pair up by rank.
    The rank at one position can exceed the rank at the other by at most the number of other
    candidates within its radius.
    """
    left_df = rank_within(left.rows, left.position, [left.key], "left_no", "n_left")
    right_df = rank_within(
        right.rows, right.position, [right.key], "right_no", "n_right"
    )
    left_positions = left.with_rows(
        left_df.filter("left_no = 1").select(*left.position, "n_left")
    )
    right_positions = right.with_rows(
        right_df.filter("right_no = 1").select(*right.position, "n_right")
    )
    pairs_df = checkpoint(
        pairs_within(right_positions, left_positions, radius_arcsec, min_cell_arcsec=0)
    )

    left_counts_df = aggregate(pairs_df, left.position, n_near_left="sum(n_right)")
    right_counts_df = aggregate(pairs_df, right.position, n_near_right="sum(n_left)")
    counts_df = lookup_join(
        lookup_join(pairs_df, left_counts_df, left.position),
        right_counts_df,
        right.position,
    )
    min_rank = "greatest(left_no - (n_near_left - n_right), 1)"
    max_rank = "least(left_no + (n_near_right - n_left), n_right)"
    candidates_df = (
        lookup_join(left_df.drop("n_left"), counts_df, left.position, "inner")
        .filter(f"{min_rank} <= {max_rank}")
        .selectExpr("*", f"explode(sequence({min_rank}, {max_rank})) AS right_no")
    )
    return lookup_join(
        candidates_df, right_df.drop("n_right"), [*right.position, "right_no"], "inner"
    )
