"""One-to-one assignment from candidate pairs."""

from __future__ import annotations

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.operators.frames import union_all
from skyledger.operators.graph import connected_components
from skyledger.operators.joins import join_null_safe, lookup_join
from skyledger.operators.keys import get_first_per_key
from skyledger.operators.ranking import rank_within
from skyledger.operators.staging import stage

# Maximum pairs per connected component that a task processes in one pass; the rest are deferred.
PAIRS_PER_TASK = 1_000_000
MUTUAL_MATCH_PASSES = 4


def greedy_assignment(pairs: DataFrame, left: str, right: str, cost: str) -> DataFrame:
    """Accept pairs in ascending cost order, skipping those where either side is already matched.

    Ties are broken by ``left``, then ``right``; null is a regular id and sorts last. No global sort
    is needed. A mutual best match is accepted regardless of the other pairs, and a few passes of
    accepting all such matches resolve nearly everything. The remaining pairs form connected
    components, which must each be processed sequentially but are independent of one another.
    """
    strategies = itertools.cycle(
        [*[_find_mutual_best_pairs] * MUTUAL_MATCH_PASSES, _assign_per_component]
    )
    remaining = stage(pairs)
    accepted = [remaining.rows.limit(0)]
    while remaining.n_rows:
        matched = stage(next(strategies)(remaining.rows, left, right, cost))
        accepted.append(matched.rows)
        unmatched = remaining.rows
        for id_col in (left, right):
            matched_ids = matched.reduced_to(matched.rows.select(id_col))
            unmatched = lookup_join(unmatched, matched_ids, [id_col], "left_anti")
        remaining = stage(unmatched)
    return union_all(accepted)


def _find_mutual_best_pairs(
    pairs: DataFrame, left: str, right: str, cost: str
) -> DataFrame:
    """Return the pairs that rank first for both their left and right ids."""
    best_by_left = get_first_per_key(pairs, [left], [cost, right])
    best_by_right = get_first_per_key(
        pairs.select(left, right, cost), [right], [cost, left]
    )
    return join_null_safe(
        best_by_left, best_by_right.drop(cost), [left, right], "left_semi"
    )


def _assign_per_component(
    pairs: DataFrame, left: str, right: str, cost: str
) -> DataFrame:
    """Greedily match the pairs of each connected component in ascending cost order."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def match_partition(batches):
        matched_left, matched_right = set(), set()
        for batch in batches:
            is_accepted = []
            for left_id, right_id in zip(
                batch[left].to_pylist(), batch[right].to_pylist()
            ):
                is_accepted.append(
                    left_id not in matched_left and right_id not in matched_right
                )
                if is_accepted[-1]:
                    matched_left.add(left_id)
                    matched_right.add(right_id)
            yield batch.filter(pa.array(is_accepted, pa.bool_()))

    # A hash collision would only merge two components, which does not affect the result.
    edges = pairs.selectExpr(
        "*", f"xxhash64(0, {left}) AS node", f"xxhash64(1, {right}) AS other"
    )
    components = connected_components(edges.selectExpr("node AS a", "other AS b"))
    labelled_edges = lookup_join(edges, components, ["node"])
    sorted_pairs = (
        rank_within(labelled_edges, ["component"], [cost, left, right], "turn")
        .filter(f"turn <= {PAIRS_PER_TASK}")
        .repartition("component")
        .sortWithinPartitions("turn")
        .select(pairs.columns)
    )
    return sorted_pairs.mapInArrow(match_partition, sorted_pairs.schema)
