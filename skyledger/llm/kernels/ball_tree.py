"""Maximum inner product search by branch and bound on a ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from skyledger.llm.kernels.arrays import concat_ranges, run_offsets

LEAF_SIZE = 256
NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max

# Doubles represent integers exactly up to this limit and multiply much faster than int64.
_MAX_EXACT_DOUBLE = 2.0**52
_MAX_EXACT_LONG = 2.0**62
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class BallNode:
    """A subtree whose vectors lie within ``radius`` of ``centre``. Only leaves store ``rows``."""

    centre: np.ndarray
    radius: float
    least_id: int
    children: tuple[BallNode, ...] = ()
    rows: np.ndarray | None = None


def build_tree(
    vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray | None = None
) -> BallNode:
    """Build a ball tree by median splits between two distant pivots, breaking ties by id."""
    rows = np.argsort(ids) if rows is None else rows
    points = vectors[rows].astype(float)
    centre = points.mean(axis=0)
    distances = np.linalg.norm(points - centre, axis=1)
    radius = distances.max() + _ROUNDING_MARGIN * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(rows) <= LEAF_SIZE:
        return BallNode(centre, radius, ids[rows[0]], rows=rows)
    left_pivot = points[distances.argmax()]
    right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
    halves = np.array_split(
        np.argsort(points @ (right_pivot - left_pivot), kind="stable"), 2
    )
    children = tuple(build_tree(vectors, ids, rows[np.sort(half)]) for half in halves)
    return BallNode(centre, radius, ids[rows[0]], children)


class TopKSearch:
    """Top-k search of one shard for a batch of queries, ranked by highest score, then lowest id.

    Each query has a pruning threshold (``_bar_scores``, ``_bar_ids``) that a candidate must match or
    outrank. It starts as the query's k-th result from previously searched shards and tightens as
    better results are found in this one.
    """

    def __init__(
        self,
        queries: np.ndarray,
        exclude_ids: np.ndarray | None,
        threshold_scores: np.ndarray,
        threshold_ids: np.ndarray,
        k: int,
    ):
        self._queries = queries
        self._own_ids = exclude_ids
        self._k = k
        self._directions = queries.astype(float)
        self._norms = np.linalg.norm(self._directions, axis=1)
        self._bar_scores = threshold_scores.copy()
        self._bar_ids = threshold_ids.copy()
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.full((len(queries), k), NO_ID)
        self.n_scored = 0

    def run(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Populate ``scores`` and ``ids``. Slots with no qualifying candidate keep ``NO_SCORE``."""
        score_bound = (
            self._norms.max() * np.linalg.norm(vectors.astype(float), axis=1).max()
        )
        if score_bound >= _MAX_EXACT_LONG:
            raise OverflowError("These vectors' inner products may not fit in 64 bits.")
        self._vectors, self._vector_ids = vectors, ids
        self._factors = (
            self._directions if score_bound < _MAX_EXACT_DOUBLE else self._queries
        )
        root = build_tree(vectors, ids)
        query_indices = np.arange(len(self._queries))
        self._visit(root, query_indices, self._upper_bounds(root, query_indices))

    def _upper_bounds(self, node: BallNode, active: np.ndarray) -> np.ndarray:
        bounds = (
            self._directions[active] @ node.centre + self._norms[active] * node.radius
        )
        return np.floor(bounds).clip(-_MAX_EXACT_LONG, _MAX_EXACT_LONG).astype(np.int64)

    def _clears_bar(
        self, active: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        thresholds = self._bar_scores[active]
        return (scores > thresholds) | (
            (scores == thresholds) & (ids <= self._bar_ids[active])
        )

    def _visit(self, node: BallNode, active: np.ndarray, bounds: np.ndarray) -> None:
        active = active[self._clears_bar(active, bounds, node.least_id)]
        if not len(active):
            return
        if not node.children:
            self._score(node.rows, active)
            return
        # Each query visits the child with the higher upper bound first.
        left, right = node.children
        left_bounds = self._upper_bounds(left, active)
        right_bounds = self._upper_bounds(right, active)
        left_first = left_bounds >= right_bounds
        self._visit(left, active[left_first], left_bounds[left_first])
        self._visit(right, active, right_bounds)
        self._visit(left, active[~left_first], left_bounds[~left_first])

    def _score(self, rows: np.ndarray, active: np.ndarray) -> None:
        ids = self._vector_ids[rows]
        leaf_vectors = self._vectors[rows].astype(self._factors.dtype)
        scores = (self._factors[active] @ leaf_vectors.T).astype(np.int64)
        self.n_scored += scores.size
        is_candidate = self._clears_bar(active[:, None], scores, ids)
        if self._own_ids is not None:
            is_candidate &= self._own_ids[active, None] != ids
        active_indices, leaf_indices = np.nonzero(is_candidate)
        if len(active_indices):
            self._admit(
                active[active_indices],
                scores[active_indices, leaf_indices],
                ids[leaf_indices],
            )

    def _admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        updated = np.unique(query_indices)
        query_indices = np.concatenate([query_indices, np.repeat(updated, self._k)])
        scores = np.concatenate([scores, self.scores[updated].ravel()])
        ids = np.concatenate([ids, self.ids[updated].ravel()])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            concat_ranges(
                run_offsets(query_indices[order])[:-1], np.full(len(updated), self._k)
            )
        ]
        self.scores[updated] = scores[top_k].reshape(-1, self._k)
        self.ids[updated] = ids[top_k].reshape(-1, self._k)
        full = updated[self.scores[updated, -1] != NO_SCORE]
        self._bar_scores[full], self._bar_ids[full] = (
            self.scores[full, -1],
            self.ids[full, -1],
        )
