"""Merge runs of duplicate shingles into passages. Shingles are indexed by their first word."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from skyledger.llm.kernels.arrays import lengths_to_offsets


@dataclass(frozen=True)
class PassageRule:
    """Defines a passage as a run of at least ``min_words`` words, or runs separated by small edits."""

    width: int
    threshold: Fraction
    min_words: int
    sure_words: int

    @property
    def least_shared(self) -> int:
        """The minimum number of shingles shared by two similar passages of ``sure_words`` words."""
        overlap_ratio = 2 * self.threshold / (1 + self.threshold)
        n_shared = math.ceil((self.sure_words - self.width + 1) * overlap_ratio)
        return max(n_shared, self.min_words - self.width + 1)

    @property
    def intact_words(self) -> int:
        """The number of consecutive unedited words guaranteed in a passage, wherever edits occur."""
        if self.threshold == 1:
            return self.min_words
        shared_per_edit = 2 * (self.width - 1) * self.threshold / (1 - self.threshold)
        longest_run = min(
            math.ceil(max(self.least_shared, n_edits * shared_per_edit) / (n_edits + 1))
            for n_edits in range(self.least_shared + 1)
        )
        return min(longest_run + self.width - 1, self.min_words)

    def passages(
        self, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the first and last shingle range in each passage.

        Input ranges must be sorted and disjoint. Runs are merged if they can meet the Jaccard
        threshold after accounting for the shingles lost to gaps in both copies. Passages may overlap.
        """
        if not len(text_ids):
            return text_ids, text_ids
        breaks = np.flatnonzero(
            (text_ids[1:] != text_ids[:-1]) | (starts[1:] > ends[:-1])
        )
        first_indices = np.append(0, breaks + 1)
        last_indices = np.append(breaks, len(text_ids) - 1)
        run_sizes = (ends[last_indices] - starts[first_indices]).astype(np.int64)
        gap_sizes = (starts[breaks + 1] - ends[breaks]).astype(np.int64)

        p, q = self.threshold.as_integer_ratio()
        gains = run_sizes * (q - p)
        costs = (gap_sizes + np.minimum(gap_sizes, self.width - 1)) * p
        # Cap gaps so new content between long duplicate runs is not treated as an edit. Two runs
        # under min_words must be able to offset the cost, and the gap's word count must not exceed
        # the shingle count of either adjacent run.
        is_edit = (
            (text_ids[breaks] == text_ids[breaks + 1])
            & (costs <= 2 * (self.min_words - self.width) * (q - p))
            & (gap_sizes - self.width < np.minimum(run_sizes[:-1], run_sizes[1:]))
        )
        net_scores = gains.cumsum() - lengths_to_offsets(
            np.where(is_edit, costs, gains.sum() + 1)
        )
        suffix_max = np.maximum.accumulate(net_scores[::-1])[::-1]
        last_runs = np.searchsorted(-suffix_max, gains - net_scores, side="right") - 1

        prefix_sums = lengths_to_offsets(run_sizes)
        is_merged = prefix_sums[last_runs + 1] - prefix_sums[:-1] >= self.least_shared
        is_passage = is_merged | (run_sizes + self.width > self.min_words)
        return (
            first_indices[is_passage],
            np.where(is_merged, last_indices[last_runs], last_indices)[is_passage],
        )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking positions covered by any ``[start, end)`` range."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=length + 1) for bounds in (starts, ends)
    )
    return (start_counts - end_counts).cumsum()[:-1] > 0
