"""Circulant MinHash (Li and Li, 2022), LSH band keys and exact Jaccard clustering within a tile."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.kernels.arrays import (
    list_array,
    splitmix64,
    offsets_to_run_ids,
    run_sums,
)

SKETCH_SCHEMA = "size long, set_low long, set_high long, bands array<long>"

_SHINGLES_PER_CHUNK = 512
_CELLS_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. A pair exactly at the threshold shares no band with probability at most
    ``miss_rate``; the false negative rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    rows_per_band: int = 6
    miss_rate: float = 1e-5
    universe_bits: int = 20
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "The threshold and the miss rate must lie between 0 and 1."
            )
        if min(self.shingle_words, self.rows_per_band) < 1:
            raise ValueError("Shingles and bands need a width of at least 1.")

    @property
    def n_bands(self) -> int:
        """The minimum number of bands that keeps the false negative rate within ``miss_rate``."""
        band_miss_prob = 1 - self.threshold**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for integer comparisons without floating-point error."""
        return Fraction(self.threshold).limit_denominator(10_000)


class CirculantMinHash:
    """Computes MinHash signatures using only two permutations of the shingle universe.

    The first permutation shuffles the shingles. Signature element ``k`` is their minimum value under
    the second permutation, circularly shifted by ``k``. A shingle's values for the whole signature
    are therefore one contiguous slice of that permutation.
    """

    def __init__(self, similarity: SimilarityConfig):
        rng = np.random.default_rng(similarity.seed)
        universe = np.arange(1 << similarity.universe_bits, dtype=np.uint32)
        self._band_shape = (similarity.n_bands, similarity.rows_per_band)
        n_hashes = math.prod(self._band_shape)
        self.scattering = rng.permutation(universe)
        self.circulant = rng.permutation(universe)
        wrapped = np.resize(self.circulant, len(universe) + n_hashes - 1)
        self._shifts = sliding_window_view(wrapped, n_hashes)
        self._salts = (
            rng.integers(2**63, size=self._band_shape, dtype=np.uint64) * 2 + 1
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per set of shingle hashes."""
        n_slots, n_hashes = self._shifts.shape
        slots = self.scattering[shingles & (n_slots - 1)].astype(np.intp)
        signatures = np.full((len(offsets) - 1, n_hashes), n_slots, np.uint32)
        for signature, (start, end) in zip(signatures, pairwise(offsets.tolist())):
            for chunk_start in range(start, end, _SHINGLES_PER_CHUNK):
                values = self._shifts[
                    slots[chunk_start : min(chunk_start + _SHINGLES_PER_CHUNK, end)]
                ]
                np.minimum(signature, values.min(axis=0), out=signature)
        return signatures

    def sketch(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return the ``SKETCH_SCHEMA`` columns: each set's size, 128-bit digest and band keys."""
        banded = self.signatures(shingles, offsets).reshape(-1, *self._band_shape)
        keys = splitmix64(
            np.einsum("sbr,br->sb", banded + np.uint64(1), self._salts)
        ).view(np.int64)
        return {
            "size": np.diff(offsets),
            "set_low": run_sums(splitmix64(shingles), offsets).view(np.int64),
            "set_high": run_sums(splitmix64(~shingles), offsets).view(np.int64),
            "bands": list_array(keys.ravel(), np.arange(len(offsets)) * keys.shape[1]),
        }


def find_component_roots(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the lowest index in each set's connected component of a tile's exact Jaccard graph."""
    sizes = np.diff(offsets)
    intersections = _intersection_sizes(shingles, offsets)
    unions = sizes[:, None] + sizes - intersections
    adjacency = intersections * threshold.denominator >= unions * threshold.numerator
    roots = np.arange(len(sizes), dtype=np.int32)
    while True:
        min_roots = np.minimum(
            roots, np.where(adjacency, roots, len(roots)).min(axis=1)
        )
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product (valid off the diagonal)."""
    n_sets = len(offsets) - 1
    order = np.argsort(shingles)
    is_duplicate = np.zeros(len(order) + 1, bool)
    is_duplicate[1:-1] = shingles[order[1:]] == shingles[order[:-1]]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    rows = offsets_to_run_ids(offsets)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersections = np.zeros((n_sets, n_sets), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(_CELLS_PER_CHUNK // n_sets, 1)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
