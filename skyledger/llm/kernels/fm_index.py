"""An FM-index (Ferragina and Manzini, 2000) over integer sequences, with batched pattern search."""

from __future__ import annotations

import numpy as np

from skyledger.llm.kernels.arrays import lengths_to_offsets, concat_ranges

# Padding value for patterns shorter than the width of the pattern matrix.
NO_SYMBOL = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The text must end with a unique 0 sentinel."""
    n = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = 62 // symbol_bits
    padded = np.concatenate([text, np.zeros(prefix_length, text.dtype)])
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + n]

    suffix_array = np.empty(n, np.int64)
    rank = np.empty(n, np.int64)
    rows = suffixes = np.arange(n)
    while len(rows):
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        suffix_array[rows] = suffixes
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        rank[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1])
        # Re-sort only the suffixes that are still tied, doubling the prefix length.
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * n + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word_indices = positions >> 6
        shifted = self._words[word_indices] >> (positions & 63).view(np.uint64)
        ranks = self._ones_before[word_indices + 1] - np.bitwise_count(shifted)
        return (shifted & 1).astype(bool), ranks


class WaveletTree:
    """A wavelet tree stored as one bit vector per level.

    Levels split on the least significant bit first, so the leaves are sorted by symbol. Traversing
    from a position to a symbol's leaf therefore gives the number of smaller symbols plus the rank of
    that symbol at the position: the last-to-first (LF) mapping of a Burrows-Wheeler transform.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for level in range(max(n_symbols - 1, 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to the leaves of ``symbols``, defaulting to the symbol at each position."""
        for level, bit_vector in enumerate(self._levels):
            bits, ranks = bit_vector.probe(positions)
            if symbols is not None:
                bits = symbols & (1 << level) != 0
            positions = np.where(bits, bit_vector.n_zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An index for exact pattern matching in a text of symbols from 1 to ``n_symbols - 1``.

    Stores only a wavelet tree of the Burrows-Wheeler transform and the position of every
    ``sample_every``-th suffix. The text and the full suffix array are discarded.
    """

    def __init__(self, text: np.ndarray, n_symbols: int, sample_every: int = 8):
        text = np.append(text, 0).astype(np.min_scalar_type(n_symbols))
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_every == 0
        self._n_rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], n_symbols)
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index in ``patterns`` and the text position of every match."""
        pattern_ids, start_rows, counts = self._search_backward(patterns)
        return np.repeat(pattern_ids, counts), self._locate(
            concat_ranges(start_rows, counts)
        )

    def _search_backward(
        self, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        active = np.arange(len(patterns))
        bounds = np.repeat([[0], [self._n_rows]], len(patterns), axis=1)
        for position in reversed(range(patterns.shape[1])):
            symbols = patterns[active, position]
            next_bounds = self._transform.descend(bounds, symbols)
            bounds = np.where(symbols == NO_SYMBOL, bounds, next_bounds)
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds[:, has_match]
        return active, bounds[0], bounds[1] - bounds[0]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled, sample_indices = self._sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            n_steps += 1
        return positions
