"""Paragraph segmentation and fingerprinting over word spans in a batch of texts."""

from __future__ import annotations

import numpy as np

from skyledger.llm.kernels.arrays import splitmix64, concat_ranges
from skyledger.llm.kernels.words import Words


def find_line_paragraphs(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each line with at least ``min_words`` words."""
    newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    bounds = np.union1d(np.searchsorted(words.starts, newlines), words.offsets)
    counts = np.diff(bounds)
    return bounds[:-1][counts >= min_words], counts[counts >= min_words]


def winnow_fingerprints(
    words: Words, ngram_size: int, slack: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index and two independent hashes of each n-gram selected by winnowing.

    Each window of ``ngram_size + slack`` words selects one of its n-grams based on the position of
    its minimum shingle hash, so a passage of that size yields the same n-gram wherever it occurs.
    Taking the position modulo ``slack + 1`` makes adjacent windows select the same n-gram much more
    often (the mod-minimizer of Groot Koerkamp and Pibiri, 2024).
    """
    window_size = ngram_size + slack
    period = slack + 1
    width = min(3 + (ngram_size - 3) % period, ngram_size)
    hashes = words.hashes
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window_size + 1, 0)
    )

    shingles = _rolling_reduce(hashes, width, lambda a, b: splitmix64(a) + b)
    packed = splitmix64(shingles) << 32 | np.arange(len(shingles), dtype=np.uint64)
    min_positions = _rolling_reduce(packed, window_size - width + 1, np.minimum)[
        window_starts
    ].astype(np.uint32)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[window_starts + (min_positions - window_starts) % period] = True
    starts = np.flatnonzero(is_selected)
    return starts, *hash_ngrams(words, starts, ngram_size)


def hash_ngrams(
    words: Words, starts: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return independent 64-bit and 32-bit hashes of the word n-gram at each start index."""
    multipliers = (
        splitmix64(np.arange(2 * ngram_size, dtype=np.uint64)).reshape(ngram_size, 2)
        | 1
    )
    digests = words.hashes[starts[:, None] + np.arange(ngram_size)] @ multipliers
    return digests[:, 0].astype(np.int64), (digests[:, 1] >> 32).astype(np.int32)


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining sub-windows that may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
