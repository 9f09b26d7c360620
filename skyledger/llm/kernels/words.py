"""Vectorized word splitting on UTF-8 bytes, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from skyledger.llm.kernels.arrays import (
    binary_array,
    get_buffer_and_offsets,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)

# An alphabet is a lookup table of the bytes that belong to words. Non-ASCII bytes always do.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``offsets[t:t + 2]``."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes = NOT_WHITE_SPACE) -> Words:
        """Split each text into maximal runs of ``alphabet`` bytes, lowercasing ASCII letters."""
        data, text_offsets = get_buffer_and_offsets(texts)
        in_word = np.frombuffer(data.translate(alphabet), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data.lower(),
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        bounds = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        return binary_array(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, stable across batches."""
        lengths = self.ends - self.starts
        hashes = splitmix64(self._packed(self.starts, lengths)) + lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        chunk_idx = concat_ranges(1, n_extra_chunks)
        pos = np.repeat(self.starts[long_words], n_extra_chunks) + 8 * chunk_idx
        chunk_hashes = splitmix64(
            self._packed(pos, np.repeat(self.ends[long_words], n_extra_chunks) - pos)
        )
        hashes[long_words] += run_sums(
            splitmix64(chunk_hashes + chunk_idx.view(np.uint64)),
            lengths_to_offsets(n_extra_chunks),
        )
        return splitmix64(hashes)

    def endings(self, n_bytes: int) -> np.ndarray:
        """Return the last ``n_bytes`` (at most eight) of each word, packed into an integer."""
        starts = np.maximum(self.starts, self.ends - n_bytes)
        return self._packed(starts, self.ends - starts)

    def locate(
        self, range_starts: np.ndarray, range_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word range's text index and its start and end in that text in code points."""
        text_indices = np.searchsorted(self.offsets, range_starts, side="right") - 1
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        byte_offsets = np.stack(
            [
                self.text_offsets[text_indices],
                self.starts[range_starts],
                self.ends[range_ends - 1],
            ]
        )
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).astype(np.int32)
        return text_indices, starts - text_starts, ends - text_starts

    def _packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        return windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]


def hashed_shingles(
    words: Words, range_starts: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle set of each word range as 64-bit hashes that are stable across batches."""
    return _shingle_sets(
        words.hashes, range_starts, counts, width, lambda a, b: splitmix64(a) + b
    )


def numbered_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set as collision-free ids, comparable only within this batch."""

    def assign_ids(values: pa.Array) -> np.ndarray:
        return values.dictionary_encode().indices.to_numpy().astype(np.uint64) + 1

    def combine(shingles: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        return assign_ids(pa.array(shingles << 32 | next_words))

    return _shingle_sets(
        assign_ids(words.spellings()), words.offsets[:-1], words.counts, width, combine
    )


def _shingle_sets(
    codes: np.ndarray,
    range_starts: np.ndarray,
    counts: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each word range and the offset of each range.

    A non-empty range shorter than ``width`` produces a single shingle.
    """
    n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    pos = concat_ranges(range_starts, n_shingles)
    words_left = np.repeat(range_starts + counts, n_shingles) - pos
    shingles = codes[pos]
    for step in range(1, width):
        shingles = combine(
            shingles, codes.take(pos + step, mode="clip") * (words_left > step)
        )

    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
