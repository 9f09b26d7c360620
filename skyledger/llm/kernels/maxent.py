"""A hashed maximum-entropy model with a class-factored softmax (Mikolov et al., 2011).

The model predicts an *outcome* in two steps: its class, then its index within that class. Each
frequent word has its own outcome, while rare words are bucketed by suffix. Each context feature is
hashed to a row of the weight table, which holds one weight per softmax output. Context features use
the original words regardless of frequency, and fall back to outcomes only if no words are given.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.kernels.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from skyledger.llm.kernels.words import Words

# Lags of the context tokens in each feature: bigram, trigram and two skip-grams.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))
TOKENS_PER_STEP = 4096

_SUFFIX_BYTES = 3
_MAX_LOGIT = 30


@dataclass(frozen=True)
class Tokens:
    """A batch of tokenised texts, each terminated by a token whose hash and suffix bucket are 0."""

    hashes: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_endings: int) -> Tokens:
        words = Words.of(texts)
        offsets = lengths_to_offsets(words.counts + 1)
        positions = np.arange(len(words.starts)) + offsets_to_run_ids(words.offsets)
        hashes = np.zeros(offsets[-1], np.int64)
        suffix_buckets = np.zeros(offsets[-1], np.int32)
        hashes[positions] = words.hashes.view(np.int64)
        suffix_buckets[positions] = (
            splitmix64(words.endings(_SUFFIX_BYTES)) >> 32
        ) * n_endings >> 32
        return cls(hashes, suffix_buckets, offsets)


class MaxentModel:
    """A log-linear model over outcome priors. Reduces to a unigram model when all weights are 0."""

    def __init__(self, outcome_masses: np.ndarray, weights: np.ndarray):
        self.weights = weights
        self._n_classes = weights.shape[1]
        by_class = outcome_masses.reshape(self._n_classes, self._n_classes)
        # Row c is the softmax within class c; the last row is the softmax over classes.
        priors = np.vstack([by_class, by_class.sum(axis=1)])
        self._base_rates = (
            priors / priors.sum(axis=1, keepdims=True).clip(1e-9)
        ).astype(np.float32)
        self._softmax_salts = splitmix64(np.arange(len(priors), dtype=np.uint64)).view(
            np.int64
        )
        self._ones = np.ones(self._n_classes, np.float32)

    def log10_probabilities(
        self, outcomes: np.ndarray, offsets: np.ndarray, words: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log10 probability of each outcome given the preceding words in its text."""
        features = _hash_features(outcomes if words is None else words, offsets)
        log_probs = np.empty(len(outcomes))
        for start in range(0, len(outcomes), TOKENS_PER_STEP):
            batch = slice(start, start + TOKENS_PER_STEP)
            _, targets, probabilities = self._predict(
                features[:, batch], outcomes[batch]
            )
            log_probs[batch] = (
                np.log10(probabilities.ravel()[targets], dtype=float)
                .reshape(2, -1)
                .sum(0)
            )
        return log_probs

    def learn(
        self,
        outcomes: np.ndarray,
        offsets: np.ndarray,
        squared_grad_sums: np.ndarray,
        rate: float,
        words: np.ndarray | None = None,
    ) -> None:
        """Train with mini-batch AdaGrad, updating the per-row ``squared_grad_sums`` in place."""
        features = _hash_features(outcomes if words is None else words, offsets)
        shuffled = np.random.default_rng(len(outcomes)).permutation(len(outcomes))
        for start in range(0, len(outcomes), TOKENS_PER_STEP):
            batch = shuffled[start : start + TOKENS_PER_STEP]
            rows, targets, grads = self._predict(features[:, batch], outcomes[batch])
            grads.ravel()[targets] -= 1
            squared_norms = np.einsum("rc,rc->r", grads, grads).view(np.float32)
            for feature_rows in rows:
                np.add.at(squared_grad_sums, feature_rows, squared_norms)
                updates = (
                    grads
                    * (-rate / np.sqrt(squared_grad_sums.take(feature_rows)))[:, None]
                )
                _scatter_add(self.weights, feature_rows, updates)

    def _predict(
        self, features: np.ndarray, outcomes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return weight row indices, flat target indices and probabilities for both softmaxes."""
        classes, members = np.divmod(outcomes, self._n_classes)
        softmax_ids = np.concatenate([np.full_like(classes, self._n_classes), classes])
        rows = (np.tile(features, 2) + self._softmax_salts[softmax_ids]) & (
            len(self.weights) - 1
        )
        scores = self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            scores += self.weights.take(feature_rows, axis=0)
        np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
        scores *= self._base_rates.take(softmax_ids, axis=0)
        scores /= (scores @ self._ones)[:, None]
        targets = np.arange(len(scores)) * self._n_classes + np.concatenate(
            [classes, members]
        )
        return rows, targets, scores


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Compute ``table[rows] += values``, accumulating over duplicate row indices.

    The ``np.add.at`` fast path needs flat arrays with a built-in dtype instance, which unpickled
    arrays lack. Viewing float pairs as complex numbers provides one and halves the index count.
    """
    n_pairs = table.shape[1] // 2
    indices = rows[:, None] * n_pairs + np.arange(n_pairs)
    np.add.at(
        table.view(np.complex64).ravel(),
        indices.ravel(),
        values.view(np.complex64).ravel(),
    )


def _hash_features(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one hash per feature template and token, zero-padding the context at each text start."""
    positions = concat_ranges(0, np.diff(offsets))
    token_ids = words.astype(np.uint64) + 1
    hashes = np.empty((len(FEATURE_TEMPLATES), len(words)), np.uint64)
    for i, lags in enumerate(FEATURE_TEMPLATES):
        hashes[i] = i << 32
        for lag in lags:
            hashes[i] = splitmix64(
                hashes[i] + np.roll(token_ids, lag) * (positions >= lag)
            )
    return hashes.view(np.int64)
