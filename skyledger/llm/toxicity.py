"""Toxicity scoring by weighted lexicon term density, with a lexicon trained on labelled data."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import select_texts, text_or_empty
from skyledger.llm.kernels.arrays import (
    list_array,
    offsets_to_run_ids,
    run_offsets,
    slice_batches,
)
from skyledger.llm.kernels.lexicon import TextNormaliser, TermMatcher
from skyledger.llm.kernels.words import Words
from skyledger.operators.frames import create_literal_df
from skyledger.operators.key_filter import split_by_keys
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import checkpoint, stage

# Common English phrases in which an otherwise abusive term is benign.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)
# Added to every text's word count so that one word cannot give a short text an extreme density.
LENGTH_SMOOTHING_WORDS = 50
# Prefix lengths used as stems, to pool evidence across the inflected forms of a word.
STEM_LETTERS = (4, 5, 6, 7)

# Priors: the fraction of terms that are toxic, and the odds ratio of a toxic term.
_TOXIC_TERM_SHARE, _ODDS_RATIO = 0.0005, 64
_MIN_CONFIDENCE = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Linear model: a text's log-odds are ``bias`` plus its summed term ``weights`` per 100 words.

    Terms are words, phrases, or stems such as ``idiot*``. Matches inside an exception phrase are
    ignored.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = EXCEPTION_PHRASES


def score_toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Return the probability that a text is toxic. Null or empty text scores ``sigmoid(bias)``."""
    normaliser = TextNormaliser()

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(normaliser, list(lexicon.weights), lexicon.exceptions)
        weights = np.array(list(lexicon.weights.values()), float)
        for batch in batches:
            densities = [np.empty(0)]
            for chunk in slice_batches([pa.record_batch({"text": batch})]):
                doc_indices, term_ids, n_words = matcher.match(
                    chunk["text"].to_pylist()
                )
                weight_sums = np.bincount(doc_indices, weights[term_ids], len(chunk))
                densities.append(weight_sums * _length_normalisation_factor(n_words))
            yield pa.array(_sigmoid(lexicon.bias + np.concatenate(densities)))

    valid_text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
    return F.arrow_udf(score, "double")(valid_text)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Rows are scored independently."""
    return docs.filter(score_toxicity(text_or_empty(docs), lexicon) < threshold)


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_examples: int = 100_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Learn terms and weights from ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Words and stems over-represented in toxic documents become terms, and benign words with such a
    stem are added to ``exceptions``. Both are capped at the ``max_terms`` most confident. Weights
    are then fitted by logistic regression, which also suppresses words that merely co-occur with
    toxic terms. At most ``max_examples`` labelled documents are used, sampled by id hash.

    Null ids and labels are ignored. An id with conflicting labels counts as toxic. Without toxic
    examples the lexicon is empty, and no text is classified as toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = aggregate(valid_labels, ["doc_id"], toxic="max(int(int(toxic) = 1))")
    sample = stage(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples),
        n_toxic="sum(toxic)",
    )
    if not sample.metrics["n_toxic"]:
        return Lexicon({}, exceptions=exceptions)
    labelled = split_by_keys(select_texts(docs), sample, ["doc_id"]).possible.join(
        sample.hinted, "doc_id"
    )
    examples = labelled.select("toxic", F.make_valid_utf8("text").alias("text"))

    normaliser = TextNormaliser()
    toxic_rate = (sample.metrics["n_toxic"] + 1) / (sample.n_rows + 2)
    word_llr = checkpoint(_compute_word_llr(examples, normaliser, toxic_rate))
    posteriors = _select_toxic_terms(word_llr, max_terms)
    if not posteriors:
        return Lexicon({}, exceptions=exceptions)
    exceptions = (*exceptions, *_find_stem_exceptions(word_llr, posteriors, max_terms))
    vectorise = partial(
        _vectorise_examples,
        folding=normaliser,
        terms=list(posteriors),
        exceptions=exceptions,
    )
    features = examples.mapInArrow(
        vectorise, "toxic int, terms array<long>, densities array<double>"
    )
    example_counts = features.groupBy(*features.columns).count()
    weights, bias = _fit_logistic_regression(
        example_counts.toArrow(), np.array(list(posteriors.values()))
    )
    term_weights = {
        term: round(weight, 6)
        for term, weight in zip(posteriors, weights.tolist())
        if weight
    }
    return Lexicon(term_weights, round(bias, 6), exceptions)


def _compute_word_llr(
    examples: DataFrame, folding: TextNormaliser, toxic_rate: float
) -> DataFrame:
    """Return each ``word`` with its toxic-versus-neutral log-likelihood ratio as ``evidence``."""
    counts = examples.mapInArrow(
        partial(_count_document_frequencies, folding=folding),
        "word string, n_toxic long, n long",
    )
    log_odds_ratio = math.log(_ODDS_RATIO)
    log_norm = math.log1p((_ODDS_RATIO - 1) * toxic_rate)
    return counts.groupBy("word").agg(
        (F.sum("n_toxic") * log_odds_ratio - F.sum("n") * log_norm).alias("evidence")
    )


def _explode_stems(words: DataFrame) -> DataFrame:
    stem_exprs = (
        f"IF(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in STEM_LETTERS
    )
    return words.selectExpr(
        "*", f"explode(array({', '.join(stem_exprs)})) AS term"
    ).dropna()


def _select_toxic_terms(word_llr: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the top-scoring words and stems with their posterior probability of being toxic."""
    terms = word_llr.selectExpr("*", "word AS term").union(_explode_stems(word_llr))
    log_odds = F.round(F.sum("evidence") + math.log(_TOXIC_TERM_SHARE), 6)
    scored = terms.groupBy("term").agg(log_odds.alias("log_odds"))
    candidates = scored.filter(F.col("log_odds") > math.log(_MIN_CONFIDENCE))
    top_terms = (
        candidates.orderBy(F.desc("log_odds"), "term").limit(max_terms).collect()
    )
    return {row.term: float(_sigmoid(row.log_odds)) for row in top_terms}


def _find_stem_exceptions(
    word_llr: DataFrame, terms: Iterable[str], max_terms: int
) -> list[str]:
    """Return the words that match a toxic stem but have a negative log-likelihood ratio."""
    toxic_terms = create_literal_df(word_llr.sparkSession, zip(terms), "term string")
    benign_words = (
        _explode_stems(word_llr.filter("evidence < 0"))
        .join(F.broadcast(toxic_terms), "term")
        .drop("term")
    )
    top_words = benign_words.distinct().orderBy("evidence", "word").limit(max_terms)
    return [row.word for row in top_words.collect()]


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch], folding: TextNormaliser
) -> Iterator[pa.RecordBatch]:
    """Yield the total and toxic document frequency of each normalised word, per batch slice."""
    for batch in slice_batches(batches, max_bytes=2 * 1024 * 1024):
        words = Words.of(pa.array(folding.each(batch["text"].to_pylist())))
        encoded = words.spellings().dictionary_encode()
        pairs = np.sort(
            offsets_to_run_ids(words.offsets) << 32 | encoded.indices.to_numpy()
        )
        pairs = pairs[run_offsets(pairs)[:-1]]
        term_ids = pairs.astype(np.uint32)
        is_toxic = batch["toxic"].to_numpy()[pairs >> 32] == 1
        n_toxic = np.bincount(term_ids[is_toxic], minlength=len(encoded.dictionary))
        vocabulary = encoded.dictionary.cast(pa.string())
        yield pa.record_batch(
            {"word": vocabulary, "n_toxic": n_toxic, "n": np.bincount(term_ids)}
        )


def _vectorise_examples(
    batches: Iterable[pa.RecordBatch],
    folding: TextNormaliser,
    terms: Sequence[str],
    exceptions: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Convert each example to a sparse vector of term densities."""
    matcher = TermMatcher(folding, terms, exceptions)
    for batch in slice_batches(batches):
        doc_indices, term_ids, n_words = matcher.match(batch["text"].to_pylist())
        pairs, counts = np.unique(doc_indices << 32 | term_ids, return_counts=True)
        offsets = np.searchsorted(pairs >> 32, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "toxic": batch["toxic"],
                "terms": list_array(pairs & 0xFFFFFFFF, offsets),
                "densities": list_array(
                    counts * _length_normalisation_factor(n_words)[pairs >> 32], offsets
                ),
            }
        )


def _fit_logistic_regression(
    examples: pa.Table, posteriors: np.ndarray, n_steps: int = 400
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with Adam and return the term weights and the bias.

    Each weight is ``posterior * (shared_weight + delta)``. Only the per-term deltas are strongly
    regularised, so a term with few examples shrinks towards the shared weight.
    """
    term_lists = examples["terms"].combine_chunks()
    doc_indices = term_lists.value_parent_indices().to_numpy()
    term_ids = term_lists.flatten().to_numpy()
    values = (
        examples["densities"].combine_chunks().flatten().to_numpy()
        * posteriors[term_ids]
    )
    labels = examples["toxic"].to_numpy()
    sample_weights = examples["count"].to_numpy()

    l2_penalties = np.concatenate([[0.01, 0.01], np.full(len(posteriors), 0.5)])
    params, first_moment, second_moment = np.zeros((3, len(l2_penalties)))
    for step in range(n_steps):
        bias = params[0]
        shared_weight = params[1]
        deltas = params[2:]
        log_odds = bias + np.bincount(
            doc_indices, values * (shared_weight + deltas)[term_ids], len(labels)
        )
        errors = sample_weights * (_sigmoid(log_odds) - labels)
        term_grads = np.bincount(
            term_ids, values * errors[doc_indices], len(posteriors)
        )
        gradient = (
            np.concatenate([[errors.sum(), term_grads.sum()], term_grads])
            + l2_penalties * params
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params -= (
            0.3 * (1 - step / n_steps) * first_moment / np.sqrt(second_moment + 1e-6)
        )
        params[2:] = np.maximum(params[2:], -params[1])
    return posteriors * (params[1] + params[2:]), float(params[0])


def _length_normalisation_factor(n_words: np.ndarray) -> np.ndarray:
    return 100 / (n_words + LENGTH_SMOOTHING_WORDS)


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
