"""The array code that tasks run, against plain Python."""

from __future__ import annotations

from fractions import Fraction
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.kernels import stream_vbyte
from skyledger.llm.kernels.arrays import lengths_to_offsets, slice_batches
from skyledger.llm.kernels.ball_tree import NO_ID, NO_SCORE, TopKSearch
from skyledger.llm.kernels.fm_index import NO_SYMBOL, FmIndex, build_suffix_array
from skyledger.llm.kernels.maxent import MaxentModel
from skyledger.llm.kernels.minhash import (
    CirculantMinHash,
    SimilarityConfig,
    find_component_roots,
)
from skyledger.llm.kernels.paragraphs import winnow_fingerprints, find_line_paragraphs
from skyledger.llm.kernels.words import Words, hashed_shingles, numbered_shingles
from tests.llm.corpus import generate_words, get_shingles, tokenize_words

text_lists = st.lists(st.text("aAbé😀\x00 \n ", max_size=30), max_size=6)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(text_lists)
def test_words_have_their_spelling_place_and_one_hash_each(batch):
    words = Words.of(pa.array(["skipped", *batch]).slice(1))
    expected = [word for text in batch for word in tokenize_words(text)]
    assert [word.decode() for word in words.spellings().to_pylist()] == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )
    numbers = np.arange(len(expected))
    located = [
        batch[t][start:end]
        for t, start, end in zip(*words.locate(numbers, numbers + 1))
    ]
    assert [word.replace("A", "a") for word in located] == expected


@no_deadline
@given(text_lists, st.integers(1, 5))
def test_shingle_sets_intersect_as_those_of_the_words(batch, width):
    words = Words.of(pa.array(batch, pa.string()))
    expected = [get_shingles(text, width) for text in batch]
    hashed = hashed_shingles(words, words.offsets[:-1], words.counts, width)
    for shingles, offsets in (hashed, numbered_shingles(words, width)):
        sets = [set(shingles[start:end]) for start, end in pairwise(offsets)]
        assert list(np.diff(offsets)) == list(map(len, expected))
        assert [len(a & b) for a in sets for b in sets] == [
            len(a & b) for a in expected for b in expected
        ]


def test_slices_keep_every_row_and_stay_small():
    batch = pa.record_batch(
        {"text": ["a" * n for n in (10, 5000, 0, 0, 300, 300, 900)]}
    )
    parts = list(slice_batches([batch.slice(0, 0), batch], max_bytes=512))
    assert pa.concat_batches(parts) == batch
    assert all(sum(map(len, part["text"].to_pylist()[:-1])) < 512 for part in parts)


def test_signature_coordinates_are_minima_under_one_shifted_permutation():
    minhash = CirculantMinHash(SimilarityConfig(universe_bits=12))
    shingles = np.random.default_rng(0).integers(2**63, size=1300, dtype=np.uint64)
    [signature] = minhash.signatures(shingles, np.array([0, 1300]))
    slots = minhash.scattering[shingles % 4096]
    shifts = range(len(signature))
    assert list(signature) == [
        np.roll(minhash.circulant, -k)[slots].min() for k in shifts
    ]


def test_pairs_at_the_threshold_agree_as_often_as_theory_says():
    pool = np.random.default_rng(1).integers(2**63, size=(2000, 100), dtype=np.uint64)
    minhash = CirculantMinHash(SimilarityConfig())
    offsets = np.arange(2001) * 90
    left, right = (
        minhash.sketch(sets.ravel(), offsets)["bands"]
        .flatten()
        .to_numpy()
        .reshape(2000, -1)
        for sets in (pool[:, :90], pool[:, 10:])
    )
    assert (left == right).mean() == pytest.approx(0.8**6, abs=0.01)
    assert (left == right).any(axis=1).all()


def test_a_tile_links_at_exactly_the_threshold_and_through_chains():
    sets = [range(20, 29), range(2, 11), range(1, 10), range(0, 9), range(22, 31)]
    roots = find_component_roots(
        np.array(list(chain(*sets))), np.arange(6) * 9, Fraction(4, 5)
    )
    assert list(roots) == [0, 1, 1, 1, 4]


def test_lines_end_at_line_feeds_and_at_the_ends_of_texts():
    words = Words.of(pa.array(["a b\nc\n\nd e f", "", "g h"]))
    assert list(map(list, find_line_paragraphs(words, 2))) == [[0, 3, 6], [2, 3, 2]]


@pytest.mark.parametrize(("length", "slack"), [(35, 15), (8, 0), (3, 20), (1, 4)])
def test_a_passage_yields_a_common_floating_paragraph_wherever_it_stands(length, slack):
    for seed in range(60):
        passage = generate_words(seed, length + slack, n_distinct=3 + seed)
        hosts = [
            generate_words(100 + n, n) + passage + generate_words(200 + n, 40 - n)
            for n in (0, 7, 40)
        ]
        words = Words.of(pa.array([" ".join(host) for host in hosts]))
        firsts, keys, _ = winnow_fingerprints(words, length, slack)
        bounds = pairwise(np.searchsorted(firsts, words.offsets))
        assert set.intersection(*(set(keys[start:end]) for start, end in bounds))


@no_deadline
@given(
    st.lists(st.sampled_from([1, 2, 3, 700]), max_size=40),
    st.integers(1, 6),
    st.lists(
        st.lists(st.sampled_from([1, 2, 3, 4, 700]), min_size=1, max_size=4), min_size=1
    ),
)
def test_the_fm_index_finds_every_occurrence(unit, n_repeats, patterns):
    text = unit * n_repeats
    ended = [*text, 0]
    assert list(build_suffix_array(np.array(ended))) == sorted(
        range(len(ended)), key=lambda i: ended[i:]
    )
    matrix = np.array(
        [pattern + [NO_SYMBOL] * (4 - len(pattern)) for pattern in patterns]
    )
    assert sorted(zip(*FmIndex(np.array(text, int), 701).find(matrix))) == [
        (number, at)
        for number, pattern in enumerate(patterns)
        for at in range(len(text))
        if text[at : at + len(pattern)] == pattern
    ]


@no_deadline
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(250, 260)), max_size=5)
)
def test_stream_vbyte_round_trips(sequences):
    values = np.array(list(chain(*sequences)), np.uint32)
    counts = np.array(list(map(len, sequences)), np.int64)
    assert list(
        stream_vbyte.decode(*stream_vbyte.encode(values, counts), counts)
    ) == list(values)


def test_stream_vbyte_has_the_published_layout_and_notices_damage():
    counts = np.array([5])
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 255]), counts
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([*range(1, 11), 255])]
    with pytest.raises(ValueError, match="data bytes"):
        stream_vbyte.decode(control, pa.array([bytes(10)]), counts)
    with pytest.raises(ValueError, match="control bytes"):
        stream_vbyte.decode(control, data, np.array([4]))


def test_maxent_is_a_distribution_and_learns_a_skip_dependency():
    random = np.random.default_rng(0)
    sequences = random.integers(16, size=(20_000, 4))
    sequences[:, 3] = sequences[:, 0]
    model = MaxentModel(random.uniform(1, 3, 16), np.zeros((4096, 4), np.float32))
    model.learn(
        sequences.ravel(), np.arange(20_001) * 4, np.ones(4096, np.float32), 0.7
    )

    continued = np.array([[5, 9, 2, last] for last in range(16)]).ravel()
    probabilities = (
        10 ** model.log10_probabilities(continued, lengths_to_offsets([4] * 16))[3::4]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[5] > 0.7


def run_search(vectors, queries, bars=None, k=3) -> TopKSearch:
    no_bars = np.full(len(queries), NO_SCORE), np.full(len(queries), NO_ID)
    search = TopKSearch(queries, None, *(bars or no_bars), k)
    search.run(vectors, np.arange(len(vectors)))
    return search


def test_the_ball_tree_prunes_and_a_shared_bar_prunes_more():
    vectors = np.random.default_rng(0).normal(0, 500, (40_000, 3)).astype(np.int64)
    alone = run_search(vectors, vectors[:50])
    assert (alone.scores == -np.sort(-vectors[:50] @ vectors.T)[:, :3]).all()
    assert alone.n_scored < 0.2 * 50 * len(vectors)
    informed = run_search(
        vectors, vectors[:50], (alone.scores[:, -1], alone.ids[:, -1])
    )
    assert (informed.ids == alone.ids).all()
    assert informed.n_scored < alone.n_scored


def test_copies_of_one_vector_are_not_all_scored():
    vectors = np.tile([3, -4], (20_000, 1))
    search = run_search(vectors, vectors[:10])
    assert (search.ids == [0, 1, 2]).all()
    assert search.n_scored < 0.02 * 10 * len(vectors)


def test_scores_beyond_doubles_stay_exact_and_those_beyond_longs_are_refused():
    vectors = np.array([[2**30, 0], [2**30, 1]])
    assert list(run_search(vectors, vectors[1:], k=2).scores[0]) == [2**60 + 1, 2**60]
    with pytest.raises(OverflowError):
        run_search(vectors * 4, vectors * 4)
