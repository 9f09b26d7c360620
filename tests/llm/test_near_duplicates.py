"""Tests for near-duplicate grouping against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from skyledger.llm import similar_sets
from skyledger.llm.kernels.minhash import SimilarityConfig
from skyledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    make_documents,
    generate_words,
    get_shingles,
    make_documents_with_ids,
)


def assert_matches_all_pairs(spark, texts, width):
    shingles, labels = [get_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    groups = find_near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(shingle_words=width)
    )
    expected = [
        (i, len(shingles[i]), label, i == label) for i, label in enumerate(labels)
    ]
    assert sorted(map(tuple, groups.collect())) == expected
    return labels


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_transitive_matches_threshold_boundary_and_edge_cases(spark):
    long_words = generate_words(1, 400)
    short_words = generate_words(2, 12)
    chain = [" ".join(long_words[start : start + 100]) for start in range(0, 300, 10)]
    random.Random(0).shuffle(chain)
    at_threshold = [
        " ".join(short_words[:10]),
        " ".join(short_words[1:11]),
        " ".join(short_words[3:12]),
    ]
    texts = [*at_threshold, *chain, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "la la"]
    labels = assert_matches_all_pairs(spark, texts, 2)
    assert labels[:33] == [0, 0, 2, *[3] * 30]


def test_large_bucket_of_near_duplicates_and_outliers_is_tiled(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(similar_sets, "BLOCK_BYTES", 20 * similar_sets.MIN_WEIGHT)
    base_words = generate_words(3, 90)
    outliers = [apply_random_edits(base_words, seed, 7).split() for seed in range(20)]
    texts = [
        *(
            apply_random_edits(outlier, seed, n)
            for seed, outlier in enumerate(outliers, 50)
            for n in (0, 2)
        ),
        *(apply_random_edits(base_words, seed, seed % 9) for seed in range(100, 260)),
    ]
    assert 10 < len(set(assert_matches_all_pairs(spark, texts, 2))) < 100


def test_texts_sharing_only_a_passage_skip_pairwise_verification(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_BYTES", 10 * similar_sets.MIN_WEIGHT)
    verified_counts = []
    original_verify = similar_sets._verify

    def verify_spy(tiles, similarity):
        verified_counts.append(tiles.count())
        return original_verify(tiles, similarity)

    monkeypatch.setattr(similar_sets, "_verify", verify_spy)
    texts = [
        " ".join(generate_words(0, 80) + generate_words(seed, 25))
        for seed in range(1, 301)
    ]
    texts.append(texts[7] + " again")
    assert len(set(assert_matches_all_pairs(spark, texts, 5))) == 300
    assert sum(verified_counts) < 100


def test_deduplication_preserves_columns_null_ids_and_rows_with_canonical_id(
    spark, either_size
):
    text = " ".join(generate_words(4, 60))
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (2, "other"),
        (None, text),
        (3, None),
    ]
    docs = make_documents_with_ids(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated_df.collect()) == [
        (doc_id, "own") for doc_id in (0, 1, 1, 3)
    ]


def test_id_with_two_texts_merges_their_components(spark):
    first, second = (" ".join(generate_words(seed, 60)) for seed in (5, 6))
    docs = make_documents_with_ids(
        spark, [(1, first), (2, first), (2, second), (3, f"{second} more")]
    )
    assert [row.component_id for row in find_near_duplicate_groups(docs).collect()] == [
        1
    ] * 4


def test_empty_input(spark):
    assert index_by_key(find_near_duplicate_groups(make_documents(spark, []))) == {}


def test_lsh_band_count_is_minimal_for_target_false_negative_rate():
    config = SimilarityConfig()
    assert (1 - 0.8**6) ** config.n_bands <= 1e-5 < (1 - 0.8**6) ** (config.n_bands - 1)
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
