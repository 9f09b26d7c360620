"""Tests for exact token counts and language model quality on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest

from skyledger.llm import queries
from skyledger.llm.language_model import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from skyledger.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    make_documents,
    generate_words,
    make_documents_with_ids,
    tokenize_words,
)

SMALL_MODEL_SETTINGS = ModelSettings(
    n_classes=8, table_bits=12, n_updates=2, max_broadcast_words=50
)


def tokenize(text):
    return [*tokenize_words(text), None]


def assert_base_scores(rows, texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        token_counts = [counts[token] for token in tokenize(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / total) for n in token_counts)
        )
        assert -math.inf < row.score <= 0


def test_counts_are_exact_when_vocabulary_exceeds_broadcast_limit(spark, either_size):
    train_texts = [
        *(" ".join(generate_words(n, 300, n_distinct=20 * n)) for n in range(1, 30)),
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *train_texts,
        *(" ".join(generate_words(n, 200, n_distinct=900)) for n in range(30, 35)),
    ]
    model = train_language_model(
        make_documents(spark, train_texts), SMALL_MODEL_SETTINGS
    )
    assert len(model.head["words"]) <= 50 < model.counts.n_rows
    unseen_mass = 0.5 * SMALL_MODEL_SETTINGS.n_endings
    assert (
        model.head["masses"].sum()
        == model.n_tokens + 0.5 * model.counts.n_rows + unseen_mass
    )
    rows = sorted(score_documents(make_documents(spark, texts), model).collect())
    assert_base_scores(rows, texts, train_texts)


def test_scores_depend_on_word_order_and_are_computed_per_row(spark):
    phrase = "the quick brown fox jumps over a lazy dog"
    model = train_language_model(
        make_documents_with_ids(spark, [(None, phrase), (1, phrase)] * 400),
        SMALL_MODEL_SETTINGS,
    )
    reversed_phrase = " ".join(reversed(phrase.split()))
    docs = make_documents_with_ids(
        spark, [(None, phrase), (1, phrase), (1, phrase), (1, reversed_phrase)]
    )
    worst, *others = sorted(
        score_documents(docs, model).collect(), key=lambda row: row.score
    )
    assert len(others) == 3 and all(
        row.score == pytest.approx(others[0].score) for row in others
    )
    assert worst.base_score == pytest.approx(others[0].base_score)
    assert worst.score + 2 < others[0].score


def test_rare_words_with_same_suffix_are_distinct_contexts(spark):
    common_text = " ".join(["left", "right", *(f"word{n}" for n in range(29))])
    train_texts = ["walking left", "talking right", common_text, common_text] * 300
    model = train_language_model(
        make_documents(spark, train_texts), SMALL_MODEL_SETTINGS
    )
    texts = ["walking left", "talking left", "talking right", "walking right"]
    rows = sorted(score_documents(make_documents(spark, texts), model).collect())
    scores = [row.score for row in rows]
    assert scores[0] > scores[1] + 0.5 and scores[2] > scores[3] + 0.5


def test_table_size_scales_with_token_count_up_to_memory_limit():
    assert [ModelSettings().table_rows(n) for n in (0, 5 * 10**7, 10**10)] == [
        2**16,
        2**18,
        2**19,
    ]
    assert ModelSettings(max_table_bytes=2**30).table_rows(10**10) == 2**23
    assert SMALL_MODEL_SETTINGS.table_rows(10**10) == 2**12


def test_empty_tables(spark):
    model = train_language_model(make_documents(spark, []), SMALL_MODEL_SETTINGS)
    assert score_documents(make_documents(spark, []), model).count() == 0
    assert_base_scores(
        score_documents(make_documents(spark, ["a b"]), model).collect(), ["a b"], []
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    docs = sorted(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    is_held_out = [zlib.crc32(str(doc.doc_id).encode()) % 5 == 1 for doc in docs]
    train_texts = [doc.text for doc, held_out in zip(docs, is_held_out) if not held_out]
    rows = sorted(index_by_key(queries.language_model_scores(spark, data_dir)).values())
    assert_base_scores(rows, [doc.text for doc in docs], train_texts)
    assert [row.held_out for row in rows] == is_held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(tokenize(text)) for text in train_texts)
    }
    held_out_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows)
    assert gain > 0.2 * sum(row.n_tokens for row in held_out_rows)
