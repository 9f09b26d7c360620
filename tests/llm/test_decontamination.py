"""Test benchmark contamination detection against a brute-force reference implementation."""

from __future__ import annotations

import pytest

from skyledger.llm import decontamination
from skyledger.llm.decontamination import drop_contaminated, find_contamination
from skyledger.llm.spans import remove_spans
from skyledger.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    with_conflicting_columns,
    make_documents,
    generate_words,
    make_documents_with_ids,
    tokenize_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def reference_contamination(text, items, width):
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, WORD_PATTERN)
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(words) if item_words else 0):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("in_blocks", [False, True])
def test_contamination_matches_brute_force(spark, monkeypatch, in_blocks):
    if in_blocks:
        monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 200)
        monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    items = [(n, " ".join(generate_words(n, n, n_distinct=4))) for n in range(3, 14)]
    items += [
        (2, None),
        (14, "?!"),
        (None, "ONE"),
        (15, "La-la"),
        items[8],
        (16, items[8][1]),
    ]
    texts = [
        *(", ".join(generate_words(n, n, n_distinct=5)) for n in range(100, 160)),
        *EDGE_CASE_TEXTS,
    ]
    actual = index_by_key(
        find_contamination(
            make_documents(spark, texts), make_benchmark_df(spark, items), 5
        )
    )
    assert {n: (row.n_words, row.n_hit, row.item_ids) for n, row in actual.items()} == {
        n: reference_contamination(text, items, 5) for n, text in enumerate(texts)
    }


def test_ngrams_do_not_span_documents_or_unknown_words(spark):
    docs_df = make_documents(spark, ["a b", "c a b", "c", "a b x c"], n_parts=1)
    assert (
        find_contamination(docs_df, make_benchmark_df(spark, [(1, "a b c")]))
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_removes_merged_spans_or_drops_contaminated_documents(spark, either_size):
    contaminated = "😀 é: Red, green; BLUE gold! plain red green blue."
    rows = [
        (1, contaminated),
        (1, contaminated),
        (None, contaminated),
        (1, "red green"),
        (2, None),
    ]
    docs_df = make_documents_with_ids(spark, rows)
    benchmark_df = make_benchmark_df(spark, [(9, "red green blue gold")])
    findings_df = find_contamination(docs_df, benchmark_df, 3)
    assert findings_df.count() == 4
    cleaned_texts = [row.text for row in remove_spans(docs_df, findings_df).collect()]
    assert sorted(cleaned_texts, key=str) == [
        None,
        "red green",
        *["😀 é: ! plain ."] * 3,
    ]
    filtered_df = drop_contaminated(docs_df, benchmark_df, 3)
    assert filtered_df.columns == docs_df.columns
    assert {row.text for row in filtered_df.collect()} == {"red green", None}


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    [row] = find_contamination(
        make_documents(spark, ["a b"]), make_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.spans) == (2, 0, [], [])
