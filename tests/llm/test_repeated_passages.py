"""Tests for detecting and removing repeated passages inserted at known offsets."""

from __future__ import annotations

from collections import defaultdict

from skyledger.llm import queries, repeated_passages
from skyledger.llm.repeated_passages import find_repeated_passages
from skyledger.llm.spans import remove_spans
from skyledger.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    make_documents,
    generate_words,
    get_shingles,
    make_documents_with_ids,
    tokenize_words,
)


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def test_removes_later_occurrences_and_preserves_other_text(spark, either_size):
    passage = generate_words(1, 50)
    line = generate_words(2, 60)
    short_line = generate_words(3, 34)
    similar_line = [*line[:30], "changed", *line[31:]]
    dissimilar_line = [word if i % 15 else "changed" for i, word in enumerate(line)]
    texts = [
        text(generate_words(10, 70), passage, generate_words(11, 90)),
        text(
            ["😀"],
            generate_words(12, 33),
            passage[:20],
            ["\n"],
            passage[20:],
            generate_words(13, 80),
        ),
        f"{text(line)}\n{text(short_line)}",
        f"first\n{text(similar_line).upper().replace('Ö', 'ö')}\nlast",
        f"{text(short_line)}\n{text(dissimilar_line)}",
        text(generate_words(20, 55), generate_words(21, 40), generate_words(20, 55)),
    ]
    docs = make_documents(spark, texts)
    findings = find_repeated_passages(docs).cache()
    findings_by_id = index_by_key(findings)
    cleaned_by_id = index_by_key(remove_spans(docs, findings))

    assert [findings_by_id[i].has_repeats for i in range(6)] == [
        True,
        True,
        True,
        True,
        False,
        True,
    ]
    assert [cleaned_by_id[i].text for i in (0, 2, 4)] == [texts[i] for i in (0, 2, 4)]
    assert cleaned_by_id[3].text == "first\n\nlast"
    remaining_words = cleaned_by_id[1].text.split()
    assert len(set(remaining_words) & set(passage)) <= 15
    assert [word for word in remaining_words if word not in passage] == [
        "😀",
        *generate_words(12, 33),
        *generate_words(13, 80),
    ]
    assert cleaned_by_id[5].text.startswith(
        text(generate_words(20, 55), generate_words(21, 40))
    )
    assert len(cleaned_by_id[5].text.split()) <= 115
    assert all(
        findings_by_id[i].n_removed_chars == len(texts[i]) - len(cleaned_by_id[i].text)
        for i in range(6)
    )
    assert cleaned_by_id[1].spans == "own"


def test_removes_edited_passages_across_and_within_lines(spark, either_size):
    def wrap_lines(words: list[str]) -> str:
        return "\n".join(
            text(words[start : start + 10]) for start in range(0, len(words), 10)
        )

    a = generate_words(1, 60)
    b = generate_words(2, 50)
    c = generate_words(3, 50)
    d = generate_words(4, 50)
    footer = generate_words(5, 30)
    pairs = [
        (wrap_lines(a), wrap_lines([*a[:30], "changed", *a[31:]])),
        (text(b), text(b[:25], ["changed"], b[26:])),
        (text(c), text(c[:25], ["added"], c[25:])),
        (text(d), text(d[:25], d[26:])),
        (wrap_lines(footer), wrap_lines(footer)),
    ]
    passages = [passage for pair in pairs for passage in pair]
    texts = [
        text(generate_words(100 + i, 20), [p], generate_words(200 + i, 20))
        for i, p in enumerate(passages)
    ]
    findings_by_id = index_by_key(find_repeated_passages(make_documents(spark, texts)))
    for i, passage in enumerate(passages):
        assert findings_by_id[i].has_repeats == (i < 8)
        removed = [texts[i][start:end] for start, end in findings_by_id[i].spans]
        assert removed == ([passage] if i in (1, 3, 5, 7) else [])


def test_spans_match_passage_boundaries_and_exclude_unique_text(spark):
    passages = [text(generate_words(n, n)) for n in range(34, 90)]
    texts = [
        text(
            *(
                [passage, *generate_words(seed + i, 10)]
                for i, passage in enumerate(passages)
            )
        )
        for seed in (1000, 2000)
    ]
    findings_by_id = index_by_key(find_repeated_passages(make_documents(spark, texts)))
    assert not findings_by_id[0].spans
    assert [texts[1][start:end] for start, end in findings_by_id[1].spans] == passages[
        1:
    ]
    assert findings_by_id[1].n_removed_chars == sum(map(len, passages[1:]))


def test_edge_case_texts_null_ids_and_duplicate_rows(spark):
    duplicate_text = text(generate_words(1, 80))
    shared_text = text(generate_words(2, 80))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, duplicate_text),
        (20, duplicate_text),
        (None, shared_text),
        (21, shared_text),
    ]
    docs = make_documents_with_ids(spark, rows)
    findings = find_repeated_passages(docs).cache()
    removed_chars = {
        key: row.n_removed_chars for key, row in index_by_key(findings).items()
    }
    assert removed_chars.pop(21) == len(shared_text)
    assert removed_chars.pop(len(EDGE_CASE_TEXTS) - 1) > 89_000
    assert set(removed_chars.values()) == {0}
    cleaned_df = remove_spans(docs, findings)
    assert (cleaned_df.count(), cleaned_df.filter("text IS NULL").count()) == (
        len(rows),
        1,
    )


def test_frequent_passage_is_kept_once_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PARAGRAPHS_AT_ONCE", 1000)
    texts = [
        text(
            generate_words(n, 40),
            generate_words(0, 50),
            generate_words(-n - 10_000, 40),
        )
        for n in range(1, 3000)
    ]
    findings_by_id = index_by_key(find_repeated_passages(make_documents(spark, texts)))
    assert all(row.has_repeats for row in findings_by_id.values())
    assert [i for i in range(len(texts)) if not findings_by_id[i].spans] == [0]


def test_empty_input(spark):
    assert find_repeated_passages(make_documents(spark, [])).count() == 0


def test_detects_all_fifty_word_repeats_in_sample(spark, data_dir):
    texts = {
        i: row.text
        for i, row in index_by_key(read_table(spark, data_dir, "documents")).items()
    }

    def group_ids_by_shared_shingle(width: int) -> list[list[int]]:
        inverted_index = defaultdict(list)
        for doc_id in sorted(
            i for i in texts if len(tokenize_words(texts[i])) >= width
        ):
            for shingle in get_shingles(texts[doc_id], width):
                inverted_index[hash(shingle)].append(doc_id)
        return [ids for ids in inverted_index.values() if len(ids) > 1]

    findings_by_id = index_by_key(queries.repeated_passages(spark, data_dir))
    assert len(findings_by_id) == len(texts)
    for first_id, *later_ids in group_ids_by_shared_shingle(50):
        assert findings_by_id[first_id].has_repeats and all(
            findings_by_id[i].n_removed_chars for i in later_ids
        )
    candidate_ids = {i for ids in group_ids_by_shared_shingle(15) for i in ids}
    for doc_id in texts.keys() - candidate_ids:
        has_internal_repeats = (
            len(get_shingles(texts[doc_id], 15))
            < len(tokenize_words(texts[doc_id])) - 14
        )
        assert has_internal_repeats or not findings_by_id[doc_id].has_repeats
