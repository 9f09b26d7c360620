"""Tests for lexicon matching and training. The insults and their obfuscations are synthetic."""

from __future__ import annotations

import math
import zlib

import pytest

from skyledger.llm import queries
from skyledger.llm.kernels.lexicon import TextNormaliser, TermMatcher
from skyledger.llm.toxicity import Lexicon, drop_toxic, train_lexicon, score_toxicity
from skyledger.operators.frames import create_literal_df
from skyledger.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    make_documents,
    generate_words,
    make_documents_with_ids,
)

NORMALIZATION_CASES = {
    "You 1D10T!": " you idiot ",
    "іdіоt ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭": " idiot idiot idiot ",
    "id​i­ot": " idiot ",
    "$cum tr@sh stup!d$$$": " scum trash stupid ",
    "@name pays 455, or $5": " name pays 455 or 5 ",
    "Café -- CAFÉ": " café café ",
    "": " ",
}


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def test_normalises_obfuscated_text():
    assert TextNormaliser().each(list(NORMALIZATION_CASES)) == list(
        NORMALIZATION_CASES.values()
    )


def test_terms_match_as_whole_words_outside_exceptions():
    matcher = TermMatcher(
        TextNormaliser(), ["trash", "go away", ""], ["trash can", "take out the trash"]
    )
    texts = [
        "trash trash, trashy",
        "a Trash-can; take out the trash",
        "go",
        "away. Go  away trash",
    ]
    text_indices, term_indices, n_words = matcher.match(texts)
    assert list(zip(text_indices, term_indices)) == [(0, 0), (0, 0), (3, 1), (3, 0)]
    assert list(n_words) == [3, 7, 1, 4]


def test_scores_reflect_weighted_term_density(spark):
    lexicon = Lexicon({"idiot": 3.0, "fool": 1.0}, bias=-2.0)
    texts = ["word " * 48 + "f00l 1diot", "word " * 949 + "idiot", *EDGE_CASE_TEXTS]
    docs = make_documents(spark, texts)
    scored_df = docs.select("doc_id", score_toxicity(docs.text, lexicon))
    scores = [score for _, score in sorted(scored_df.collect())]
    log_odds = [math.log(score / (1 - score)) for score in scores]
    assert log_odds == pytest.approx([2, -1.7, *[-2] * len(EDGE_CASE_TEXTS)])
    filtered_df = drop_toxic(docs.union(docs), lexicon, 0.3)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        2 * (len(texts) - 1),
    )


def test_duplicate_toxic_examples_do_not_cause_false_positives(spark):
    def make_text(seed: int, is_toxic: bool) -> str:
        return " ".join(
            generate_words(seed, 80, n_distinct=1500) + ["zorg", "blat"] * is_toxic
        )

    examples = [(make_text(i, i % 8 == 0), int(i % 8 == 0)) for i in range(400)]
    examples += [(make_text(0, True), 1)] * 200
    docs = make_documents_with_ids(
        spark, [*enumerate(text for text, _ in examples), (None, "zorg"), (900, None)]
    )
    labels = [
        *enumerate(label for _, label in examples),
        (None, 1),
        (900, 0),
        (901, None),
        (0, 1),
    ]
    lexicon = train_lexicon(docs, make_labels_df(spark, labels))
    held_out_docs = make_documents(
        spark, [make_text(1000 + i, i < 20) for i in range(200)]
    )
    assert sorted(index_by_key(drop_toxic(held_out_docs, lexicon, 0.3))) == list(
        range(20, 200)
    )


def test_stem_matches_unseen_variants_but_not_known_benign_words(spark):
    def make_text(seed: int, word: str) -> str:
        return " ".join(generate_words(seed, 60, n_distinct=50) + [word] * 2)

    toxic_variants = [f"zorg{letter}" for letter in "abcdefghijklmnop"]
    words = [*toxic_variants, *["zorgon"] * 3, *["plain"] * 150]
    docs = make_documents(spark, map(make_text, range(len(words)), words))
    lexicon = train_lexicon(
        docs,
        make_labels_df(spark, enumerate(int(word in toxic_variants) for word in words)),
    )
    assert "zorg*" in lexicon.weights and "zorgon" in lexicon.exceptions
    held_out_docs = make_documents(
        spark, [make_text(500, "Z0RGISH"), make_text(501, "zorgon")]
    )
    assert list(index_by_key(drop_toxic(held_out_docs, lexicon, 0.3))) == [1]


@pytest.mark.parametrize("marks", [[], [(0, 0)], [(7, 1)]])
def test_drops_nothing_without_toxic_training_examples(spark, marks):
    docs = make_documents(spark, ["a b c", None])
    lexicon = train_lexicon(docs, make_labels_df(spark, marks))
    assert drop_toxic(docs, lexicon, 0.3).count() == 2
    assert drop_toxic(docs.limit(0), lexicon, 0.3).count() == 0


def test_held_out_precision_and_recall_on_sample(spark, large_data_dir):
    scores = index_by_key(queries.toxicity_scores(spark, large_data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores.items()
    )
    for row in scores.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_table(spark, large_data_dir, "labels").collect()
    held_out_labels = [row for row in labels if scores[row.doc_id].held_out]
    pairs = [(row.toxic, scores[row.doc_id].predicted) for row in held_out_labels]
    true_positives = pairs.count((1, 1))
    assert true_positives > 0.9 * (true_positives + pairs.count((1, 0)))
    assert true_positives > 0.95 * (true_positives + pairs.count((0, 1)))
