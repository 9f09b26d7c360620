"""Round-trip tests comparing token files with the output of the `tokenizers` library."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.kernels import tokenizing
from skyledger.llm.token_files import DEFAULT_TOKENIZER, read_tokens, write_tokens
from skyledger.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    make_documents_with_ids,
)

FRAGMENTS = (
    *"   \n\n\t\r\x85\xa0 　\x1c'sAzé×÷ßж日😀..,1\x00",
    "'ll",
    "the",
    "<|endoftext|>",
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def word_encoder() -> tokenizing.Encoder:
    spec = Path(get_tokenizer_path(DEFAULT_TOKENIZER)).read_text("utf-8")
    assert tokenizing.supports_wordwise_encoding(spec)
    return tokenizing.Encoder(spec, by_word=True)


def ids_of(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def encode_by_word(texts: list[str]) -> list[list[int]]:
    ids, offsets = word_encoder().encode(pa.array(texts, pa.string()))
    return [list(ids[start:end]) for start, end in pairwise(offsets)]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_wordwise_encoding_matches_reference_tokenizer(texts):
    assert encode_by_word(texts) == list(map(ids_of, texts))


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 100)
    for seed in range(5):
        text = " ".join(generate_words(seed, 50, n_distinct=30))
        assert encode_by_word([text]) == [ids_of(text)]


@pytest.mark.parametrize(
    ("name", "end_id"), [(DEFAULT_TOKENIZER, 0), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, name, end_id):
    rows = [(None, "no id"), (-5, "same"), (-5, "same"), *enumerate(EDGE_CASE_TEXTS)]
    write_tokens(
        make_documents_with_ids(spark, rows),
        str(tmp_path),
        get_tokenizer_path(name),
        end_id,
    )
    actual = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    expected = [[*ids_of(text, name), end_id] for _, text in rows]
    assert [(row.doc_id, row.ids) for row in actual] == [
        (r[0], ids) for r, ids in zip(rows, expected)
    ]
    assert [row.start for row in actual] == [0, *accumulate(map(len, expected))][:-1]

    vocabulary = (
        spark.read.parquet(f"{tmp_path}/vocabulary")
        .filter("n > 0")
        .orderBy("rank")
        .collect()
    )
    counts = Counter(chain(*expected))
    assert [row.token_id for row in vocabulary] == sorted(
        counts, key=lambda token_id: (-counts[token_id], token_id)
    )
    shards = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert all(len(row.data) == row.n_tokens for row in shards)


def test_empty_input_round_trips_and_overwrite_raises(spark, tmp_path):
    write_tokens(make_documents(spark, []), str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_tokens(make_documents(spark, []), str(tmp_path))


def test_sample_digests_match_reference(spark, data_dir):
    expected, start = [], 0
    for doc in sorted(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array([*ids_of(doc.text), 0], "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_digests(spark, data_dir).collect())) == expected
    )
