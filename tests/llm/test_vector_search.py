"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from skyledger.llm import vector_search
from skyledger.llm.vector_search import quantise, top_k_inner_products
from skyledger.operators.frames import create_literal_df
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, vector array<long>").repartition(3)
    )


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def test_matches_brute_force_with_multiple_shards_blocks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_BYTES", 25_000)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK_BYTES", 2_000)
    monkeypatch.setattr(vector_search, "WAVE_GROWTH", 3)
    rng = random.Random(0)
    rows = [
        (i - 900, [rng.randint(-4, 4) for _ in range(4)] if i % 3 else [4, 4, 4, 3])
        for i in range(3000)
    ]
    queries = [*rows[::37], (5000, [0, 0, 0, 0])]
    expected = []
    for query_id, query in queries:
        scores = sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:5], 1)
        ]
    result_df = top_k_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), 5
    )
    assert collect_sorted(result_df) == expected


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [2, 3]),
        (2, [-1]),
        (2, [-1]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id IN (1, 4)"), vectors_df, 5, skip_own_id=False
    )
    assert collect_sorted(result_df) == [
        (1, 1, 1, 13),
        (1, 2, 3, 0),
        (1, 3, 2, -2),
        (1, 4, 2, -2),
    ]


def test_empty_tables_and_empty_tiles(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_BYTES", 8)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK_BYTES", 8)
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [3])])
    empty_df = make_vectors_df(spark, [])
    assert collect_sorted(top_k_inner_products(vectors_df, empty_df, 2)) == []
    assert collect_sorted(top_k_inner_products(empty_df, vectors_df, 2)) == []
    assert collect_sorted(top_k_inner_products(vectors_df, vectors_df, 2)) == [
        (1, 1, 2, 3),
        (2, 1, 1, 3),
    ]


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    df = create_literal_df(spark, [(vector,) for vector in vectors], "v array<float>")
    actual = [row[0] for row in df.select(quantise(F.col("v"))).collect()]
    assert actual == [[128, -1], [], *[None] * 5]
