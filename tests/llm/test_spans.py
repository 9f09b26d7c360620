"""Tests for span merging against a brute-force scan of covered positions."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from skyledger.llm.spans import merge_spans, total_length
from skyledger.operators.frames import create_literal_df
from tests.llm.corpus import index_by_key


def covered_runs(spans: list[dict]) -> list[tuple[int, int]]:
    mask = (
        "x" if any(s["start"] <= pos < s["end"] for s in spans) else " "
        for pos in range(60)
    )
    return [match.span() for match in re.finditer("x+", "".join(mask))]


def test_merges_nested_adjacent_and_duplicate_spans(spark):
    rng = random.Random(0)
    span_lists = [
        [
            {"start": pos, "end": pos + rng.randint(1, 9)}
            for pos in rng.choices(range(50), k=n % 12)
        ]
        for n in range(500)
    ]
    df = create_literal_df(
        spark, enumerate(span_lists), "n int, spans array<struct<start:int, end:int>>"
    )
    merged = index_by_key(df.withColumn("spans", merge_spans(F.col("spans"))), "n")
    for n, spans in enumerate(span_lists):
        assert list(map(tuple, merged[n].spans)) == covered_runs(spans)


def test_handles_500k_disjoint_spans_in_one_row(spark):
    spans = F.expr(
        "transform(sequence(500000, 1), n -> struct(3 * n AS start, 3 * n + 2 AS end))"
    )
    merged_df = spark.range(1).select(merge_spans(spans).alias("spans"))
    assert merged_df.select(F.size("spans"), total_length(F.col("spans"))).first() == (
        500_000,
        10**6,
    )
