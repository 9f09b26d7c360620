"""Tests for proportionate-fair (Pfair) mix scheduling and document selection."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm.mixing import (
    MixTargets,
    apply_mix,
    schedule_pfair_period,
    schedule_mix,
    compute_tempered_targets,
    compute_integer_quotas,
)
from skyledger.operators.frames import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns


def make_corpus_df(spark, rows, n_parts=3):
    df = create_literal_df(spark, rows, "doc_id long, text string, source string")
    return with_conflicting_columns(df.repartition(n_parts))


def make_rows_from_counts(**counts: int) -> list[tuple]:
    sources = [source for source, n in counts.items() for _ in range(n)]
    return [(doc_id, "123456789", source) for doc_id, source in enumerate(sources)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), max_size=12))
def test_pfair_lag_stays_below_one_block(quotas):
    period, counts = sum(quotas), Counter()
    for stream, block_index, slot in schedule_pfair_period(quotas):
        assert block_index == counts[stream]
        counts[stream] += 1
        assert all(
            abs(counts[i] * period - q * (slot + 1)) < period
            for i, q in enumerate(quotas)
        )
    assert [counts[i] for i in range(len(quotas))] == quotas


def test_quotas_preserve_exact_ratios_and_keep_tiny_weights_nonzero():
    assert compute_integer_quotas([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert compute_integer_quotas([1, 1e-12])[1] == 1
    with pytest.raises(ValueError):
        MixTargets({"a": -1})


def test_every_mix_prefix_matches_target_weights(spark, either_size):
    rows = make_rows_from_counts(web=900, books=90, code=200, spam=50)
    weights = {"web": 5, "books": 3, "code": 2}
    docs = make_corpus_df(spark, rows)
    schedule = schedule_mix(docs, MixTargets(weights), block_size=10)
    mixed_df = apply_mix(docs, schedule)
    assert mixed_df.columns == docs.columns
    counts = Counter()
    for n, row in enumerate(mixed_df.collect(), 1):
        counts[row.source] += 1
        assert all(
            abs(10 * counts[source] - weight * n) < 10
            for source, weight in weights.items()
        )
    assert counts == {"web": 150, "books": 90, "code": 60}

    scheduled = sorted(schedule.collect())
    assert sorted(row.slot for row in scheduled if row.selected) == list(range(300))
    assert all(
        row.release <= row.slot < row.deadline
        for row in scheduled
        if row.source != "spam"
    )
    assert {row.slot for row in scheduled if row.source == "spam"} == {None}
    rescheduled_df = schedule_mix(
        make_corpus_df(spark, rows[::-1], n_parts=5), MixTargets(weights), block_size=10
    )
    assert sorted(rescheduled_df.collect()) == scheduled


def test_tempering_downsamples_large_sources_and_pools_unlisted_sources(spark):
    docs = make_corpus_df(spark, make_rows_from_counts(a=400, b=40, c=30, d=20, e=10))
    targets = compute_tempered_targets(docs, size=F.lit(1), max_sources=2)
    assert targets == MixTargets({"a": 200, "b": 40}, 60, 300)
    schedule = schedule_mix(docs, targets, block_size=1, size=F.lit(1))
    selected_counts = Counter(
        row.source for row in schedule.filter("selected").collect()
    )
    assert selected_counts == {"a": 200, "b": 40, "c": 30, "d": 20, "e": 10}


def test_pooled_sources_are_tempered_and_scheduled_individually(spark):
    small_sources = {f"small{n}": 10 for n in range(9)} | {"tiny": 5}
    docs = make_corpus_df(
        spark, make_rows_from_counts(a=576, b=400, c=324, d=5, **small_sources)
    )
    targets = compute_tempered_targets(docs, size=F.lit(1), max_sources=1)
    rows = (
        schedule_mix(docs, targets, block_size=1, size=F.lit(1))
        .orderBy("slot")
        .collect()
    )
    assert len({row.slot for row in rows}) == len(rows) == 1400

    quotas = Counter(a=240, b=200, c=180, d=5, **small_sources)
    counts = Counter()
    for slot, row in enumerate(row for row in rows if row.selected):
        assert (row.slot, row.block) == (slot, counts[row.source])
        assert row.weight == pytest.approx(quotas[row.source] / quotas.total())
        assert row.release == row.block * quotas.total() // quotas[row.source]
        counts[row.source] += 1
        for source, quota in quotas.items():
            assert abs(counts[source] - (slot + 1) * quota / quotas.total()) < 2
    assert counts == quotas


def test_edge_case_rows_get_contiguous_offsets(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "twice", "a")
    ] * 2
    docs = make_corpus_df(spark, rows)
    schedule = schedule_mix(docs, compute_tempered_targets(docs, exponent=1))
    end_offsets = {None: 0, "a": 0}
    for row in schedule.orderBy("offset").collect():
        assert (row.offset, row.block) == (end_offsets[row.source], row.offset // 8192)
        end_offsets[row.source] += row.size
    assert end_offsets == {
        None: sum(len(text or "") + 1 for text in EDGE_CASE_TEXTS),
        "a": 12,
    }
    assert apply_mix(docs, schedule).count() == len(rows)


def test_empty_input(spark):
    docs = make_corpus_df(spark, [])
    assert (
        apply_mix(docs, schedule_mix(docs, compute_tempered_targets(docs))).count() == 0
    )
