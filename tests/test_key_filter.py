"""Tests for the Bloom filter that avoids shuffling unmatched rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.operators.frames import create_literal_df
from skyledger.operators.key_filter import split_by_keys
from skyledger.operators.staging import BROADCAST_LIMIT_SETTING, stage
from skyledger.session import session_settings


def ids(rows) -> list:
    return sorted(row.id for row in rows.collect())


@pytest.mark.parametrize(
    ("limit", "least", "most"),
    [(1_000_000, 1, 1), (8_000, 0, 0.02), (1_200, 0.05, 0.3), (200, 1, 1), (0, 1, 1)],
)
def test_no_false_negatives_and_false_positive_rate_depends_on_limit(
    spark, limit, least, most
):
    df = spark.range(20_000)
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        split = split_by_keys(df, stage(df.filter("id % 10 = 0")), ["id"])
    candidate_ids, unmatched_ids = map(ids, split)
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert all(n % 10 for n in unmatched_ids)
    assert least <= (len(candidate_ids) - 2_000) / 18_000 <= most
    assert (
        "hashpartitioning"
        not in split.unmatched._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_null_keys_mismatched_types_and_column_name_collisions(
    spark, as_if_large
):
    rows = [(1, "a", "own"), (1, "a", "own"), (None, None, "own"), (1, "b", "own")]
    df = create_literal_df(spark, rows, "id int, block string, words string")
    staged_keys = stage(
        create_literal_df(spark, [(1, "A"), (None, None)], "id long, name string")
    )
    split = split_by_keys(
        df, staged_keys, {"id": df["id"], "name": F.upper(df["block"])}
    )
    assert sorted(map(tuple, split.possible.collect()), key=str) == rows[:3]
    assert list(map(tuple, split.unmatched.collect())) == rows[3:]


def test_empty_tables(spark, as_if_large):
    non_empty_df = spark.range(3)
    empty_df = spark.range(0)
    assert list(map(ids, split_by_keys(non_empty_df, stage(empty_df), ["id"]))) == [
        [],
        [0, 1, 2],
    ]
    assert list(map(ids, split_by_keys(empty_df, stage(non_empty_df), ["id"]))) == [
        [],
        [],
    ]
