"""Test the physical plan properties that jobs need to scale to large tables."""

from __future__ import annotations

import contextlib
import io
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import get_top_n_per_key
from skyledger.operators.ranking import rank_within
from skyledger.operators.staging import (
    BROADCAST_LIMIT_SETTING,
    get_checkpoint_dir,
    stage,
)
from skyledger.queries import gold, matching, observations
from skyledger.session import scale_shuffle_partitions


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame checkpointed during the test."""
    df_class = type(spark.range(1))
    captured_plans = []
    original_checkpoint = df_class.checkpoint

    def capture_plan_and_checkpoint(df):
        captured_plans.append(get_query_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", capture_plan_and_checkpoint)
    return captured_plans


@pytest.mark.parametrize(
    "query",
    [
        gold.gap_filled_sources,
        gold.stage_retention,
        matching.candidate_pairs,
        matching.nearest_three_sources,
    ],
    ids=lambda query: query.__name__,
)
def test_matching_uses_only_equi_joins_and_no_python_udfs(spark, odd_dir, plans, query):
    plans.append(get_query_plan(query(spark, odd_dir)))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", "\n".join(plans)
    )


def test_source_positions_read_only_three_columns(spark, data_dir):
    plan = get_query_plan(observations.source_positions(spark, data_dir))
    assert (
        "ReadSchema: struct<id_new:string,ra_parent:double,dec_parent:double>" in plan
    )
    assert "partial_min" in plan


def test_gap_filled_sources_scans_observations_once(spark, data_dir, plans):
    plans.append(get_query_plan(gold.gap_filled_sources(spark, data_dir)))
    assert "\n".join(plans).count("observations.parquet") == 1


def test_lookup_join_spreads_skewed_key_across_partitions(spark, as_if_large):
    facts_df = spark.range(40_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key", "id AS value"
    )
    lookup_df = spark.range(-1, 40_000).selectExpr("id AS key", "-id AS found")
    assert max_partition_fraction(facts_df.join(lookup_df, "key")) > 0.5
    assert max_partition_fraction(lookup_join(facts_df, lookup_df, ["key"])) < 0.2


def test_rank_within_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 40_000, numPartitions=16).selectExpr(
        "'hot' AS key", "id DIV 40000 AS value"
    )
    assert max_partition_fraction(rank_within(duplicates_df, ["key"], ["value"])) < 0.6


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_query_plan(
        get_top_n_per_key(
            spark.range(100).selectExpr("id", "id DIV 7 AS key"), ["key"], ["-id"], 3
        )
    )
    assert re.search(r"row_number\(\), 3, Partial", plan)


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(spark):
    narrow_df = spark.range(100).selectExpr("id", "array(struct('x' AS text)) AS notes")
    wide_df = spark.range(100).selectExpr(
        "id", "array(struct(repeat('x', 1000) AS text)) AS notes"
    )
    spark.conf.set(BROADCAST_LIMIT_SETTING, "50000")
    try:
        assert (stage(narrow_df).fits_broadcast, stage(wide_df).fits_broadcast) == (
            True,
            False,
        )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)


@pytest.mark.parametrize(
    ("n_bytes", "expected"), [(10, "8"), (2**40, "32768"), (10**14, "200000")]
)
def test_shuffle_partitions_scale_with_table_size(spark, n_bytes, expected):
    with scale_shuffle_partitions(spark, n_bytes):
        assert spark.conf.get("spark.sql.shuffle.partitions") == expected
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
