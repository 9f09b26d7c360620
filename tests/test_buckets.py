"""Bucketed tables return the same rows as unbucketed tables and are not shuffled in joins."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from skyledger.operators.joins import join_null_safe
from skyledger.operators.slots import (
    SLOT,
    has_salt,
    bucketed_lookup_join,
    with_salt,
    drop_salt,
)
from skyledger.queries import gold, runs
from skyledger.queries.inputs import Inputs
from skyledger.sources import warehouse as storage
from skyledger.sources.warehouse import Warehouse
from tests.large_tables import count_shuffles, shuffles_per_write
from tests.rows import observations, spectra, collect_tuples

TABLE, KEY = "silver.things", "the key"


@pytest.fixture
def things(spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 50) END"
    )
    return spark.range(400).selectExpr(
        f"{key_expr} AS `{KEY}`", "id AS wide", "1.5D AS `rms (µ.Jy)`"
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    later_delivery = {"delivered_at": datetime(2024, 8, 1, tzinfo=UTC)}
    observations_df = observations(
        spark, *[{}] * 45, later_delivery, later_delivery | {"id_new": None}
    )
    observations_df.write.parquet(f"{path}/observations.parquet")
    spectra(spark, {}).write.parquet(f"{path}/spectra.parquet")
    archive_df = spectra(spark, {"ra": 10.0, "catalogue_version": "v4.9"})
    archive_df.write.parquet(f"{path}/spectra_archive.parquet")
    return str(path)


def test_bucketed_join_shuffles_only_lookup_side(spark, tmp_path, things, as_if_large):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100%20, é"))
    warehouse.replace(TABLE, things.filter("wide < 100"), bucket_by=KEY)
    assert warehouse.append(TABLE, things.filter("wide >= 100")).n_rows == 400
    assert collect_tuples(warehouse.read(TABLE)) == collect_tuples(things)

    bucketed_df = warehouse.read_by_key([TABLE], KEY)
    lookup_df = things.filter("wide < 12").selectExpr(f"`{KEY}`", "-wide AS found")
    for how in ("left", "left_semi"):
        joined_df = drop_salt(bucketed_lookup_join(bucketed_df, lookup_df, KEY, how))
        assert count_shuffles(joined_df, "wide") == 0
        assert collect_tuples(joined_df) == collect_tuples(
            join_null_safe(things, lookup_df, [KEY], how)
        )
    assert max(n for _, n in collect_tuples(bucketed_df.groupBy(SLOT).count())) < 80
    assert spark.sql("SHOW TABLES LIKE 'skyledger_*'").isEmpty()


def test_read_by_key_falls_back_to_unbucketed_read(
    spark, warehouse, tmp_path, things, monkeypatch
):
    warehouse.replace(TABLE, things, bucket_by=KEY)
    warehouse.replace("silver.finer", with_salt(things, KEY, 3), bucket_by=KEY)
    combined_df = warehouse.read_by_key([TABLE, "silver.finer"], KEY)
    assert collect_tuples(combined_df) == collect_tuples(things.union(things))
    assert not has_salt(warehouse.read_by_key([TABLE], "wide"))

    glob_path_warehouse = Warehouse(spark, str(tmp_path / "odd [1]"))
    glob_path_warehouse.replace(TABLE, with_salt(things, KEY), bucket_by=KEY)
    assert collect_tuples(
        glob_path_warehouse.read_by_key([TABLE], KEY)
    ) == collect_tuples(things)

    monkeypatch.setattr(storage, "MAX_ROWS_PER_BUCKET", 100)
    assert not has_salt(warehouse.read_by_key([TABLE], KEY))


def test_empty_bucketed_table_preserves_schema_in_sql(spark, warehouse, things):
    assert (
        warehouse.replace(TABLE, things.filter("wide < 0"), bucket_by=KEY).n_rows == 0
    )
    assert spark.sql(warehouse.select_sql(TABLE)).dtypes == things.dtypes


def test_export_and_delivery_are_shuffled_only_on_ingestion(spark, folder, as_if_large):
    with shuffles_per_write(spark, "flux_peak") as shuffles:
        result_df = runs.delivery_through_to_gold(spark, folder)
    assert shuffles == [1, 0, 0, 1, 0, 0, 0, 0]
    assert collect_tuples(
        result_df, "run_no", "id_new", "n_observations", "n_rows", "has_filled_gap"
    ) == [
        (1, "A", 45, 45, True),
        (2, "A", 46, 46, True),
        (2, None, 1, 1, False),
        (3, "A", 46, 46, True),
        (3, None, 1, 1, False),
    ]


def test_export_is_shuffled_once_across_three_runs(spark, folder, as_if_large):
    with shuffles_per_write(spark, "flux_peak") as shuffles:
        runs.saved_run_reports(spark, folder)
    assert shuffles == [1, 0, 0, 0, 0, 0, 0]


def test_named_tables_are_written_twice_with_one_shuffle(spark, folder, as_if_large):
    with shuffles_per_write(spark, "flux_peak") as shuffles:
        counts_df = runs.named_tables_sql(spark, folder)
    assert shuffles == [1, 0, 0, 0, 0, 0]
    assert collect_tuples(counts_df.filter("run_no = 2")) == [
        (2, "A", 46, 46, 46, 1, 1, 46),
        (2, None, 1, 1, 1, 0, 0, 0),
    ]


def test_gold_from_saved_bronze_does_not_reshuffle_observations(
    spark, folder, as_if_large
):
    inputs = Inputs(spark, folder)
    with shuffles_per_write(spark, "flux_peak") as shuffles:
        warehouse = gold.publish_gold_snapshots(
            spark, inputs, inputs.primaries, through_bronze=True
        )
    assert shuffles == [1, 0]
    assert collect_tuples(warehouse.read("gold.observations")) == collect_tuples(
        gold.gold_first_run(spark, folder)
    )


def test_runs_at_two_quality_gate_thresholds_share_one_shuffle(
    spark, folder, as_if_large
):
    with shuffles_per_write(spark, "flux_peak") as shuffles:
        states_df = gold.gate_halts_gold(spark, folder, (90, 101))
    assert shuffles == [1, 0, 0, 0]
    assert collect_tuples(states_df) == [
        (1, 90, True, 1, 1, 1, 47),
        (2, 101, False, 2, 1, 1, 47),
    ]
