"""Incremental deliveries are applied exactly once across replays, crashes and rebuilds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.operators.quality import QualityGateError
from skyledger.operators.schema import MissingColumnsError
from skyledger.plans import tables
from skyledger.plans.bronze import land_observations
from skyledger.plans.catalogue_run import refresh_silver
from skyledger.plans.config import ObservationExport
from skyledger.plans.deliveries import append_delivery
from skyledger.plans.gold import GoldStage, StaleMatchesError
from skyledger.sources.csv_files import write_csv
from tests.faults import Crash, crash_before_logging
from tests.rows import observations, spectra, collect_tuples

LATER_DELIVERY = (
    {"srcid": 2, "band": "B3"},
    {"srcid": 3, "id_new": "B", "ra_parent": 151.0},
)
EXPECTED_MERGED_ROWS = [
    (1, "A", 2, ["B3", "B6"]),
    (2, "A", 2, ["B3", "B6"]),
    (3, "B", 1, ["B6"]),
]


@pytest.fixture
def built(spark, warehouse):
    warehouse.replace(tables.RAW_OBSERVATIONS, observations(spark, {}))
    warehouse.replace(tables.RAW_SPECTRA, spectra(spark, {"ra": 151.0}))
    refresh_silver(warehouse, "spectra")
    return warehouse


def read_observation_counts(warehouse, table=tables.OBSERVATIONS):
    return collect_tuples(
        warehouse.read(table), "srcid", "id_new", "n_observations", "bands_observed"
    )


def test_delivery_appears_once_after_gold_refresh_rebuild_and_replay(spark, built):
    snapshot = append_delivery(built, observations(spark, *LATER_DELIVERY), "july")
    assert read_observation_counts(built) == EXPECTED_MERGED_ROWS
    assert (snapshot.n_rows, built.read_written(snapshot).count()) == (3, 2)
    assert GoldStage(built).refresh().n_newly_added == 1
    assert read_observation_counts(built, tables.GOLD) == EXPECTED_MERGED_ROWS

    refresh_silver(built, "spectra")
    assert read_observation_counts(built) == EXPECTED_MERGED_ROWS
    append_delivery(built, observations(spark, *LATER_DELIVERY), "july")
    assert read_observation_counts(built) == EXPECTED_MERGED_ROWS


def test_delivery_is_not_duplicated_by_crash_or_overlapping_export(
    spark, built, tmp_path
):
    with crash_before_logging(built, tables.OBSERVATIONS), pytest.raises(Crash):
        append_delivery(built, observations(spark, *LATER_DELIVERY), "july")
    write_csv(observations(spark, {}, *LATER_DELIVERY), str(tmp_path / "export"))
    for _ in range(2):
        refresh_silver(built, "spectra")
        append_delivery(built, observations(spark, *LATER_DELIVERY), "july")
        assert read_observation_counts(built) == EXPECTED_MERGED_ROWS
        export = ObservationExport(
            str(tmp_path / "export"), includes_deliveries=["july"]
        )
        land_observations(built, export)


def test_delivery_allows_new_columns_but_enforces_required_columns_and_quality_gate(
    spark, built
):
    with pytest.raises(MissingColumnsError):
        append_delivery(built, observations(spark, {}).drop("noise"), "july")
    assert not built.exists(tables.delivery_table("july"))

    invalid_df = observations(spark, *LATER_DELIVERY).withColumns(
        {"noise": F.lit(0.0), "note": F.lit("new")}
    )
    with pytest.raises(QualityGateError):
        append_delivery(built, invalid_df, "july")
    assert read_observation_counts(built) == EXPECTED_MERGED_ROWS
    assert collect_tuples(built.read(tables.OBSERVATIONS), "note") == [
        ("new",),
        ("new",),
        (None,),
    ]
    with pytest.raises(StaleMatchesError):
        GoldStage(built).refresh()
