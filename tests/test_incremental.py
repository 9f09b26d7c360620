from __future__ import annotations

from datetime import timedelta

from skyledger.catalogue.matches import SourceMatcher
from skyledger.catalogue.observations import get_source_positions
from skyledger.catalogue.spectra import select_primary_spectra
from skyledger.plans import tables
from skyledger.plans.deliveries import append_delivery, read_merge_actions
from skyledger.plans.incremental import (
    apply_corrections,
    latest_measurements,
    merge_matches,
)
from skyledger.plans.silver import SilverStage
from tests.rows import NAN, NOW, observations, spectra, collect_tuples


def test_deliveries_are_idempotent_and_reaggregate_only_affected_sources(
    spark, warehouse
):
    SilverStage(warehouse).save_observations(
        observations(spark, {}, {"id_new": "B"}, {"id_new": None})
    )
    first_df = observations(spark, {"band": "B3"}, {"id_new": "C"})
    second_df = observations(spark, {"id_new": None, "band": None})
    for name, delivery_df in (
        ("first", first_df),
        ("second", second_df),
        ("first", first_df),
    ):
        append_delivery(warehouse, delivery_df, name)
    actions_df = read_merge_actions(warehouse)
    silver_df = warehouse.read(tables.OBSERVATIONS)
    assert collect_tuples(actions_df, *silver_df.columns) == collect_tuples(silver_df)
    assert collect_tuples(
        actions_df, "id_new", "n_observations", "bands_observed", "merge_action"
    ) == [
        *[("A", 2, ["B3", "B6"], "unchanged")] * 2,
        ("B", 1, ["B6"], "unchanged"),
        ("C", 1, ["B6"], "unchanged"),
        (None, 2, ["B6"], "inserted"),
        (None, 2, ["B6"], "updated"),
    ]


def test_corrections_keep_latest_record_when_batches_arrive_out_of_order(
    spark, warehouse
):
    batches = {
        "late": [
            {"delivered_at": NOW, "noise": NAN},
            {"delivered_at": NOW, "noise": 3.0},
            {"srcid": None},
        ],
        "early": [{"delivered_at": NOW - timedelta(microseconds=1)}, {"srcid": 2}],
        "undated": [{"delivered_at": None, "noise": 0.1}],
    }
    for name in [*batches, "late"]:
        apply_corrections(warehouse, observations(spark, *batches[name]), name)
    assert collect_tuples(latest_measurements(warehouse).read(), "srcid", "noise") == [
        (1, 3.0),
        (2, 1.0),
    ]
    assert warehouse.read(tables.QUARANTINE).count() == 1


def test_merge_crossmatches_only_new_and_moved_objects(spark, warehouse):
    def run_merge(source_id, *spectrum_overrides):
        matcher = SourceMatcher(
            get_source_positions(observations(spark, {"id_new": source_id}))
        )
        merge_matches(
            warehouse,
            select_primary_spectra(spectra(spark, *spectrum_overrides)),
            matcher,
        )

    run_merge("before", {"objid": None}, {"objid": 2, "ra": 10.0}, {"objid": 3})
    # The source ID changes only to show which objects the second merge crossmatches.
    run_merge("after", {"objid": None}, {"objid": 2}, {"objid": 4})
    assert collect_tuples(
        warehouse.read(tables.NEARBY_MATCHES), "objid", "id_new", "merge_action"
    ) == [
        (2, "after", "rematched"),
        (4, "after", "inserted"),
        (None, "before", "kept"),
    ]
