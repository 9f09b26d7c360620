from __future__ import annotations

from skyledger.catalogue.archive import ReleaseSeries, get_latest_release
from skyledger.catalogue.gold import (
    OUTCOME_AGGREGATES,
    build_gold,
    enrich_observations,
    summarise_gold_outcomes,
    compute_outcomes_from_matches,
)
from skyledger.catalogue.matches import (
    select_closest_matches,
    crossmatch,
    match_within_radius,
)
from skyledger.catalogue.observations import get_source_positions, summarise_sources
from skyledger.catalogue.spectra import select_primary_spectra
from skyledger.operators.frames import create_literal_df
from skyledger.plans import tables
from skyledger.plans.gold import GoldStage
from skyledger.queries.inputs import Inputs
from tests.rows import ARCSEC, NAN, observations, spectra, collect_tuples


def matches(spark, *source_redshifts):
    df = create_literal_df(spark, source_redshifts, "id_new string, zgrade double")
    return df.selectExpr(
        "*",
        "'v5.0' AS catalogue_version",
        "'f' AS file",
        "'r' AS root",
        "true AS is_matched",
    )


def test_selects_longest_secure_exposure_as_primary(spark):
    rows = [
        ("a", "3", 100.0),
        ("c", "3", 200.0),
        ("b", "3.0", 200.0),
        (None, "3", 200.0),
        ("d", "3", NAN),
    ]
    rows += [("e", "2", 900.0), ("f", "4", 900.0)]
    spectra_df = spectra(
        spark, *(dict(zip(("file", "grade", "effexptm"), row)) for row in rows)
    )
    assert collect_tuples(
        select_primary_spectra(spectra_df), "file", "n_rows_per_objid", "grating"
    ) == [("b", 5, "prism")]


def test_primary_spectrum_tiebreak_is_independent_of_row_order(spark):
    rows = [{"remarks": "first"}, {"remarks": "second"}]
    forward_df, reversed_df = (
        spectra(spark, *ordered_rows).coalesce(1) for ordered_rows in (rows, rows[::-1])
    )
    assert collect_tuples(select_primary_spectra(forward_df)) == collect_tuples(
        select_primary_spectra(reversed_df)
    )


def test_unmatched_object_keeps_nearest_source_only_in_full_crossmatch(spark):
    spectra_df = spectra(
        spark,
        {"dec": 2 + 0.49 * ARCSEC},
        {"objid": 2, "dec": 2 + 0.51 * ARCSEC},
        {"objid": 3, "ra": NAN},
    )
    match_inputs = select_primary_spectra(spectra_df), get_source_positions(
        observations(spark, {"id_new": "B"}, {})
    )
    columns = ("objid", "id_new", "is_matched")
    assert collect_tuples(crossmatch(*match_inputs), *columns) == [
        (1, "A", True),
        (2, "A", False),
        (3, None, False),
    ]
    assert collect_tuples(match_within_radius(*match_inputs), *columns) == [
        (1, "A", True),
        (2, None, False),
        (3, None, False),
    ]


def test_non_null_redshift_overwrites_but_only_valid_redshift_fills_gap(spark):
    cases = [
        ("a", -1.0, 2.0, 2.0, True),
        ("b", 1.5, 2.0, 2.0, False),
        ("c", 0.0, 2.0, 2.0, False),
        ("d", None, 2.0, 2.0, None),
        ("e", 1.5, -1.0, -1.0, False),
        ("f", -1.0, None, -1.0, False),
        ("g", None, None, None, False),
    ]
    observations_df = observations(
        spark, *({"id_new": case[0], "zsp_best_avail": case[1]} for case in cases)
    )
    gold_df = enrich_observations(
        observations_df, matches(spark, *((case[0], case[2]) for case in cases))
    )
    assert (
        collect_tuples(
            gold_df,
            "id_new",
            "zsp_best_avail",
            "zsp_new",
            "zsp_best_avail_updated",
            "has_filled_gap",
        )
        == cases
    )


def test_multiple_matches_fan_out_rows_unless_closest_is_selected(spark):
    observations_df = observations(spark, {}, {}, {}, {"id_new": None})
    spectra_df = spectra(
        spark, {"dec": 2 + 0.2 * ARCSEC}, {"objid": 2, "zgrade": 4.0, "file": None}
    )
    matches_df = match_within_radius(
        select_primary_spectra(spectra_df), get_source_positions(observations_df)
    )
    closer = (4.0, "old.fits")
    farther = (2.0, "new.fits")
    unmatched = (None, "old.fits")
    assert collect_tuples(
        enrich_observations(observations_df, matches_df), "zsp_new", "file"
    ) == [farther] * 3 + [closer] * 3 + [unmatched]
    assert collect_tuples(
        enrich_observations(observations_df, select_closest_matches(matches_df)),
        "zsp_new",
        "file",
    ) == [closer] * 3 + [unmatched]


def test_newly_added_flag_is_relative_to_previous_snapshot(spark, warehouse):
    observations_df = observations(spark, {}, {"id_new": "B"})
    for filled_ids, new_ids in [
        ("A", "A"),
        ("A", ""),
        ("AB", "B"),
        ("B", ""),
        ("AB", "A"),
    ]:
        coverage = GoldStage(warehouse).publish(
            observations_df,
            matches(spark, *((source_id, 2.0) for source_id in filled_ids)),
        )
        newly_added_df = warehouse.read(tables.GOLD).filter("is_newly_added_specz")
        assert collect_tuples(newly_added_df, "id_new") == [
            (source_id,) for source_id in new_ids
        ]
        assert tuple(coverage) == (2, 0, len(filled_ids), len(new_ids))


def test_outcomes_from_matches_equal_gold_outcomes(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    previous_df, current_df = (
        match_within_radius(df, inputs.sources())
        for df in (inputs.previous_primaries, inputs.primaries)
    )
    expected_df = summarise_gold_outcomes(
        build_gold(inputs.flagged, current_df, build_gold(inputs.flagged, previous_df))
    )
    actual_df = compute_outcomes_from_matches(
        summarise_sources(inputs.flagged, *OUTCOME_AGGREGATES), current_df, previous_df
    )
    assert collect_tuples(actual_df, *expected_df.columns) == collect_tuples(
        expected_df
    )


def test_releases_sort_numerically_and_malformed_versions_are_ignored(spark):
    versions = ["v4.9", "v4.10", "v3.99", "v4.011", "4.12", "v9", "current"]
    archive_df = spectra(
        spark, *({"catalogue_version": version} for version in versions)
    )
    assert collect_tuples(get_latest_release(archive_df), "catalogue_version") == [
        ("v4.10",)
    ]
    assert get_latest_release(spectra(spark)).isEmpty()
    assert collect_tuples(
        ReleaseSeries.of(archive_df, spectra(spark, {})).spectra,
        "run_no",
        "catalogue_version",
    ) == [
        (1, "v3.99"),
        (2, "v4.9"),
        (3, "v4.10"),
        (4, "v5.0"),
    ]
