from __future__ import annotations

import pytest

from skyledger.catalogue.observations import (
    MULTIPLICITY_COLUMNS,
    OBSERVATION_CHECKS,
    flag_observations,
    get_source_positions,
    validate_observations,
)
from skyledger.operators.quality import (
    get_failing_rows,
    failure_breakdown,
    profile_columns,
    quality_summary,
)
from tests.rows import NAN, observations, collect_tuples

T, F = True, False
FLAGS = (
    "qc_valid_coords",
    "qc_positive_noise",
    "qc_sn_consistent",
    "qc_separation",
    "qc_all_pass",
)
CASES = [
    ({}, (T, T, T, T, T)),
    ({"ra_peak": 360.0, "dec_peak": -90.0}, (T, T, T, T, T)),
    ({"ra_peak": 360.1}, (F, T, T, T, F)),
    ({"ra_peak": NAN}, (None, T, T, T, None)),
    ({"noise": 0.0}, (T, F, None, T, F)),
    ({"sn": "5.5"}, (T, T, F, T, F)),
    ({"flux_peak": -1.0}, (T, T, T, T, T)),
    ({"flux_peak": None}, (T, T, T, T, T)),
    ({"beam_maj": 0.25, "separation_prior": 0.19}, (T, T, T, T, T)),
    ({"beam_maj": 0.26, "separation_prior": 0.19}, (T, T, T, F, F)),
    ({"beam_maj": None, "separation_prior": 0.2}, (T, T, T, F, F)),
    ({"separation_prior": None}, (T, T, T, None, None)),
]


@pytest.fixture
def flagged(spark):
    return flag_observations(observations(spark, *(row for row, _ in CASES)))


def test_flags_use_three_valued_logic(flagged):
    assert [tuple(row) for row in flagged.select(*FLAGS).collect()] == [
        flags for _, flags in CASES
    ]


def test_null_result_counts_as_failed_overall_but_unknown_per_check(flagged):
    assert quality_summary(flagged).first()[:3] == (12, 5, 7)
    blocking = (
        failure_breakdown(flagged, OBSERVATION_CHECKS).filter("is_blocking").collect()
    )
    assert [(row.n_failed, row.n_unknown) for row in blocking] == [
        (1, 1),
        (1, 0),
        (1, 1),
        (2, 1),
    ]


def test_failing_rows_list_failed_and_unknown_checks(spark):
    flagged_df = flag_observations(
        observations(spark, {}, {"noise": 0.0, "ra_peak": -1.0, "z_phot": -1.0})
    )
    assert collect_tuples(
        get_failing_rows(flagged_df, OBSERVATION_CHECKS),
        "failed_checks",
        "unknown_checks",
    ) == [(["qc_valid_coords", "qc_positive_noise"], ["qc_sn_consistent"])]


@pytest.mark.parametrize(
    ("n_pass", "n_fail", "threshold_pct", "passed"),
    [(9, 1, 90, True), (8, 2, 90, False), (0, 0, 90, False), (161, 89, 64.4, True)],
)
def test_quality_gate_threshold_is_inclusive(
    spark, n_pass, n_fail, threshold_pct, passed
):
    df = observations(spark, *[{}] * n_pass, *[{"noise": -1.0}] * n_fail)
    assert (
        quality_summary(flag_observations(df), threshold_pct).first().gate_passed
        is passed
    )


def test_repeat_observations_are_counted_and_kept(spark, either_size):
    rows = [
        {"band": "b3"},
        {"band": None},
        *[{}] * 98,
        {"id_new": "a", "band": None},
        *[{"id_new": None}] * 2,
    ]
    assert collect_tuples(
        validate_observations(observations(spark, *rows)),
        "id_new",
        *MULTIPLICITY_COLUMNS,
    ) == [
        *[("A", 100, True, ["B6", "b3"])] * 100,
        ("a", 1, False, []),
        *[(None, 2, True, ["B6"])] * 2,
    ]


def test_source_position_is_minimum_valid_coordinate_pair(spark):
    coordinates = [
        (2.0, -5.0),
        (1.0, 7.0),
        (1.0, 6.0),
        (-99.0, -99.0),
        (NAN, 0.0),
        (0.0, None),
    ]
    rows = [{"ra_parent": ra, "dec_parent": dec} for ra, dec in coordinates]
    raw_df = observations(
        spark, *rows, {"id_new": None}, {"id_new": "B", "dec_parent": 91.0}
    )
    assert collect_tuples(get_source_positions(flag_observations(raw_df))) == [
        ("A", 1.0, 6.0)
    ]


def test_profile_columns_handles_empty_table(spark):
    assert collect_tuples(profile_columns(observations(spark), ["noise"])) == [
        ("noise", 0, 0, None, None, None, None)
    ]
