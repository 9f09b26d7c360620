"""Tests for the reports on small synthetic datasets, with hand-calculated expected values."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest
from pytest import approx

from skyledger.operators.frames import create_literal_df
from skyledger.queries import gold, matching, releases, runs, snapshots
from skyledger.queries import observations as observation_queries
from skyledger.queries import spectra as spectrum_queries
from tests.rows import ARCSEC, INF, NAN, NOW, observations, spectra, collect_tuples

PRIOR_SCHEMA = "id_new string, ra_parent double, dec_parent double"
RUN_LOG_SCHEMA = (
    "table_name string, snapshot_id long, written_at timestamp, inputs array<string>"
)
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def offset_dec(arcsec: float) -> float:
    return 2 + arcsec * ARCSEC


def make_observation(id_new: str | None, ra: float, at: float = 0, **overrides) -> dict:
    """Build an observation ``at`` arcsec north, with its peak the stated 0.1 arcsec further north."""
    coords = {
        "ra_parent": ra,
        "dec_parent": offset_dec(at),
        "ra_peak": ra,
        "dec_peak": offset_dec(at + 0.1),
    }
    return {"id_new": id_new, **coords, **overrides}


def make_spectrum(
    objid: int | None, ra: float, at: float, zgrade: float, **overrides
) -> dict:
    return {
        "objid": objid,
        "ra": ra,
        "dec": offset_dec(at),
        "zgrade": zgrade,
        **overrides,
    }


KNOWN_REDSHIFT = {"zsp_best_avail": 1.0, "z_phot": -1.0}
OBSERVATIONS = [
    *[make_observation("10", 10, z_phot=4.5)] * 2,
    make_observation("10", 10, srcid=2, zsp_best_avail=0.0, noise=0.0),
    make_observation("2", 20, z_phot=3.0),
    make_observation("A", 30, **KNOWN_REDSHIFT),
    make_observation("B", 40, zsp_best_avail=1.0, z_phot=1.5),
    make_observation("C", 50, dec_peak=offset_dec(1), **KNOWN_REDSHIFT),
    make_observation("D", -0.01, zsp_best_avail=NAN),
    make_observation("E", 70, dec_parent=-99.0),
    make_observation("F", 30, 0.3, dec_peak=offset_dec(0.06), **KNOWN_REDSHIFT),
    make_observation("G", 40, -29.2, **KNOWN_REDSHIFT),
    make_observation("a", 60),
    make_observation(None, 10),
]
SPECTRA = [
    make_spectrum(1, 10, 0.15, 3.0),
    make_spectrum(1, 10, 0.15, 9.0, effexptm=10.0),
    make_spectrum(None, 10, -0.35, 4.0),
    make_spectrum(2, 20, 0.45, 4.0),
    make_spectrum(3, 30, 0.05, 1.01),
    make_spectrum(4, 40, 0.05, 1.5),
    make_spectrum(5, 50, 0.05, 0.0),
    make_spectrum(6, 60, 0.55, 7.0, root=None),
    *(make_spectrum(7, 60, 0.2, 1.0, grade=grade) for grade in ("2", "2", "3?")),
    make_spectrum(7, 60, 0.6, 1.0, grade="4"),
    make_spectrum(8, 359.99, 0.05, 7.0),
    make_spectrum(11, NAN, 0, 1.0, root="Mask-1"),
]
ARCHIVE = [
    *(
        row | {"catalogue_version": "v4.9"}
        for row in [SPECTRA[3], make_spectrum(6, 60, 0.1, 7.0)]
    ),
    *(
        row | {"catalogue_version": "v4.10"}
        for row in [
            make_spectrum(1, 10, 0.15, 2.5),
            make_spectrum(6, 60, 0.1, 7.0),
            make_spectrum(9, 90, 0, 1.0),
        ]
    ),
]
PRIOR_SOURCES = [
    ("10", 10.0, 2.0),
    ("2", 20.0, offset_dec(0.15)),
    ("A", None, None),
    ("B", 40.0, 2.0),
    ("B2", 40.0, 2.0),
    ("Z", 60.0, offset_dec(0.5)),
]


def make_query_runner(spark, folder, **tables):
    """Write the tables to Parquet and return a function that runs a query and collects its rows."""
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return lambda query, *columns: collect_tuples(query(spark, str(folder)), *columns)


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    return make_query_runner(
        spark,
        tmp_path_factory.mktemp("worked"),
        observations=observations(spark, *OBSERVATIONS),
        spectra=spectra(spark, *SPECTRA),
        spectra_archive=spectra(spark, *ARCHIVE),
        prior_sources=create_literal_df(spark, PRIOR_SOURCES, PRIOR_SCHEMA),
    )


def approx_rows(*rows: tuple) -> list:
    return [approx(row, abs=1e-6) for row in rows]


def test_only_negative_redshifts_are_gaps_and_filled_counts_match_gold(ask):
    provenance = ("v5.0", "new.fits", "mask-1")
    filled = ask(gold.gap_filled_sources)
    assert filled == [
        ("10", 1, 3.0, *provenance, 2),
        ("10", None, 4.0, *provenance, 2),
        ("2", 2, 4.0, *provenance, 1),
    ]
    assert ask(gold.highest_new_redshifts) == [(1, "10", 4.0), (2, "2", 4.0)]

    flags = ask(gold.gold_first_run, "has_filled_gap")
    assert flags.count((True,)) == sum(row[-1] for row in filled)
    assert ask(matching.ambiguous_sources) == [("10", 2, [1], 3.0, 4.0, 3)]
    assert len(flags) == len(OBSERVATIONS) + 3

    summary = ask(
        gold.gold_source_summary, "sort_position", "id_new", "n_rows", "n_filled"
    )
    assert summary == [
        *[(1, None, 1, 0), (2, "10", 6, 4), (3, "2", 1, 1)],
        *((n, source_id, 1, 0) for n, source_id in enumerate("ABCDEFGa", 4)),
    ]
    assert sum(row[2] for row in summary) == len(flags)


def test_stage_retention_and_duplicate_key_counts(ask):
    assert ask(gold.stage_retention) == approx_rows(
        ("enrichment", 13, 16, False, 1600 / 13),
        ("grade_filter", 14, 10, False, 1000 / 14),
        ("match", 9, 7, False, 700 / 9),
        ("primary_choice", 10, 9, False, 90),
        ("unique_positions", 13, 9, False, 900 / 13),
        ("validation", 13, 13, True, 100),
    )
    assert ask(spectrum_queries.repeated_key_counts) == [
        ("id_new", 11, 1, 3),
        ("objid", 9, 1, 2),
    ]


def test_classifies_remeasured_redshifts_and_lists_follow_up_targets(ask):
    assert ask(gold.remeasured_redshifts) == [
        ("A", 3, 1.0, 1.01, "confirmed"),
        ("B", 4, 1.0, 1.5, "conflicting"),
        ("C", 5, 1.0, 0.0, "spoiled"),
    ]
    assert ask(gold.follow_up_targets) == [
        ("C", 50.0, 2.0, 5.0, 0),
        ("a", 60.0, 2.0, 5.0, 3),
    ]


def test_coverage_by_sky_cell_and_photometric_accuracy(ask):
    cells = ask(gold.sky_coverage_map)
    assert cells == [
        (160, 32, 1, 0, 1, 1),
        (320, 32, 1, 0, 1, 1),
        (480, 32, 2, 2, 2, 0),
        (640, 31, 1, 1, 1, 0),
        (640, 32, 1, 1, 1, 0),
        (800, 32, 1, 1, 0, 0),
        (960, 32, 1, 0, 0, 0),
        (5759, 32, 1, 0, 1, 0),
    ]
    assert sum(cell[2] for cell in cells) == len(
        ask(observation_queries.source_positions)
    )
    assert ask(gold.photometric_redshift_accuracy) == approx_rows(
        (1, 1, 0, 0, 0), (4, 2, -0.05, 1.4826 * 0.15, 1), (6, 1, -0.625, 0, 1)
    )


def test_tracks_added_and_withdrawn_redshifts_across_releases(ask):
    assert ask(gold.newly_added_by_release) == [
        (1, "v4.9", "2", 4.0),
        (1, "v4.9", "a", 7.0),
        (2, "v4.10", "10", 2.5),
        (3, "current", "2", 4.0),
    ]
    flagged = ask(gold.gold_next_run, "id_new", "is_newly_added_specz")
    assert {source_id for source_id, is_new in flagged if is_new} == {"2"}
    assert ask(gold.withdrawn_redshifts) == [
        ("a", 6, 7.0, "v4.10", "new.fits", "moved_away")
    ]
    assert ask(gold.source_redshift_history) == [
        (source_id, first, last, z, "new.fits", last == 3)
        for source_id, first, last, z in [
            *[("10", 2, 2, 2.5), ("10", 3, 3, 3.0), ("2", 1, 1, 4.0), ("2", 3, 3, 4.0)],
            *[("A", 3, 3, 1.01), ("B", 3, 3, 1.5), ("C", 3, 3, 0.0), ("D", 3, 3, 7.0)],
            ("a", 1, 2, 7.0),
        ]
    ]


def test_changes_between_the_last_two_releases(ask):
    added = {2: 4.0, 3: 1.01, 4: 1.5, 5: 0.0, 8: 7.0, 11: 1.0, None: 4.0}
    assert set(ask(spectrum_queries.release_diff)) == {
        (1, "changed", 2.5, 3.0, True, False, False),
        (6, "changed", 7.0, 7.0, False, True, False),
        (9, "removed", 1.0, None, None, None, None),
        *((objid, "added", None, z, None, None, None) for objid, z in added.items()),
    }
    change_feed = ask(gold.gold_change_feed)
    assert {row[0] for row in change_feed} == {"10", "2", "A", "B", "C", "D", "a"}
    assert [row for row in change_feed if row[:2] in (("10", 1), ("a", 1))] == [
        ("10", 1, 2.5, True, "new.fits", 2, 0),
        ("10", 1, 3.0, True, "new.fits", 0, 2),
        ("10", 1, 4.0, True, "new.fits", 0, 2),
        ("a", 1, -1.0, False, "old.fits", 0, 1),
        ("a", 1, 7.0, True, "new.fits", 1, 0),
    ]
    assert sum(after - before for *_, before, after in change_feed) == 16 - 13


def test_match_rates_per_mask_and_per_radius(ask):
    assert ask(matching.match_rate) == approx_rows(
        ("mask", "Mask-1", 1, 0, 0),
        ("mask", "mask-1", 7, 7, 100),
        ("mask", None, 1, 0, 0),
        ("total", None, 9, 7, 700 / 9),
    )
    n_matched = {100: 4, 200: 5, 300: 5, 400: 6, 500: 7}
    assert ask(matching.match_radius_sweep) == [
        (radius, 8, n_matched.get(radius, 8), int(radius > 750))
        for radius in range(100, 2001, 100)
    ]


def test_candidate_pairs_and_mutual_matches(ask):
    assert ask(matching.candidate_pairs) == approx_rows(
        (1, "10", 0.15, 1, 2),
        (2, "2", 0.45, 1, 1),
        (3, "A", 0.05, 2, 1),
        (3, "F", 0.25, 2, 1),
        (4, "B", 0.05, 1, 1),
        (5, "C", 0.05, 1, 1),
        (6, "a", 0.55, 1, 1),
        (8, "D", 0.05, 1, 1),
        (None, "10", 0.35, 1, 2),
    )
    assert ask(matching.nearest_spectrum_per_source) == approx_rows(
        ("10", 1, 0.15, True, True),
        ("2", 2, 0.45, True, True),
        *(
            (source_id, objid, 0.05, True, True)
            for source_id, objid in zip("ABCD", (3, 4, 5, 8))
        ),
        ("F", 3, 0.25, True, False),
        ("G", 4, 29.25, False, False),
        ("a", 6, 0.55, False, False),
    )


def test_crossmatches_to_prior_catalogue_and_peak_positions(ask):
    assert ask(matching.crossmatch_to_prior_catalogue) == approx_rows(
        (1, "10", 0.15, "10", False),
        (2, "2", 0.3, "2", False),
        (3, None, None, "A", True),
        (4, "B", 0.05, "B", False),
        (5, None, None, "C", True),
        (6, "Z", 0.05, None, True),
        (8, None, None, "D", True),
        (11, None, None, None, False),
        (None, "10", 0.35, "10", False),
    )
    assert ask(matching.peak_versus_prior_match) == [
        (1, "10", "10", 3, "same"),
        (2, "2", "2", 1, "same"),
        (3, "A", "F", 2, "different"),
        (4, "B", "B", 1, "same"),
        (5, "C", None, 0, "prior_only"),
        (6, None, "a", 1, "peak_only"),
        (8, "D", "D", 1, "same"),
        (11, None, None, 0, "neither"),
        (None, "10", "10", 3, "same"),
    ]


def test_prior_catalogue_reconciliation_and_peak_offset_audit(ask):
    statuses = ask(observation_queries.prior_catalogue_reconciliation)
    assert set(statuses) == {
        *[("10", 3, "consistent"), ("2", 1, "displaced"), ("A", 1, "unplaced")],
        *[("B", 1, "consistent"), ("B2", 0, "unobserved"), ("Z", 0, "unobserved")],
        *((source_id, 1, "unknown") for source_id in "CDEFGa"),
    }
    assert sum(row[1] for row in statuses) == len(OBSERVATIONS) - 1
    assert ask(observation_queries.misfiled_observations) == [
        *((source_id, 1, None, "none") for source_id in "CDEFG"),
        ("a", 1, "A", "spelling"),
        (None, 1, "10", "position"),
    ]
    offsets = ask(observation_queries.peak_offset_audit)
    assert offsets == approx_rows(("C", 1, 0.1, 1), ("F", 1, 0.1, 0.24))


def test_only_unambiguous_ids_are_repaired(spark, tmp_path):
    prior = [*PRIOR_SOURCES, ("x", 80.0, 2.0), ("X ", 81.0, 2.0), ("é", 82.0, 2.0)]
    rows = [
        make_observation("10", 10),
        make_observation(None, 10, 0.09),
        make_observation(None, 10, 0.11),
        make_observation(" a ", 10, 9),
    ]
    rows += [
        make_observation("X", 80),
        make_observation("É", 5),
        make_observation("lost", 40),
    ]
    run_query = make_query_runner(
        spark,
        tmp_path,
        observations=observations(
            spark, *(row | {"srcid": n} for n, row in enumerate(rows))
        ),
        spectra=spectra(spark, SPECTRA[0]),
        prior_sources=create_literal_df(spark, prior, PRIOR_SCHEMA),
    )
    filled = (2, -1.0, 3.0, 3.0, True)
    unmatched = (1, -1.0, None, -1.0, False)
    assert run_query(runs.repair_ids_to_gold) == [
        (0, "10", "10", "known", *filled),
        (1, None, "10", "position", *filled),
        (2, None, None, "unresolved", *unmatched),
        (3, " a ", "A", "spelling", *unmatched),
        (4, "X", "x", "position", *unmatched),
        (5, "É", "É", "unresolved", *unmatched),
        (6, "lost", "lost", "unresolved", *unmatched),
    ]


def test_object_is_rematched_to_closer_source_from_later_delivery(spark, tmp_path):
    rows = [
        make_observation("early", 10),
        make_observation("early", 10, delivered_at=None),
    ]
    rows.append(make_observation("late", 10, 0.2, delivered_at=NOW))
    tables = {
        "observations": observations(spark, *rows),
        "spectra": spectra(spark, SPECTRA[0]),
    }
    assert make_query_runner(spark, tmp_path, **tables)(
        runs.delivery_through_to_gold
    ) == [
        (1, "early", 1, 1, 3.0, True, True),
        (2, "early", 2, 2, None, False, False),
        (2, "late", 1, 1, 3.0, True, True),
        (3, "early", 2, 2, None, False, False),
        (3, "late", 1, 1, 3.0, True, False),
    ]


def test_pass_rates_fluxes_and_conflicts(spark, tmp_path):
    rows = [
        *[make_observation("A", 10)] * 9,
        make_observation("A", 10, 2, noise=0.0),
        make_observation("B", 10, projectid=None, flux_peak=-1.0, zsp_best_avail=INF),
        make_observation("B", 10, projectid=None, flux_peak=4.0, noise=0.5, sn="8"),
        make_observation("B", NAN, projectid=None, band=None, zsp_best_avail=-2.0),
        make_observation(None, 10, projectid=None, band=None),
    ]
    run_query = make_query_runner(
        spark, tmp_path, observations=observations(spark, *rows)
    )
    assert run_query(observation_queries.quality_by_programme_band) == approx_rows(
        ("programme", "P1", None, 10, 1, 9, 0.9, False),
        ("programme", None, None, 4, 1, 3, 0.75, True),
        ("programme_band", "P1", "B6", 10, 1, 9, 0.9, False),
        ("programme_band", None, "B6", 2, 1, 2, 1, False),
        ("programme_band", None, None, 2, 1, 1, 0.5, True),
        ("total", None, None, 14, 2, 12, 12 / 14, True),
    )
    assert run_query(observation_queries.source_band_photometry) == approx_rows(
        ("A", "B6", 9, 1, 1, 5, 1 / 3),
        ("B", "B6", 2, 0, 0.5, (-1 + 4 * 4) / 5, 5**-0.5),
    )
    assert run_query(observation_queries.source_attribute_conflicts) == approx_rows(
        ("A", 10, 2, 1, 2), ("B", 3, 1, 2, None)
    )


def test_ranks_spectra_and_detects_redshift_conflicts(spark, tmp_path):
    ranked_rows = [
        {"effexptm": 2000.0, "zgrade": -1.0},
        {"file": "B", "zgrade": 1.0},
        *[{"file": "a", "zgrade": 1.03}] * 2,
        {"file": None, "zgrade": None},
        {"effexptm": NAN, "zgrade": 1.0},
    ]
    other_rows = [
        {"objid": 2, "zgrade": 1.0},
        {"objid": 2, "zgrade": 1.01},
        {"objid": 2, "grade": "4"},
    ]
    other_rows += [
        {"objid": None, "zgrade": 1.0},
        {"objid": None, "zgrade": 5.0, "grade": " 3.9"},
    ]
    run_query = make_query_runner(
        spark, tmp_path, spectra=spectra(spark, *reversed(ranked_rows + other_rows))
    )
    columns = ("objid", "row_rank_within_objid", "zgrade", "n_rows_per_objid")
    assert run_query(spectrum_queries.ranked_spectra, *columns) == [
        *((1, rank, row["zgrade"], 6) for rank, row in enumerate(ranked_rows, 1)),
        *[(2, 1, 1.0, 2), (2, 2, 1.01, 2), (None, 1, 1.0, 2), (None, 2, 5.0, 2)],
    ]
    assert run_query(spectrum_queries.curate_spectra, "objid", "zgrade") == [
        (1, -1),
        (2, 1),
        (None, 1),
    ]
    assert run_query(spectrum_queries.spectrum_redshift_conflicts) == [
        (1, 4, 1.0, 1.03, -1.0)
    ]


def test_release_cast_audit_and_schema_drift(spark, tmp_path):
    old, new = "f_v4.9.csv.gz", "f_v4.10.csv.gz"
    files = [
        (old, NOW, "objid,ra,valid"),
        (new, NOW, "ra,objid,extra"),
        ("notes.txt", NOW, None),
    ]
    lines = [
        (old, "1,1.5,TRUE"),
        (old, "+2,2,false"),
        (new, '"1,5",3'),
        (new, " "),
        (new, ",4,"),
    ]
    run_query = make_query_runner(
        spark,
        tmp_path,
        release_files=create_literal_df(
            spark, files, "file_name string, published_at timestamp, header_line string"
        ),
        release_lines=create_literal_df(
            spark, lines, "file_name string, line_text string"
        ),
    )
    audit = run_query(releases.release_cast_audit)
    assert len(audit) == 14 and all(sum(row[4:]) == row[3] == 2 for row in audit)
    assert {row[1]: row[2:] for row in audit if row[0] == new} == {
        "objid": (True, 2, 0, 0, 2),
        "ra": (True, 2, 1, 1, 0),
        **dict.fromkeys(
            ["dec", "valid", "grade", "zgrade", "effexptm"], (False, 2, 2, 0, 0)
        ),
    }
    assert [row[1:] for row in run_query(releases.release_schema_drift)] == [
        ("v4.10", "extra", "string", None, "added"),
        ("v4.10", "objid", "bigint", "bigint", "same"),
        ("v4.10", "ra", "string", "double", "retyped"),
        ("v4.10", "valid", None, "boolean", "removed"),
        ("v4.9", "objid", "bigint", None, "first"),
        ("v4.9", "ra", "double", None, "first"),
        ("v4.9", "valid", "boolean", None, "first"),
    ]


def make_run_log_query_runner(spark, folder, *entries: tuple):
    rows = [
        (name, n, NEW_YEAR + timedelta(days), inputs)
        for name, n, days, inputs in entries
    ]
    return make_query_runner(
        spark, folder, run_log=create_literal_df(spark, rows, RUN_LOG_SCHEMA)
    )


def test_orders_snapshots_by_id_and_detects_stale_tables_by_timestamp(spark, tmp_path):
    run_query = make_run_log_query_runner(
        spark,
        tmp_path,
        *[
            ("raw", 1, -5, None),
            ("raw", 4, 0, []),
            ("raw", 4, 9, []),
            ("raw", 7, 3, []),
        ],
        *[("Raw", 2, 1, ["raw", "raw", "outside", None])] * 2,
        ("level", 0, 3, ["raw"]),
    )
    assert run_query(snapshots.latest_snapshots) == [
        ("Raw", 1, 2, None, None),
        ("level", 1, 0, None, None),
        ("raw", 3, 7, 4, 4),
    ]
    stale = run_query(
        snapshots.stale_tables, "table_name", "n_newer_inputs", "newest_input"
    )
    assert stale == [("Raw", 1, "raw")]


def test_rebuild_plan_orders_by_longest_path_and_collapses_cycles(
    spark, tmp_path, either_size
):
    run_query = make_run_log_query_runner(
        spark,
        tmp_path,
        ("raw", 0, 5, None),
        *[
            ("x", 0, 1, ["y"]),
            ("y", 0, 2, ["x"]),
            ("y", 0, 2, ["raw", None, "outside"]),
        ],
        *((f"t{n}", 0, 9, ["x", f"t{n - 1}", "calm"]) for n in range(1, 7)),
        *[
            ("calm", 0, 0, ["raw"]),
            ("calm", 1, 1, ["loop"]),
            ("loop", 0, 2, ["calm", "loop"]),
        ],
    )
    assert run_query(snapshots.rebuild_plan) == [
        *((f"t{n}", f"t{n}", False, n + 1) for n in range(1, 7)),
        ("x", "x", False, 1),
        ("y", "x", True, 1),
    ]
