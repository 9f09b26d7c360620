"""Tests for reports, SQL and dry runs on a warehouse holding two runs of synthetic data."""

from __future__ import annotations

import pytest

from skyledger.cli import main
from skyledger.functions import checks, redshifts
from skyledger.operators.frames import create_literal_df
from skyledger.operators.schema import MissingColumnsError, ColumnMapping
from skyledger.plans import tables
from skyledger.plans.catalogue_run import refresh_silver
from skyledger.plans.config import Rules
from skyledger.plans.gold import GoldStage
from skyledger.plans.saved_reports import SavedRun, reconcile_layers, run_counts
from skyledger.plans.silver import SilverStage
from skyledger.sources.csv_files import write_csv
from skyledger.sources.named_tables import NamedWarehouse
from tests.large_tables import large_table_paths
from tests.rows import (
    ARCSEC,
    observations,
    make_release_line,
    spectra,
    collect_tuples,
    write_release,
)

# Source "n" lies at right ascension n, where object n fills its redshift gap in the second run.
SOURCES = [{"id_new": str(n), "ra_parent": float(n)} for n in range(1, 11)]
OBJECTS = [{"objid": n, "ra": float(n)} for n in range(1, 9)]


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory) -> NamedWarehouse:
    warehouse = NamedWarehouse(spark, str(tmp_path_factory.mktemp("saved")))
    rows = [*SOURCES, *[SOURCES[0]] * 49, {"id_new": None, "noise": 0.0}]
    warehouse.replace(tables.RAW_OBSERVATIONS, observations(spark, *rows))
    competing = {"objid": None, "ra": 1.0, "zgrade": -1.0}
    for release in (
        OBJECTS[:1],
        [*OBJECTS, competing, competing, competing | {"grade": "1"}],
    ):
        warehouse.replace(tables.RAW_SPECTRA, spectra(spark, *release))
        refresh_silver(warehouse, "spectra")
        with large_table_paths(spark):
            GoldStage(warehouse).refresh()
    return warehouse


def test_each_run_is_counted_from_its_own_snapshots(saved):
    assert collect_tuples(run_counts(saved)) == [
        (1, 60, 59, 1, 0, 10, 1, 1, 60, None, 0, 1, 1),
        (2, 60, 59, 1, 1, 10, 9, 9, 110, 50, 0, 8, 7),
    ]
    assert collect_tuples(
        SavedRun(saved).retention(), "stage", "n_before", "n_after"
    ) == [
        ("enrichment", 60, 110),
        ("grade_filter", 11, 10),
        ("match", 9, 9),
        ("primary_choice", 10, 9),
        ("unique_positions", 60, 10),
        ("validation", 60, 60),
    ]
    source_counts = [
        (row.id_new, row.n_rows) for row in SavedRun(saved, 0).sources().head(4)
    ]
    assert source_counts == [(None, 1), ("1", 50), ("10", 1), ("2", 1)]


def test_reconciles_layers_using_named_tables(saved):
    by_source = {row[0]: row[1:] for row in collect_tuples(reconcile_layers(saved))}
    assert by_source["1"] == (50, 50, 100, 2, 4, 0)
    assert by_source["2"] == (1, 1, 1, 1, 1, 1)
    assert by_source[None] == by_source["9"] == (1, 1, 1, 0, 0, 0)


def test_dry_run_reports_every_change_reason_without_writing(spark, saved):
    changes = {
        2: {"grade": "2"},
        3: {"dec": 3.0},
        4: {"ra": 9.0},
        5: {"zgrade": 0.0},
        6: {"dec": 2 + 0.3 * ARCSEC},
        7: {"zgrade": 2.5},
        8: {"file": "same redshift"},
    }
    release_rows = [OBJECTS[n - 1] | change for n, change in changes.items()]
    release_rows += [
        {"objid": None, "ra": 6.0, "zgrade": 4.0},
        {"objid": 10, "ra": 10.0},
    ]
    n_writes = saved.run_log().count()
    assert collect_tuples(
        SavedRun(saved).try_release(spectra(spark, *release_rows))
    ) == [
        ("1", "lost", "absent", 1, 2.0, None, None),
        ("10", "gained", "absent", None, None, 10, 2.0),
        ("2", "lost", "insecure", 2, 2.0, None, None),
        ("3", "lost", "unmatched", 3, 2.0, None, None),
        ("4", "lost", "other_source", 4, 2.0, None, None),
        ("5", "lost", "no_redshift", 5, 2.0, None, None),
        ("6", "revised", "outranked", 6, 2.0, None, 4.0),
        ("7", "revised", "remeasured", 7, 2.0, 7, 2.5),
        ("9", "gained", "other_source", None, None, 4, 2.0),
    ]
    assert saved.run_log().count() == n_writes


def test_cli_reads_existing_warehouse(saved, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        assert main([*args, "--warehouse", saved.root]) == 0
        return capsys.readouterr().out.replace(" ", "")

    assert "|11|0|1|1|" in run_cli("report", "coverage", "--snapshot", "0")
    assert "|1|100|50|2|" in run_cli("report", "sources")
    assert "|110|" in run_cli("sql", "SELECT count(*) FROM gold.observations")
    history = run_cli("history", tables.GOLD)
    assert history.count(tables.GOLD) == 2 and "silver" not in history
    release = write_release(
        tmp_path, "next_v9.0", [make_release_line(n, ra=n) for n in range(2, 9)]
    )
    assert run_cli("dry-run", str(release)).count("|lost|absent|") == 1
    assert main(["history", "gold.mistyped", "--warehouse", saved.root]) == 1


def test_silver_stage_reports_duplicate_key_and_position_counts(spark, warehouse):
    silver = SilverStage(warehouse)
    assert (
        silver.save_spectra(spectra(spark, {}, {}, {"objid": 2})).n_repeated_objects
        == 1
    )
    df = observations(
        spark, {}, *[{"id_new": None}] * 2, {"id_new": "B", "ra_parent": None}
    )
    report = silver.save_matches(warehouse.read(tables.SPECTRA), df)
    assert (report.n_repeated_sources, report.n_positions, report.n_matched) == (
        1,
        1,
        2,
    )


def test_custom_column_names_are_preserved_from_delivery_to_gold(
    spark, warehouse, tmp_path
):
    headers = {
        "id_new": "Source ID",
        "ra_parent": "RA.prior",
        "noise": "rms (µJy)",
        "sn": "S/N",
    }
    # The export also has an unrelated column whose name collides with a standard column.
    raw_df = observations(spark, {}).withColumnsRenamed({**headers, "remarks": "noise"})
    warehouse.replace(tables.RAW_OBSERVATIONS, raw_df)
    warehouse.replace(tables.RAW_SPECTRA, spectra(spark, {}))
    with pytest.raises(MissingColumnsError, match="flux peak"):
        refresh_silver(
            warehouse, "spectra", Rules(names=ColumnMapping({"flux_peak": "flux peak"}))
        )

    refresh_silver(warehouse, "spectra", Rules(names=ColumnMapping(headers)))
    write_csv(raw_df, str(tmp_path / "later"))
    options = ["--warehouse", warehouse.root]
    options += [arg for pair in headers.items() for arg in ("--own-name", *pair)]
    delivery_args = ["--observations", str(tmp_path / "later"), "--infer-types"]
    assert (
        main(["deliver", "july", *delivery_args, *options])
        == main(["gold", *options])
        == 0
    )

    assert warehouse.snapshot(tables.OBSERVATIONS).n_writes == 2
    for row in warehouse.read(tables.GOLD).collect():
        assert [row[header] for header in headers.values()] == ["A", 150.0, 1.0, 5.0]
        assert (row.noise, row.n_observations, row.has_filled_gap) == ("none", 2, True)


def test_individual_rules_accept_arbitrary_column_names(spark):
    df = create_literal_df(
        spark, [(6.0, -2.0, 3.0)], "`a b` double, `c.d` double, `e``f` double"
    )
    result_df = df.select(
        checks.valid_coords("a b", "c.d"),
        checks.positive("c.d"),
        checks.ratio_consistent("a b", "e`f", "e`f", tolerance=1.5),
        checks.offset_within_beam("e`f", "a b"),
        redshifts.prefer_new("c.d", "a b"),
        redshifts.filled_gap("a b", "c.d"),
    )
    assert tuple(result_df.first()) == (True, False, True, True, -2.0, True)
