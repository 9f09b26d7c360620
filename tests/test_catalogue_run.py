"""End-to-end tests of the catalogue job, from synthetic input files to the gold table."""

from __future__ import annotations

import pytest

from skyledger.cli import main
from skyledger.operators.quality import QualityGateError
from skyledger.operators.schema import MissingColumnsError
from skyledger.plans import tables
from skyledger.plans.catalogue_run import run_catalogue
from skyledger.plans.config import ObservationExport, ReleaseFolder
from skyledger.plans.silver import SilverStage
from skyledger.sources.csv_files import write_csv
from tests.faults import Crash, crash_before_logging
from tests.rows import (
    observations,
    make_release_line,
    spectra,
    collect_tuples,
    write_release,
)


@pytest.fixture
def export(spark, tmp_path) -> ObservationExport:
    df = observations(
        spark, *[{}] * 9, {"id_new": "B", "ra_parent": 151.0, "noise": 0.0}
    )
    write_csv(df.coalesce(2), str(tmp_path / "export"))
    return ObservationExport(str(tmp_path / "export"))


def get_new_sources(warehouse):
    return collect_tuples(
        warehouse.read(tables.GOLD)
        .filter("is_newly_added_specz")
        .select("id_new")
        .distinct()
    )


def test_resume_after_crash_preserves_newly_added_flags(warehouse, export, tmp_path):
    landing_dir = tmp_path / "landing"
    run_args = (warehouse, export, ReleaseFolder(str(landing_dir)), "lines")
    write_release(landing_dir, "lines_v4.5", [make_release_line(1)])
    assert run_catalogue(*run_args, run_id="monday").n_newly_added == 1

    write_release(
        landing_dir,
        "lines_v4.6",
        [make_release_line(1), make_release_line(2, ra=151.0)],
    )
    for table in (tables.WATERMARK, tables.MATCHES, tables.GOLD):
        with crash_before_logging(warehouse, table), pytest.raises(Crash):
            run_catalogue(*run_args, run_id="tuesday")
        assert get_new_sources(warehouse) == [("A",)]
    for _ in range(2):
        run_catalogue(*run_args, run_id="tuesday")
        assert get_new_sources(warehouse) == [("B",)]

    write_counts_df = (
        warehouse.run_log().filter("run_id = 'tuesday'").groupBy("table_name").count()
    )
    assert [count for _, count in collect_tuples(write_counts_df)] == [1] * 7
    assert (
        collect_tuples(warehouse.read(tables.GOLD), "updated_version")
        == [("v4.6",)] * 10
    )


def test_cli_runs_job_and_failed_quality_gate_leaves_gold_unchanged(
    warehouse, export, tmp_path, caplog, capsys
):
    landing_dir = write_release(
        tmp_path / "landing", "lines_v4.5", [make_release_line(1), make_release_line(2)]
    ).parent
    common_args = ["--warehouse", warehouse.root]
    run_args = [
        "run",
        *common_args,
        "--observations",
        export.path,
        "--releases",
        str(landing_dir),
        "--feed",
        "lines",
    ]
    assert main([*run_args, "--one-match-per-source"]) == 0
    assert main([*run_args, "--gate-pct", "95"]) == 1
    assert "90.00% of 10 rows pass, and 95.0% must pass" in caplog.text
    assert main(["gold", *common_args]) == 1 and "run silver first" in caplog.text

    output_tables = (tables.OBSERVATIONS, tables.SPECTRA, tables.MATCHES, tables.GOLD)
    assert [len(warehouse.snapshot_ids(table)) for table in output_tables] == [
        2,
        1,
        1,
        1,
    ]
    assert warehouse.read(tables.GOLD).count() == 10
    assert (
        main(
            [
                "show",
                *common_args,
                tables.GOLD,
                "--where",
                "has_filled_gap",
                "--order-by",
                "id_new",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("s1.fits") == 9


def test_empty_export_fails_quality_gate(spark, warehouse):
    with pytest.raises(QualityGateError, match="there are no rows"):
        SilverStage(warehouse).refresh(observations(spark), spectra(spark, {}))
    assert warehouse.exists(tables.OBSERVATIONS) and not warehouse.exists(
        tables.SPECTRA
    )
    assert collect_tuples(SilverStage(warehouse).status(observations(spark))) == [
        (0, 0, True, 0, False, *[None] * 4)
    ]


def test_missing_column_fails_stage_before_any_write(spark, warehouse):
    with pytest.raises(MissingColumnsError, match="noise"):
        SilverStage(warehouse).save_observations(observations(spark, {}).drop("noise"))
    with pytest.raises(MissingColumnsError, match="effexptm"):
        SilverStage(warehouse).save_spectra(spectra(spark, {}).drop("effexptm"))
    assert warehouse.run_log().isEmpty()
