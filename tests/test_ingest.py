from __future__ import annotations

import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from skyledger.catalogue import releases
from skyledger.operators.frames import create_literal_df
from skyledger.plans import tables
from skyledger.plans.backfill import backfill_releases, read_release_history
from skyledger.plans.bronze import land_observations
from skyledger.plans.config import ObservationExport, ReleaseFolder
from skyledger.plans.ingest import (
    IngestError,
    Load,
    catch_up,
    ingest_releases,
    read_feeds,
    read_watermark,
)
from skyledger.sources import csv_files, release_files
from skyledger.sources.csv_files import read_csv, write_csv
from tests.rows import (
    INF,
    NAN,
    NOW,
    RELEASE_HEADER,
    observations,
    make_release_line,
    collect_tuples,
    write_release,
)

LATER = NOW + timedelta(days=1)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def test_csv_round_trip_preserves_observations(spark, warehouse, landing):
    # Synthetic strings that cover CSV quoting and escaping edge cases.
    texts = [
        " padded ",
        'a,"b"',
        '"',
        "back\\",
        '\\"',
        "#1",
        "two\nlines",
        "cr\r\nlf",
        "\t",
        "é🔭",
        "null",
        None,
    ]
    rows = [{"id_new": text, "remarks": text} for text in texts] + [
        {},
        {},
        {"remarks": "long," * 9000},
    ]
    rows += [
        {"noise": number, "srcid": 2**63 - 1}
        for number in (NAN, INF, -INF, 5e-324, None)
    ]
    rows += [
        {
            "observed_at": datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
            "sn": " 007 ",
        }
    ]
    source_df = observations(spark, *rows)
    write_csv(source_df.repartition(3), str(landing))
    for _ in range(2):
        assert land_observations(
            warehouse, ObservationExport(str(landing), source_df.schema)
        ) == len(rows)
    landed_df = warehouse.read(tables.RAW_OBSERVATIONS)
    assert (
        landed_df.dtypes == source_df.dtypes
        and source_df.exceptAll(landed_df).collect() == []
    )


def test_csv_round_trip_preserves_random_text(spark, landing):
    # Synthetic strings that cover CSV quoting and escaping edge cases.
    rng, alphabet = random.Random(1), 'a ,""\\#\t\r\n\0\ufeff'
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in "abc"]
        for _ in range(20_000)
    ]
    source_df = create_literal_df(spark, rows, "a string, b string, c string")
    write_csv(source_df, str(landing))
    assert collect_tuples(
        read_csv(spark, str(landing), source_df.schema)
    ) == collect_tuples(source_df)


def test_types_are_inferred_or_declared_by_column_name(spark, warehouse, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(b'name,RA_best,n\r\nA,1.5,007\r\n"",junk\r\nC,2,3,surplus\r\n')
    assert read_csv(spark, str(path)).dtypes == [
        ("name", "string"),
        ("RA_best", "string"),
        ("n", "int"),
    ]
    land_observations(
        warehouse,
        ObservationExport(str(path), "ra_best double", {"RA_best": "ra_peak"}),
    )
    assert collect_tuples(
        warehouse.read(tables.RAW_OBSERVATIONS), "name", "ra_peak", "n"
    ) == [
        ("A", 1.5, "007"),
        ("C", 2.0, "3"),
        (None, None, None),
    ]


def test_embedded_newlines_are_preserved_for_any_line_ending(warehouse, landing):
    landing.mkdir()
    for name, line_sep in (("crlf", "\r\n"), ("lf", "\n"), ("cr [1] %", "\r")):
        lines = ["n,text", '007,"x\r\ny\nz\r"', "2,plain", ""]
        (landing / f"{name}.csv.gz").write_bytes(
            gzip.compress(line_sep.join(lines).encode())
        )
    (landing / "empty.csv").touch()
    for path, n_files in ((landing / "crlf.csv.gz", 1), (landing, 3)):
        land_observations(warehouse, ObservationExport(str(path)))
        expected = [("007", "x\r\ny\nz\r")] * n_files + [("2", "plain")] * n_files
        assert collect_tuples(warehouse.read(tables.RAW_OBSERVATIONS)) == expected


def test_large_unsplittable_file_is_repartitioned_with_warning(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(csv_files, "BYTES_PER_TASK", 100)
    path = tmp_path / "export.csv"
    path.write_text("n\n" + "123\n" * 100)
    df = read_csv(spark, str(path), infer_types=False)
    assert (df.count(), df.rdd.getNumPartitions()) == (100, 5)
    assert "deliver it in parts" in caplog.text


def test_version_discovery_stops_at_gaps_and_lookahead_limits(spark):
    cases = [
        ([], "v4.4"),
        (["4.5", "4.6"], "v4.6"),
        (["4.5", "4.7"], "v4.5"),
        (["4.6"], "v4.4"),
        (["4.5", "5.0"], "v4.5"),
        (["5.0", "5.1", "6.0"], "v5.1"),
        (["5.1"], "v4.4"),
        (["7.0"], "v7.0"),
        (["8.0"], "v4.4"),
        ([f"4.{minor}" for minor in range(5, 21)], "v4.14"),
        ([f"5.{minor}" for minor in range(21)], "v5.9"),
    ]
    file_names = [
        (f"feed{n}_v{version}.csv.gz",)
        for n, (versions, _) in enumerate(cases)
        for version in versions
    ]
    available_df = releases.find_available_releases(
        create_literal_df(spark, file_names, "file_name string")
    )
    watermark_rows = [(f"feed{n}", "4.4", NOW, NOW) for n in range(len(cases))]
    watermark_df = releases.seed_watermark(
        create_literal_df(spark, watermark_rows, releases.WATERMARK_SCHEMA),
        available_df,
    )
    assert collect_tuples(
        releases.build_load_plan(available_df, watermark_df),
        "source_name",
        "latest_version",
        "is_pending",
    ) == sorted(
        (f"feed{n}", latest, latest != "v4.4") for n, (_, latest) in enumerate(cases)
    )


@pytest.mark.parametrize(
    "bytes_per_task", [release_files.GZIP_BYTES_PER_TASK, 20], ids=["small", "spread"]
)
def test_release_schema_is_derived_from_header(
    spark, landing, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(release_files, "GZIP_BYTES_PER_TASK", bytes_per_task)
    # Synthetic, deliberately malformed lines.
    lines = ['1, 2 ,"3,""x""",4,surplus', "", "  ", '5,""', '"open', "RA,ra,ra,"]
    df = release_files.read_release(
        spark, str(write_release(landing, "f [1]_v1.0", lines, "RA,ra,ra,"))
    )
    assert df.columns == ["RA#0", "ra", "ra#2", "#3"]
    assert collect_tuples(df) == [
        ('"open', None, None, None),
        ("1", " 2 ", '3,"x"', "4"),
        ("5", None, None, None),
        ("RA", "ra", "ra", None),
    ]


def test_release_can_be_a_directory_of_part_files(warehouse, landing):
    write_release(landing, "single_v4.5", [make_release_line(9)])
    for part in range(3):
        write_release(
            landing / "parted_v4.5.csv.gz", f"part-{part}", [make_release_line(part)]
        )
    ingest_releases(warehouse, ReleaseFolder(str(landing)), NOW)
    assert collect_tuples(warehouse.read(tables.feed_table("parted")), "objid") == [
        ("0",),
        ("1",),
        ("2",),
    ]
    backfill_releases(warehouse, str(landing))
    history = collect_tuples(read_release_history(warehouse), "source_name", "objid")
    assert history == [("parted", 0), ("parted", 1), ("parted", 2), ("single", 9)]

    write_release(landing / "parted_v4.5.csv.gz", "part-3", [], "another,header")
    with pytest.raises(PySparkException, match="different headers"):
        backfill_releases(warehouse, str(landing))


def test_missing_landing_directory_raises(warehouse, landing):
    with pytest.raises(FileNotFoundError):
        ingest_releases(warehouse, ReleaseFolder(str(landing)), NOW)


def test_unchanged_feed_is_checked_but_not_read(warehouse, landing):
    folder = ReleaseFolder(str(landing))
    path = write_release(landing, "a_v4.5", [make_release_line(1)] * 2)
    assert ingest_releases(warehouse, folder, NOW) == [Load("a", "v4.4", "v4.5", 2)]
    path.write_bytes(b"reading this would fail")
    assert ingest_releases(warehouse, folder, LATER) == []
    assert collect_tuples(read_watermark(warehouse)) == [("a", "v4.5", LATER, NOW)]


def test_new_release_overwrites_rows_and_schema_of_its_feed_only(warehouse, landing):
    folder = ReleaseFolder(str(landing))
    for feed in "ab":
        write_release(landing, f"{feed}_v4.4", [make_release_line(1)])
    ingest_releases(warehouse, folder, NOW)
    for feed in "ab":
        write_release(landing, f"{feed}_v4.5", ["bright"], "note")
    ingest_releases(warehouse, folder, LATER, feeds=["a"])
    assert collect_tuples(read_watermark(warehouse)) == [
        ("a", "v4.5", LATER, LATER),
        ("b", "v4.4", NOW, NOW),
    ]
    assert collect_tuples(
        read_feeds(warehouse, "ab", ["catalogue_version", "objid", "note"])
    ) == [
        ("a", "v4.5", None, "bright"),
        ("b", "v4.4", "1", None),
    ]


def test_failed_load_does_not_advance_watermark_and_retry_resumes_plan(
    warehouse, landing
):
    folder = ReleaseFolder(str(landing))
    for name in ("good_v4.5", "good_v5.0"):
        write_release(landing, name, [make_release_line(1)])
    corrupt_path = write_release(
        landing, "bad_v4.5", [make_release_line(n) for n in range(50_000)]
    )
    original_bytes = corrupt_path.read_bytes()
    corrupt_path.write_bytes(original_bytes[: len(original_bytes) // 2])

    with pytest.raises(IngestError, match="bad"):
        ingest_releases(warehouse, folder, NOW, run_id="nightly")
    assert collect_tuples(read_watermark(warehouse)) == [
        ("bad", "v4.4", NOW, None),
        ("good", "v4.5", NOW, NOW),
    ]
    assert not warehouse.exists(tables.feed_table("bad"))

    corrupt_path.write_bytes(original_bytes)
    assert ingest_releases(warehouse, folder, LATER, run_id="nightly") == [
        Load("bad", "v4.4", "v4.5", 50_000)
    ]
    assert collect_tuples(read_watermark(warehouse)) == [
        ("bad", "v4.5", LATER, LATER),
        ("good", "v4.5", LATER, NOW),
    ]


def test_catch_up_runs_until_no_releases_are_pending(warehouse, landing):
    for version in ("1.1", "2.0", "2.1", "3.0"):
        write_release(landing, f"a_v{version}", [])
    assert catch_up(
        warehouse, ReleaseFolder(str(landing), seed_version="v1.0"), NOW
    ) == [
        [Load("a", "v1.0", "v1.1", 0)],
        [Load("a", "v1.1", "v2.1", 0)],
        [Load("a", "v2.1", "v3.0", 0)],
    ]


def test_backfill_rejects_files_missing_columns_and_overwrites_only_reloaded_releases(
    warehouse, landing
):
    for minor in (1, 2, 3):
        write_release(landing, f"a_v1.{minor}", [make_release_line(minor)])
    write_release(
        landing,
        "b_v1.0",
        [make_release_line(9)],
        RELEASE_HEADER.replace("zgrade", "ZGRADE"),
    )
    assert collect_tuples(backfill_releases(warehouse, str(landing))) == [
        ("b_v1.0.csv.gz", ["zgrade"])
    ]

    write_release(landing, "a_v1.2", [make_release_line(20)] * 2)
    write_release(landing, "a_v1.3", [])
    backfill_releases(warehouse, str(landing), "a_v1.[23].*")
    backfill_releases(warehouse, str(landing), "nothing*")
    history_df = read_release_history(warehouse)
    assert collect_tuples(history_df, "catalogue_version", "objid") == [
        ("v1.1", 1),
        ("v1.2", 20),
        ("v1.2", 20),
    ]
