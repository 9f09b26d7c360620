"""Test that releases parse consistently across file layouts and loaders. All data is synthetic."""

from __future__ import annotations

import random
import re

import pytest

from skyledger.operators import csv_records
from skyledger.operators.frames import create_literal_df
from skyledger.plans import tables
from skyledger.plans.backfill import backfill_releases, read_release_history
from skyledger.plans.config import ReleaseFolder
from skyledger.plans.ingest import IngestError, ingest_releases
from skyledger.plans.quarantine import (
    load_with_quarantine,
    read_loaded,
    read_quarantined,
)
from skyledger.streaming.releases import land_releases
from skyledger.streaming.runner import StreamSink
from tests.rows import (
    NOW,
    RELEASE_HEADER,
    make_release_line,
    collect_tuples,
    write_release,
)

CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",\n]*+)'


@pytest.mark.parametrize("multiline", [False, True])
def test_single_and_multipart_releases_load_same_rows_in_every_job(
    warehouse, tmp_path, multiline
):
    landing = tmp_path / "landing"
    header = f"{RELEASE_HEADER},ra,catalogue_version\r"
    first_part = ["", '1,1.5,,"a,b",,,,,,99,own\r', " \t"]
    second_part = ['2,2.5,,"two\r', '3"', "\r"]
    for feed in ("file", "_file", ".file"):
        write_release(landing, f"{feed}_v4.5", first_part + second_part, header)
    for feed in ("parts", "_parts"):
        for n, lines in enumerate([first_part, [], second_part]):
            write_release(landing / f"{feed}_v4.5.csv.gz", f"part-{n}", lines, header)
    feeds = [".file", "_file", "_parts", "file", "parts"]
    quoted_rows = (
        [("2.5", "two\r\n3")] if multiline else [("2.5", '"two'), (None, None)]
    )
    expected_feed_rows = [("1.5", "a,b"), *quoted_rows]

    ingest_releases(warehouse, ReleaseFolder(str(landing), multiline=multiline), NOW)
    for feed in feeds:
        loaded_df = warehouse.read(tables.feed_table(feed))
        assert collect_tuples(loaded_df, "ra", "file") == expected_feed_rows
        colliding_column_values = collect_tuples(
            loaded_df, "ra#9", "catalogue_version#10", "catalogue_version"
        )
        assert colliding_column_values[0] == ("99", "own", "v4.5")

    expected = [(feed, *row) for feed in feeds for row in expected_feed_rows]
    backfill_releases(warehouse, str(landing), multiline=multiline)
    history_df = read_release_history(warehouse).selectExpr(
        "source_name", "string(ra)", "file"
    )
    assert collect_tuples(history_df) == expected

    sink = StreamSink(warehouse, tables.LANDED_RELEASES)
    for _ in range(2):
        land_releases(str(landing), sink, 2, multiline=multiline).awaitTermination()
    assert (
        collect_tuples(sink.read(), "source_name", "cells.ra", "cells.file") == expected
    )


def test_mismatched_part_file_headers_fail_feed_ingestion(warehouse, tmp_path):
    write_release(tmp_path / "a_v4.5.csv.gz", "part-0", [make_release_line(1)])
    write_release(tmp_path / "a_v4.5.csv.gz", "part-1", [], "another,header")
    with pytest.raises(IngestError) as exc_info:
        ingest_releases(warehouse, ReleaseFolder(str(tmp_path)), NOW)
    assert "different headers" in str(exc_info.value.failures["a"])


def parse_records_sequentially(lines: list[str], width: int) -> list[tuple]:
    records, start = [], 0
    while start < len(lines):
        ends = range(start + 1, len(lines) + 1)
        spans = ("\n".join(lines[start:end]).removesuffix("\r") for end in ends)
        text = next(
            (
                span
                for span in spans
                if re.fullmatch(f"{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*", span)
            ),
            None,
        )
        if text is None:
            records.append((start + 1, "broken", None, lines[start].removesuffix("\r")))
        elif text.strip():
            n_cells = len(re.findall(f",{CSV_FIELD_PATTERN}", f",{text}"))
            status = (
                "loaded" if n_cells == width else "short" if n_cells < width else "long"
            )
            records.append(
                (start + 1, status, n_cells, None if status == "loaded" else text)
            )
        start += 1 + (text or "").count("\n")
    return records


def test_quarantine_matches_sequential_parser(warehouse, tmp_path):
    rng = random.Random(5)
    landing = tmp_path / "landing"
    tokens = ['"', '"', ',"', '",', '""', ",", "a", " ", "\r"]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(600)]
    write_release(landing, "a_v1.0", lines, "x,y")
    write_release(landing, "b_v1.0", ['1"', "2"], '"x')
    counts_df = load_with_quarantine(warehouse, str(landing))

    expected = parse_records_sequentially(lines, 2)
    records_df = read_quarantined(warehouse).unionByName(read_loaded(warehouse), True)
    assert collect_tuples(
        records_df, "file_name", "line_no", "status", "n_cells", "raw_text"
    ) == [
        *(("a_v1.0.csv.gz", *record) for record in expected),
        ("b_v1.0.csv.gz", 1, "broken", None, '1"'),
        ("b_v1.0.csv.gz", 2, "long", 1, "2"),
    ]
    n_loaded = sum(record[1] == "loaded" for record in expected)
    assert collect_tuples(counts_df)[0] == (
        "a_v1.0.csv.gz",
        n_loaded,
        len(expected) - n_loaded,
    )

    write_release(landing, "a_v1.0", ['1,"x\r', 'y"'], "x,y")
    load_with_quarantine(warehouse, str(landing), "a_*")
    loaded_rows = collect_tuples(
        read_loaded(warehouse), "source_name", "catalogue_version", "cells.y"
    )
    assert loaded_rows == [("a", "v1.0", "x\r\ny")]
    assert (
        collect_tuples(read_quarantined(warehouse), "file_name")
        == [("b_v1.0.csv.gz",)] * 2
    )


def test_records_span_blocks_and_windows_are_partitioned_by_block(spark, monkeypatch):
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 3, raising=False)
    rng = random.Random(6)
    tokens = ['"', '"', ',"', '",', '""', ",", "a"]
    lines = ['1,"long', *["cell"] * 10, 'ends"']
    lines += ["".join(rng.choices(tokens, k=rng.randrange(1, 4))) for _ in range(900)]
    rows = [
        (part, 7 + n, line)
        for part in "ab"
        for n, line in enumerate(['"header', *lines])
    ]
    lines_df = create_literal_df(
        spark, rows, "part string, line_no long, line_text string"
    )
    records_df = csv_records.join_quoted_lines(lines_df)

    expected = [
        (0, '"header'),
        *((n, text) for n, *_, text in parse_records_sequentially(lines, 0)),
    ]
    assert collect_tuples(records_df) == [
        (part, *record) for part in "ab" for record in expected
    ]
    plan = records_df._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"windowspecdefinition\(part#\d+, (\w+)#", plan)) == {"block"}
