"""Tests that streaming output matches batch output, even with crashes before or after a commit."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.catalogue.matches import SourceMatcher
from skyledger.catalogue.observations import (
    MULTIPLICITY_COLUMNS,
    flag_observations,
    get_source_positions,
    summarise_sources,
)
from skyledger.catalogue.spectra import filter_secure_spectra
from skyledger.queries.inputs import Inputs
from skyledger.session import session_settings
from skyledger.sources.csv_files import write_csv
from skyledger.streaming.observations import (
    monitor_quality,
    track_multiplicity,
    validate_arrivals,
)
from skyledger.streaming.releases import land_releases, landed_releases
from skyledger.streaming.runner import StreamSink, read_file_stream
from skyledger.streaming.spectra import (
    match_arrivals,
    raise_gap_alerts,
    track_primaries,
)
from tests.faults import crash_after_logging, crash_before_logging
from tests.rows import (
    observations,
    make_release_line,
    spectra,
    collect_tuples,
    write_release,
)


@pytest.fixture
def sink(warehouse) -> StreamSink:
    return StreamSink(warehouse, "silver.streamed", state_partitions=3)


@pytest.fixture
def inputs(spark, odd_dir) -> Inputs:
    return Inputs(spark, odd_dir)


def run_with_restarts(start_query, sink):
    for inject_crash in (crash_before_logging, crash_after_logging):
        with inject_crash(sink.warehouse, sink.table), pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def replay(spark, sink, tmp_path):
    def replay_as_stream(df, job):
        df.repartition(3).write.parquet(str(tmp_path / "inbox"))
        stream_df = read_file_stream(
            spark, str(tmp_path / "inbox"), df.schema, files_per_batch=1
        )
        run_with_restarts(partial(job, stream_df, sink=sink), sink)
        assert sink.warehouse.snapshot_ids(sink.table) == [0, 1, 2]

    return replay_as_stream


def test_every_observation_is_flagged_once(inputs, replay, sink):
    replay(inputs.table("observations"), validate_arrivals)
    assert collect_tuples(sink.read()) == collect_tuples(inputs.flagged)


def test_source_counts_and_bands_match_batch_result(inputs, replay, sink):
    replay(inputs.table("observations"), track_multiplicity)
    expected_df = summarise_sources(
        inputs.flagged, *MULTIPLICITY_COLUMNS, "last_observed_at"
    )
    assert collect_tuples(sink.read_current(["id_new"])) == collect_tuples(expected_df)


def test_primary_spectrum_is_independent_of_arrival_order(inputs, replay, sink):
    replay(inputs.spectra, track_primaries)
    assert collect_tuples(sink.read_current(["objid"])) == collect_tuples(
        inputs.primaries
    )


def test_every_secure_spectrum_is_matched_once(inputs, replay, sink):
    matcher = SourceMatcher(inputs.sources())
    replay(inputs.spectra, partial(match_arrivals, matcher=matcher))
    assert collect_tuples(sink.read()) == collect_tuples(
        matcher.match(filter_secure_spectra(inputs.spectra)), *sink.read().columns
    )


def test_each_source_with_a_gap_gets_one_alert(inputs, replay, sink):
    matcher = SourceMatcher(inputs.sources("n_gap_rows"))
    replay(inputs.spectra, partial(raise_gap_alerts, matcher=matcher))
    candidates_df = matcher.match(filter_secure_spectra(inputs.spectra)).filter(
        "zgrade > 0 AND n_gap_rows > 0"
    )
    candidates = set(collect_tuples(candidates_df, *sink.read().columns))
    alerts = collect_tuples(sink.read())
    assert candidates and set(alerts) <= candidates
    assert Counter(alert[0] for alert in alerts) == Counter(
        {row[0] for row in candidates}
    )


def test_alert_is_not_replaced_by_a_better_spectrum(spark, sink, tmp_path):
    matcher = SourceMatcher(
        get_source_positions(
            flag_observations(observations(spark, {}, {})), "n_gap_rows"
        )
    )
    for spectrum in ({"objid": 9, "dec": 2.0001}, {"objid": 1}):
        df = spectra(spark, spectrum)
        df.write.parquet(str(tmp_path / "inbox"), mode="append")
        raise_gap_alerts(
            read_file_stream(spark, str(tmp_path / "inbox"), df.schema), matcher, sink
        ).awaitTermination()
        assert collect_tuples(sink.read()) == [("A", 2, 9, "new.fits", 2.0)]


def test_monthly_quality_uses_utc_and_includes_late_csv_rows(spark, sink, tmp_path):
    midnight = datetime(2023, 3, 1, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    deliveries = [
        [
            {"observed_at": midnight, "delivered_at": midnight + timedelta(days=60)},
            {"observed_at": None},
        ],
        [
            {
                "observed_at": midnight - microsecond,
                "delivered_at": midnight + timedelta(days=60),
            },
            {"noise": 0.0},
        ],
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        for index, delivery in enumerate(deliveries):
            df = observations(spark, *delivery)
            write_csv(df, str(tmp_path / "inbox" / str(index)))
            monitor_quality(
                read_file_stream(spark, f"{tmp_path}/inbox/*", df.schema, "csv"), sink
            ).awaitTermination()
    assert collect_tuples(sink.read_current(["month_start"])) == [
        (date(2023, 2, 1), 1, 1, 1, True),
        (date(2023, 3, 1), 2, 1, 0, False),
        (None, 1, 1, 0, True),
    ]


def test_each_release_is_ingested_once_regardless_of_arrival_order(sink, tmp_path):
    landing_dir = tmp_path / "landing"
    start_query = partial(land_releases, str(landing_dir), sink, files_per_batch=3)
    write_release(
        landing_dir, "a_v4.10", [make_release_line(1), "", make_release_line(1)]
    )
    write_release(landing_dir, "b [2]_v1.0", ["faint"], "note")
    run_with_restarts(start_query, sink)

    write_release(landing_dir, "a_v4.9", [make_release_line(2)])
    write_release(landing_dir, "a_v4.11", [])
    start_query().awaitTermination()
    (landing_dir / "a_v4.012.csv.gz").write_text("neither a release nor gzip")
    start_query().awaitTermination()
    assert collect_tuples(landed_releases(sink)) == [
        ("a", "v4.10", 2, True),
        ("a", "v4.9", 1, False),
        ("b [2]", "v1.0", 1, True),
    ]
    assert sink.read().filter("source_name != 'a'").first().cells == {"note": "faint"}
