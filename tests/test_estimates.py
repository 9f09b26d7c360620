"""Compare estimates with exact results on datasets large enough for the sketches to be lossy."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

from skyledger.catalogue.archive import ReleaseSeries
from skyledger.queries import estimates as queries
from skyledger.queries.observations import review_sample
from skyledger.queries.sql import load_sql
from skyledger.reports import estimates
from tests.compare import run_sql
from tests.rows import spectra, collect_tuples


@pytest.fixture(params=["odd_dir", "large_data_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(query_name, data_dir) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(load_sql(query_name), data_dir).to_pylist()
    ]


def test_source_counts(spark, folder):
    expected = run_exact_query("exact_source_counts", folder)
    expected.sort(key=lambda row: (row[0], row[1] is None, row[1]))
    for actual_row, expected_row in zip(
        collect_tuples(queries.approx_source_counts(spark, folder)),
        expected,
        strict=True,
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.03)


def test_depth_quantiles(spark, folder):
    noise_by_band = dict(run_exact_query("noise_by_band", folder))
    quantiles = collect_tuples(queries.approx_depth_quantiles(spark, folder))
    assert {row[:2] for row in quantiles} == set(
        itertools.product(noise_by_band, (5, 25, 50, 75, 95))
    )
    for band, pct, n_values, value in quantiles:
        ranks = np.flatnonzero(np.sort(noise_by_band[band]) == value) + 1
        assert n_values == len(noise_by_band[band])
        assert np.abs(ranks - n_values * pct / 100).min() <= 0.001 * n_values + 1


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {source for source, n in exact_counts.items() if n >= 0.0002 * total} <= {
        row[0] for row in actual
    }
    for source, approx_rows, n_total in actual:
        assert n_total == total and exact_counts[source] >= 0.0001 * total >= abs(
            approx_rows - exact_counts[source]
        )


def test_heavy_sources(spark, folder):
    exact_counts = run_exact_query("rows_per_source", folder)
    assert_heavy_hitters(
        collect_tuples(queries.approx_heavy_sources(spark, folder)), dict(exact_counts)
    )


def test_detects_heavy_hitters_at_threshold_with_high_cardinality_ids(spark):
    df = spark.range(1_000_000).selectExpr(
        "string(IF(id % 5000 < 900, id % 5000, id + 5000)) AS id_new"
    )
    exact_counts = Counter(
        str(n % 5000 if n % 5000 < 900 else n + 5000) for n in range(1_000_000)
    )
    assert_heavy_hitters(collect_tuples(estimates.heavy_sources(df)), exact_counts)


def assert_overlaps(actual, ids_by_release):
    assert {row[:2] for row in actual} == set(itertools.combinations(ids_by_release, 2))
    for earlier, later, n_earlier, n_later, n_shared in actual:
        earlier_ids = ids_by_release[earlier]
        later_ids = ids_by_release[later]
        assert (n_earlier, n_later) == pytest.approx(
            (len(earlier_ids), len(later_ids)), rel=0.03
        )
        assert abs(n_shared - len(earlier_ids & later_ids)) <= 0.03 * len(
            earlier_ids | later_ids
        ) and n_shared <= min(n_earlier, n_later)


def test_release_overlap(spark, folder):
    ids_by_release = {
        version: set(ids)
        for _, version, ids in sorted(run_exact_query("objects_by_release", folder))
    }
    assert_overlaps(
        collect_tuples(queries.approx_release_overlap(spark, folder)), ids_by_release
    )


def test_overlap_handles_large_releases_and_release_without_secure_objects(spark):
    def make_release(version, start_id, stop_id):
        template_df = spectra(spark, {"catalogue_version": version})
        return template_df.selectExpr(
            f"explode(sequence({start_id}L, {stop_id}L - 1)) AS objid",
            "* EXCEPT (objid)",
        )

    archive_df = make_release("v1.10", 0, 200_000).union(
        spectra(spark, {"catalogue_version": "v1.9", "grade": "2"})
    )
    series = ReleaseSeries.of(archive_df, make_release("v2.0", 150_000, 250_000))
    ids_by_release = {
        "v1.9": set(),
        "v1.10": set(range(200_000)),
        "current": set(range(150_000, 250_000)),
    }
    assert_overlaps(collect_tuples(estimates.release_overlap(series)), ids_by_release)


def test_review_sample_draws_expected_count_from_each_stratum(spark, folder):
    population = run_exact_query("review_strata", folder)
    sample = collect_tuples(review_sample(spark, folder))
    assert Counter(row[:2] + row[4:] for row in sample) <= Counter(population)
    assert Counter(row[:4] for row in sample) == Counter(
        (*stratum, n + 1, size)
        for stratum, size in Counter(row[:2] for row in population).items()
        for n in range(min(30, size))
    )
