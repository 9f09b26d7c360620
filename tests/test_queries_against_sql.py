"""Check each deterministic query against its brute-force reference SQL."""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from skyledger.queries import (
    gold,
    matching,
    observations,
    releases,
    snapshots,
    spectra,
    sql,
)
from skyledger.session import session_settings
from tests.compare import assert_matches_sql
from tests.large_tables import large_table_paths

QUERIES = {
    name: query
    for module in (gold, matching, observations, releases, snapshots, spectra)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and (Path(sql.__file__).parent / f"{name}.sql").exists()
}

NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.codegen.wholeStage": "false",
}


def compare_all(spark, input_dir, request) -> dict[str, Future]:
    """Compare the selected queries to their reference SQL and return a future per query.

    Comparisons run concurrently because running them serially would leave most cores idle.
    """

    def compare_query(name):
        assert_matches_sql(
            QUERIES[name](spark, input_dir), sql.load_sql(name), input_dir
        )

    selected = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compare_query, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_outcomes(spark, data_dir, request) -> dict[str, Future]:
    return compare_all(spark, data_dir, request)


@pytest.fixture(scope="module")
def odd_outcomes(spark, odd_dir, request) -> dict[str, Future]:
    with large_table_paths(spark), session_settings(spark, NON_DEFAULT_SPARK_CONF):
        return compare_all(spark, odd_dir, request)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(sample_outcomes, name):
    sample_outcomes[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases_with_large_table_paths_and_non_default_conf(
    odd_outcomes, name
):
    odd_outcomes[name].result()
