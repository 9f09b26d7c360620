"""SQL parity tests for the corpus queries that can be fully expressed in SQL."""

from __future__ import annotations

import pytest

from skyledger.llm import queries
from skyledger.llm.sql import SQL_FOLDER
from skyledger.queries.sql import load_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.benchmark_contamination,
        queries.near_duplicates,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), load_sql(query.__name__, SQL_FOLDER), data_dir
    )
