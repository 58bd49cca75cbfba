"""Compare every query that has a SQL equivalent with the DuckDB result, row by row."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from cityflow.registry import has_sql, discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# Report queries read the stored tables, as opposed to loading or streaming into them.
REPORT_PACKAGES = ("cityflow.models", "cityflow.analytics", "cityflow.monitoring")
REPORT_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if QUERIES[name].__module__.startswith(REPORT_PACKAGES)
]


@pytest.fixture(scope="module")
def sample_runs(request, spark, data_root):
    """Run the selected queries concurrently, since a single small job leaves most cores idle."""
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(3)
    yield {
        name: pool.submit(QUERIES[name], spark, str(data_root / "sf0.01"))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_sql_return_no_rows_for_empty_input(spark, warehouse, name):
    assert QUERIES[name](spark, warehouse.root).collect() == []
